from __future__ import annotations

import base64
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
import zstandard

from keyturn.llm.compression import (
    PROSE_BANDS,
    RatioBand,
    fit_bands,
    with_compression_verdict,
)
from keyturn.llm.text_statistics import with_text_statistics
from tests.llm.support import Writer, documents, collect_ordered
from tests.support import assert_same_rows


def noise(size: int) -> str:
    """Generate `size` characters of base64-encoded random bytes as synthetic test data."""
    return base64.b64encode(Random(size).randbytes(size)).decode()[:size]


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts(spark):
    rng = Random(1)
    parts = ["a ", "a ", "a\n", "é😀 ", "\u00a0", "#|", "\r\n", "\v", "\n"]
    texts = [
        "".join(rng.choices(parts[: rng.randint(1, 9)], k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    result_df = with_text_statistics(documents(spark, [*texts, None])).drop("text")
    assert_same_rows(
        result_df,
        [(doc_id, *reference_counts(text)) for doc_id, text in enumerate([*texts, ""])],
    )


def test_accepts_prose_of_any_length_and_rejects_repetition_and_noise(spark):
    generator = Writer(1)
    cases = {generator.paragraph(count): "ok" for count in (1, 2, 10, 100, 5000)}
    cases |= {
        "buy now " * 40: "repetitive",
        generator.paragraph(200) * 8: "repetitive",
        "ha" * 20: "ok",
    }
    cases |= {
        noise(1500): "incompressible",
        noise(50_000): "incompressible",
        "": "ok",
        None: "ok",
    }
    assert collect_ordered(
        with_compression_verdict(documents(spark, cases)), "compression_verdict"
    ) == list(cases.values())


def test_chunk_ratios_detect_junk_when_overall_ratio_is_normal(spark):
    text = "x" * 8192 + noise(8192)
    row = with_compression_verdict(documents(spark, [text])).first()
    compressed_size = len(
        zstandard.ZstdCompressor(level=3, write_content_size=False).compress(
            text.encode()
        )
    )
    assert (
        row.compression_ratio == pytest.approx(compressed_size / len(text))
        and 0.3 < row.compression_ratio < 0.5
    )
    assert (
        row.repetitive_share,
        row.incompressible_share,
        row.compression_verdict,
    ) == (0.5, 0.5, "repetitive")
    assert (
        with_compression_verdict(documents(spark, [text]), max_odd_share=0.5)
        .first()
        .compression_verdict
        == "ok"
    )


def test_ratio_thresholds_depend_on_text_length(spark):
    bands = [RatioBand(1000, 0.1, 0.9), RatioBand(2000, 0.1, 0.5)]
    verdicts_df = with_compression_verdict(
        documents(spark, map(noise, (999, 1000, 2000))), bands
    )
    assert collect_ordered(verdicts_df, "compression_verdict") == [
        "ok",
        "ok",
        "incompressible",
    ]


def test_fitted_bands_reject_padded_prose_and_ignore_duplicates(spark):
    generator = Writer(2)
    prose = [generator.paragraph(generator.random.randint(20, 120)) for _ in range(400)]
    # Synthetic test data: prose padded with symbols.
    junk = [" $$$ ".join(generator.words(count)) for count in (250, 350, 450)]
    bands = fit_bands(documents(spark, prose + junk))
    verdicts = collect_ordered(
        with_compression_verdict(documents(spark, prose + junk), bands),
        "compression_verdict",
    )
    assert verdicts[400:] == ["repetitive"] * 3 and verdicts.count("ok") >= 396
    assert set(
        collect_ordered(
            with_compression_verdict(documents(spark, junk)), "compression_verdict"
        )
    ) == {"ok"}
    assert fit_bands(documents(spark, prose + junk * 200).repartition(5)) == bands
    unseen_lengths_df = documents(
        spark, [generator.paragraph(count) for count in (2, 5000)]
    )
    assert collect_ordered(
        with_compression_verdict(unseen_lengths_df, bands), "compression_verdict"
    ) == ["ok", "ok"]


def in_cyrillic(text: str) -> str:
    return text.lower().translate(
        {ord("a") + offset: ord("а") + offset for offset in range(26)}
    )


def reference_verdict(text: str, bands: tuple[RatioBand, ...]) -> str:
    def check_ratio_bounds(data: bytes) -> np.ndarray:
        char_width = (
            round(2 * len(data) / max(sum(byte >> 6 != 2 for byte in data), 1)) / 2
        )
        matching_bands = sorted(
            band[:3] for band in bands if band.width == char_width
        ) or [band[:3] for band in PROSE_BANDS]
        lengths, *limits = np.array(matching_bands).T
        min_ratio, max_ratio = (
            np.interp(np.log(len(data)), np.log(lengths), limit) for limit in limits
        )
        ratio = len(
            zstandard.ZstdCompressor(level=3, write_content_size=False).compress(data)
        ) / len(data)
        return np.array([ratio < min_ratio, ratio > max_ratio]) & (
            len(data) >= lengths[0]
        )

    data = text.encode()
    chunks = [data[start : start + 2048] for start in range(0, len(data), 2048)]
    too_low, too_high = check_ratio_bounds(data) | (
        sum(check_ratio_bounds(chunk) * len(chunk) for chunk in chunks)
        > 0.3 * len(data)
    )
    return "repetitive" if too_low else "incompressible" if too_high else "ok"


def test_fitted_bands_generalize_to_minority_script_and_much_longer_texts(spark):
    generator = Writer(4)
    prose = [generator.paragraph(generator.random.randint(20, 120)) for _ in range(700)]
    prose[600:] = map(in_cyrillic, prose[600:])
    bands = fit_bands(documents(spark, prose))
    # The junk is synthetic test data. In the last text, the repeats are too far apart to detect within a single chunk.
    padded = " $$$ ".join(generator.words(10_000))
    junk = [
        padded,
        in_cyrillic(" ".join(generator.words(40) * 9)),
        generator.paragraph(1100) * 2,
    ]
    texts = [
        *prose,
        generator.paragraph(1500),
        in_cyrillic(generator.paragraph(1500)),
        *junk,
        noise(100_000),
    ]
    verdicts = collect_ordered(
        with_compression_verdict(documents(spark, texts), bands), "compression_verdict"
    )
    assert verdicts == [reference_verdict(text, bands) for text in texts]
    assert verdicts[:600].count("ok") >= 594 and verdicts[600:700].count("ok") >= 98
    assert verdicts[700:] == ["ok", "ok", *["repetitive"] * 3, "incompressible"]


def test_falls_back_to_default_bands_with_too_few_texts(spark):
    docs = documents(spark, [None, "", Writer(3).paragraph()])
    assert fit_bands(docs) == fit_bands(docs.limit(0)) == PROSE_BANDS
