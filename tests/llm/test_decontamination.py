from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyturn.llm import arrays
from keyturn.llm.decontamination import (
    ContaminationConfig,
    decontaminate,
    with_benchmark_matches,
)
from keyturn.llm.fm_index import FmIndex, build_suffix_array
from tests.llm.support import Writer, documents, collect_ordered
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id long, text string"
SYMBOL_LISTS = st.lists(st.sampled_from([1, 1, 1, 2, 70_000]), max_size=150)


@settings(deadline=None)
@given(SYMBOL_LISTS)
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(
    SYMBOL_LISTS,
    st.lists(st.lists(st.sampled_from([1, 2, 70_000]), min_size=1, max_size=6)),
    st.integers(1, 9),
)
def test_search_and_locate_find_every_occurrence(text, patterns, sample_rate):
    index = FmIndex(np.array(text, np.int64), sample_rate)
    offsets = arrays.lengths_to_offsets([len(p) for p in patterns])
    symbols = np.array(
        [symbol * (symbol in text) for pattern in patterns for symbol in pattern],
        np.int64,
    )
    for pattern, low, high in zip(
        patterns, *index.search(symbols, offsets[:-1], offsets[1:]), strict=True
    ):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    def tokenize(string: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xFF]+", (string or "").encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        ngram_size = min(window, len(item))
        ngrams = [
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
            if ngram_size
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300, "part_bytes": 80}], ids=["whole", "in parts"]
)
def test_benchmark_matches_agree_with_brute_force(spark, sizes):
    rng = Random(1)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice("aBbéÉ7") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(3, 7))) for item_id in range(5, 17)]
    items += [
        (2, items[0][1]),
        (9, generate_text(5)),
        (None, generate_text(4)),
        (20, None),
        (21, "..."),
        (22, "absent words"),
    ]
    texts = [
        *(generate_text(rng.randint(0, 90)) for _ in range(80)),
        None,
        "absent",
        "words",
    ]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    result_df = with_benchmark_matches(
        documents(spark, texts), benchmark_df, ContaminationConfig(window=4, **sizes)
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(result_df.drop("text", "spans"), expected)


def test_drops_document_at_five_percent_overlap_and_removes_spans_below_it(spark):
    question = " ".join(f"wörd{i}" for i in range(14))
    filler = Writer(1).words(267)
    texts = [
        f"É {question.upper().replace('Ö', 'ö')}! {' '.join(filler[:count])}"
        for count in (265, 266)
    ]
    docs_df = documents(spark, [*texts, "clean", None])
    benchmark_df = spark.createDataFrame([(1, question)], BENCHMARK_SCHEMA)
    assert collect_ordered(with_benchmark_matches(docs_df, benchmark_df), "spans")[
        1
    ] == [(3, 3 + len(question.encode()))]
    assert collect_ordered(decontaminate(docs_df, benchmark_df), "text") == [
        f"É ! {' '.join(filler[:266])}",
        "clean",
        None,
    ]
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == 4
