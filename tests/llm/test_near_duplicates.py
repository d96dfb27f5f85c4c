from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from keyturn.llm import arrays, tiles
from keyturn.llm.minhash import MinHash
from keyturn.llm.near_duplicates import (
    TileSizes,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import Writer, documents, collect_ordered
from tests.support import assert_same_rows


def brute_force_duplicates(texts: list[str | None], sketch: MinHash) -> list[tuple]:
    def get_shingles(words: list[bytes]) -> set:
        starts = range(max(len(words) - sketch.shingle_words + 1, bool(words)))
        return {tuple(words[start : start + sketch.shingle_words]) for start in starts}

    shingle_sets, components = [
        get_shingles((text or "").encode().lower().split()) for text in texts
    ], list(range(len(texts)))
    for left, right in combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    ):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if n_shared >= Fraction(str(sketch.threshold)) * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            low, high = sorted((components[left], components[right]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, component == doc_id)
        for doc_id, component in enumerate(components)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    generator = Writer(1)
    base = generator.paragraph(12)
    passage = generator.paragraph(10)
    chain = [generator.paragraph(12)]
    for _ in range(40):
        chain.append(generator.edited(chain[-1], 2))
    corpus = [
        *chain,
        *(generator.edited(base, i % 7) for i in range(120)),
        *(f"{passage} {generator.sentence(length)}" for length in range(1, 50)),
        *[generator.paragraph()] * 100,
        *(generator.paragraph() for _ in range(30)),
        *(
            None,
            "",
            " \n",
            "",
            "one two",
            "ONE\ttwo",
            "two one",
            "É",
            "é",
            "a a a a a a",
            "a a a a a a a a",
        ),
    ]
    generator.random.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "sketch, sizes",
    [
        (MinHash(3, 0.85), TileSizes(block_docs=8, signatures=6)),
        (MinHash(bits=1), TileSizes()),
    ],
    ids=["tiny tiles", "one bit"],
)
def test_components_match_brute_force(spark, texts, sketch, sizes):
    assert_same_rows(
        find_near_duplicates(documents(spark, texts), sketch, sizes),
        brute_force_duplicates(texts, sketch),
    )


def test_similarity_threshold_is_exact_and_inclusive(spark):
    first, second = ([f"{letter}{i}" for i in range(202)] for letter in "ab")
    docs = documents(spark, map(" ".join, [first, first[:172], second, second[:171]]))
    assert collect_ordered(
        find_near_duplicates(docs, MinHash(3, 0.85)), "component_id"
    ) == [0, 0, 2, 3]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_corrected_jaccard_estimate_is_unbiased(bits, shared):
    sketch, estimates = MinHash(bits=bits), []
    for offset in range(0, 40_000, 1000):
        shingles = arrays.mix64(
            offset + np.append(np.arange(200), np.arange(200) + 200 - shared)
        )
        signatures = sketch.signatures(sketch.minima(shingles, np.array([0, 200, 400])))
        assert signatures.nbytes == 2 * 24 * bits
        estimates.append(sketch.estimate(signatures[0], signatures[1:]))
    assert np.mean(estimates) == pytest.approx(shared / (400 - shared), abs=0.035)


def test_tile_of_near_duplicates_yields_spanning_tree_not_all_pairs():
    sketch, n_docs = MinHash(), 300
    shingles = arrays.mix64(
        np.column_stack([np.tile(np.arange(99), (n_docs, 1)), 1000 + np.arange(n_docs)])
    )
    signatures = sketch.signatures(
        sketch.minima(shingles.ravel(), np.arange(n_docs + 1) * 100)
    )
    columns = {
        "signature": arrays.matrix_to_list_array(signatures),
        "shingles": arrays.matrix_to_list_array(shingles),
    }
    links = tiles.verify_links(
        pa.table({"component": np.arange(n_docs)[::-1], **columns}), sketch
    )
    assert sorted(links["higher"].to_pylist()) == list(range(1, n_docs)) and set(
        links["lower"].to_pylist()
    ) == {0}


def test_keeps_one_row_per_component_with_all_columns(spark):
    generator = Writer(2)
    text = generator.paragraph(30)
    other_text = generator.paragraph(30)
    expected = [
        (1, text, "a"),
        (3, other_text, None),
        (4, "", "d"),
        (5, "", "e"),
        (None, text, "f"),
        (None, text, "f"),
    ]
    rows = [
        *expected,
        expected[0],
        (2, generator.edited(text, 1), "b"),
        (6, other_text, "g"),
    ]
    assert_same_rows(
        drop_near_duplicates(
            spark.createDataFrame(rows, "doc_id long, text string, kept string")
        ),
        expected,
    )


def test_duplicate_ids_keep_lexicographically_smallest_text(spark):
    rows = [(1, "b text", 0), (1, "a text", 2), (1, "a text", 1), (2, "other", 0)]
    for input_rows in (rows, rows[::-1]):
        deduplicated_df = drop_near_duplicates(
            spark.createDataFrame(input_rows, "doc_id long, text string, extra int")
        )
        assert sorted(deduplicated_df.collect()) == rows[2:]
