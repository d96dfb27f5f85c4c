from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyturn.llm import lexical_search
from keyturn.llm.inverted_index import (
    Bm25,
    build_index,
    pair_maxima,
    build_segment_postings,
    extract_terms,
)
from keyturn.llm.lexical_search import search
from keyturn.llm.max_score import Segment
from keyturn.llm.texts import TextBatch
from tests.llm.support import Writer
from tests.support import assert_same_rows, count_shuffled_rows

DOCS = "doc_id long, text string"
QUERIES = "item_id string, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    bags = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in docs
        if doc_id is not None and terms(text)
    ]
    total_terms = sum(bag.total() for _, bag in bags)
    doc_freqs = Counter(term for _, bag in bags for term in bag)

    def score_term(term: bytes, bag: Counter) -> int:
        idf = math.floor(
            1000 * math.log((2 * len(bags) + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (
            10**9
            * bag[term]
            // (
                1000 * bag[term]
                + 12 * (25 + 75 * bag.total() * len(bags) // total_terms)
            )
        )

    rows = []
    for item_id, text in queries:
        scores = sorted(
            (-sum(score_term(term, bag) for term in terms(text)), doc_id)
            for doc_id, bag in bags
        )
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(scores[:k], 1)
            if score
        ]
    return rows


def generate_skewed_text(generator: Writer, max_words: int) -> str:
    """Generate up to `max_words` words with Zipf-distributed frequencies."""
    weights = [1 / rank for rank in range(1, len(generator.vocabulary) + 1)]
    return " ".join(
        generator.random.choices(
            generator.vocabulary, weights, k=generator.random.randint(1, max_words)
        )
    )


@pytest.mark.parametrize(
    "layout, block_bytes",
    [
        ({}, 1 << 20),
        ({"segment_bytes": 4000, "paired_terms": 12}, 5000),
        ({"paired_terms": 0}, 1 << 20),
    ],
    ids=["as in production", "small segments and blocks", "no pairs"],
)
def test_ranking_matches_brute_force(spark, layout, block_bytes):
    generator = Writer(1)
    texts = [generate_skewed_text(generator, 80) for _ in range(400)]
    docs = list(
        zip(
            generator.random.sample(range(-500, 500), 600),
            texts + texts[:4] * 50,
            strict=True,
        )
    )
    queries = [
        (f"q{n}", text)
        for n, text in enumerate(
            [*(generate_skewed_text(generator, 25) for _ in range(30)), *texts[:4]]
        )
    ]
    index = build_index(spark.createDataFrame(docs, DOCS).repartition(3), **layout)
    result_df = search(
        index, spark.createDataFrame(queries, QUERIES), k=7, block_bytes=block_bytes
    )
    assert_same_rows(result_df, brute_force_search(docs, queries, 7))


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "cat"),
        (4, "Cat_dog"),
        (4, "Cat_dog"),
        (5, "É é 😀 cat"),
    ]
    docs += [(-(2**63), "dog " * 500_000 + "last"), (2**63 - 1, "x" * 100_000)]
    queries = [
        ("null", None),
        ("empty", ""),
        ("unknown", "bird"),
        ("twice", "CAT cat é"),
        ("long", "x" * 100_000),
    ]
    input_queries = [*queries, queries[3], (None, "last"), (None, "É")]
    extra_columns = dict.fromkeys(
        ["n", "term", "segment", "score", "rank", "count", "weight", "a.b c"],
        F.lit("extra"),
    )
    index = build_index(spark.createDataFrame(docs, DOCS).withColumns(extra_columns))
    result_df = search(
        index, spark.createDataFrame(input_queries, QUERIES).withColumns(extra_columns)
    )
    assert_same_rows(
        result_df, brute_force_search(docs, [*queries, (None, "last É")], 20)
    )


def test_empty_docs_or_queries_return_no_results(spark):
    docs = spark.createDataFrame([(1, "cat")], DOCS)
    queries = spark.createDataFrame([("q", "cat")], QUERIES)
    for result_df in (
        search(build_index(docs.limit(0)), queries),
        search(build_index(docs), queries.limit(0)),
    ):
        assert result_df.collect() == [] and result_df.columns == [
            "item_id",
            "rank",
            "doc_id",
            "score",
        ]


def test_search_shuffles_candidates_but_not_posting_lists(spark, monkeypatch):
    generator = Writer(3)
    docs = spark.createDataFrame(
        [(doc_id, generate_skewed_text(generator, 80)) for doc_id in range(400)], DOCS
    )
    queries = spark.createDataFrame(
        [("q", " ".join(generator.vocabulary[:30]))], QUERIES
    )
    monkeypatch.setattr(lexical_search, "materialize", lambda df: df)
    result_df = search(build_index(docs, segment_bytes=4000), queries, k=3)
    assert (
        count_shuffled_rows(result_df, "impacts")
        == 0
        < count_shuffled_rows(result_df, "score")
    )


def build_segment(texts: list[str], paired_terms: int) -> tuple[Segment, list[str]]:
    doc_terms = extract_terms(TextBatch.of(pa.array(texts)))
    bm25 = Bm25()
    postings = pa.table(
        build_segment_postings(
            doc_terms,
            bm25.norms(doc_terms.counts, len(texts), len(doc_terms)),
            bm25,
            paired_terms,
        )
    )
    return Segment(postings, len(texts)), postings["term"].to_pylist()


def test_pair_maxima_match_posting_list_intersections():
    rng = np.random.default_rng(1)
    impacts = rng.integers(1, 10**6, (60, 12), np.int32) * (
        rng.random((60, 12)) < np.linspace(0.6, 0, 12)
    )
    own_max, sum_max = pair_maxima(impacts)
    for pair in np.ndindex(12, 12):
        intersection = [
            (left, right) for left, right in impacts[:, pair].tolist() if left and right
        ] or [(0, 0)]
        assert (own_max[pair], sum_max[pair]) == (
            max(intersection)[0],
            max(map(sum, intersection)),
        )


def test_pair_bounds_are_valid_and_tighter_than_sum_of_maxima():
    generator = Writer(2)
    rng = np.random.default_rng(2)
    texts = [generate_skewed_text(generator, 40) for _ in range(300)]
    (paired, _), (unpaired, _) = build_segment(texts, 64), build_segment(texts, 0)
    impacts = np.zeros((80, len(texts)), np.int64)
    for term, row in enumerate(impacts):
        np.put(row, *unpaired.postings(term))
    for _ in range(100):
        query_terms, weights = rng.choice(80, 12, replace=False), rng.integers(
            1, 5000, 12
        )
        max_scores = np.cumsum((weights[:, None] * impacts[query_terms])[::-1], axis=0)[
            ::-1
        ].max(axis=1)
        tight, loose = (
            segment.remaining_bounds(query_terms, weights)
            for segment in (paired, unpaired)
        )
        assert (
            (max_scores <= tight).all()
            and (tight <= loose).all()
            and tight[0] < 0.9 * loose[0]
        )


def test_disjoint_posting_lists_are_skipped_only_with_pair_bounds(monkeypatch):
    def count_posting_reads(paired_terms: int) -> int:
        segment, _ = build_segment(["cat", "dog"] * 50, paired_terms)
        original_postings = segment.postings
        terms_read = []
        min_score = int(1.5 * original_postings(0)[1].max())
        monkeypatch.setattr(
            segment,
            "postings",
            lambda term: terms_read.append(term) or original_postings(term),
        )
        assert not len(
            segment.search(np.array([0, 1]), np.array([1, 1]), 5, min_score)[0]
        )
        return len(terms_read)

    assert (count_posting_reads(0), count_posting_reads(2)) == (2, 0)
