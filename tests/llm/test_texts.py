"""Test batch text kernels against plain Python, and check the size bounds of the shared join and sampling helpers."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyturn.llm import arrays
from keyturn.llm.joins import salted_join_totals
from keyturn.llm.sampling import sample_by_hash, with_texts
from keyturn.llm.texts import TextBatch, iter_text_batches
from keyturn.sources.scratch import materialize
from tests.support import assert_same_rows

TEXT_LISTS = st.lists(
    st.none()
    | st.text("abAé\0 \t\n.", max_size=40)
    | st.text("ab", min_size=7, max_size=20),
    min_size=1,
)


@settings(deadline=None)
@given(TEXT_LISTS)
def test_words_split_on_whitespace_and_hash_without_collisions(texts):
    words = TextBatch.of(pa.array(texts, pa.string())).words()
    expected = [re.findall(r"[^ \t\n]+", text or "") for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    flat_words = [word.encode() for tokens in expected for word in tokens]
    assert words.to_arrow().to_pylist() == flat_words
    assert (
        len(set(words.hashes))
        == len(set(flat_words))
        == len(set(zip(flat_words, words.hashes, strict=True)))
    )


@settings(deadline=None)
@given(TEXT_LISTS, st.randoms())
def test_removing_lines_preserves_remaining_lines(texts, rng):
    batch = TextBatch.of(pa.array(texts, pa.string()))
    lines = batch.lines()
    drop_mask = np.array([rng.random() < 0.4 for _ in range(len(lines))])
    expected = []
    for text, text_mask in zip(
        texts, np.split(drop_mask, lines.offsets[1:-1]), strict=True
    ):
        kept_lines = [
            line
            for line, dropped in zip((text or "").split("\n"), text_mask, strict=True)
            if not dropped
        ]
        expected.append("\n".join(kept_lines) if text_mask.any() else None)
    assert (
        batch.without(lines.starts[drop_mask], lines.ends[drop_mask] + 1).to_pylist()
        == expected
    )


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 5))))
def test_covered_positions_equal_union_of_ranges(ranges):
    starts, lengths = np.array(ranges, np.int64).reshape(-1, 2).T
    expected = {pos for start, length in ranges for pos in range(start, start + length)}
    assert set(np.flatnonzero(arrays.covered(25, starts, starts + lengths))) == expected


def test_batching_never_splits_texts_and_isolates_oversized_text():
    column = pa.array(["ab", "cd", "x" * 50, None, "ef"])
    assert [batch.raw for _, batch in iter_text_batches(column, 5)] == [
        b"ab\ncd\n",
        b"x" * 50 + b"\n",
        b"\nef\n",
    ]


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    facts_df = session.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id DIV 10) AS key"
    )
    totals_df = materialize(facts_df.groupBy("key").agg(F.count("*").alias("n_rows")))
    partition_sizes = [
        row[1]
        for row in salted_join_totals(facts_df, totals_df, "key")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 16


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = spark.range(5000).selectExpr(
        "if(id < 2000, 7, id) AS doc_id", "string(id) AS text"
    )
    sample = with_texts(
        sample_by_hash(docs_df.select("doc_id"), 100), docs_df
    ).collect()
    assert len(sample) == 100
    assert_same_rows(
        with_texts(
            sample_by_hash(docs_df.repartition(5).select("doc_id"), 100), docs_df
        ),
        sample,
    )
