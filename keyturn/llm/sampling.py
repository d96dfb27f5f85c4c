"""Deterministic hash-based sampling, so that a retried task selects the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.joins import join_lookup
from keyturn.sources.scratch import materialize


def uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def _sampling_key() -> Column:
    return uniform("doc_id", F.lit("training sample"))


def _oversample_size(sample_size: int) -> float:
    """Return the row count to prefilter to, which keeps shuffles near the sample size regardless of table size."""
    return 1.5 * sample_size + 100


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Uniformly sample up to ``max_rows`` distinct rows without nulls, using the hash of ``doc_id``."""
    df = df.dropna()
    fraction = _oversample_size(max_rows) / max(
        df.agg(F.approx_count_distinct("doc_id")).first()[0], 1
    )
    return materialize(
        df.filter(_sampling_key() < fraction)
        .distinct()
        .orderBy(_sampling_key(), *df.columns)
        .limit(max_rows)
    )


def stratified_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample ``(doc_id, label)`` like ``sample_by_hash``, with an equal quota per label so rare labels are included.

    Labels are returned as strings. If there are more than ``max_rows`` distinct labels, each still gets one row.
    """
    df = labels.select("doc_id", F.col("label").cast("string")).dropna()
    label_counts = materialize(
        df.groupBy("label").agg(F.approx_count_distinct("doc_id").alias("size"))
    )
    quota = max(max_rows // max(label_counts.count(), 1), 1)
    prefiltered_df = join_lookup(df, label_counts, ["label"], ["doc_id"]).filter(
        _sampling_key() * F.col("size") < _oversample_size(quota)
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(_sampling_key(), "doc_id")
    )
    ranked_df = (
        prefiltered_df.select(df.columns).distinct().withColumn("place", row_number)
    )
    return materialize(ranked_df.filter(F.col("place") <= quota).drop("place"))


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each sampled row to its document's ``text``, taking the minimum if several documents share the id."""
    joined_df = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sample), "doc_id"
    )
    return joined_df.groupBy(*sample.columns).agg(F.min("text").alias("text"))
