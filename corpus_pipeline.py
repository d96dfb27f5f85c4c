"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage is called as ``stage(spark, docs, sf_dir)``. It processes all of ``docs`` and reads only training or
reference data from ``sf_dir``. Every stage except the last returns the same columns as ``docs``. Extra columns
are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.llm.decontamination import decontaminate
from keyturn.llm.line_templates import drop_boilerplate
from keyturn.llm.mixing import resample
from keyturn.llm.near_duplicates import drop_near_duplicates
from keyturn.llm.quality import filter_by_quality
from keyturn.llm.queries import (
    QUALITY_THRESHOLD,
    language_mixture,
    quality_model,
    read_table,
)
from keyturn.sources.scratch import materialize_and_release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return filter_by_quality(docs, quality_model(spark, sf_dir), QUALITY_THRESHOLD)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that contain nothing else. Null and empty texts are unchanged.

    Each line template is kept in the first document that contains it. Otherwise a heavily duplicated document
    would be removed entirely before the deduplication stage could keep one copy.
    """
    return _recompute_n_chars(drop_boilerplate(docs, keep_first=True))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id of each group of near duplicates, once. Rows without words or without an id all stay."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and cut benchmark passages out of the others. Null and empty texts stay."""
    return _recompute_n_chars(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the language weights. Null and empty texts are never upsampled.

    The ``copy`` column distinguishes repeats of a row. An added column gets a trailing underscore if its name
    collides with an existing one.
    """
    return resample(docs, language_mixture(spark, sf_dir, docs))


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", deduplicate),
    ("decontamination", remove_benchmarks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to shared storage as Parquet, replacing the last."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(docs, stage(spark, docs, sf_dir))
    return docs
