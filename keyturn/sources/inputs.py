"""Read-only input tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyturn.sources.filesystem import HadoopPath, estimate_input_bytes
from keyturn.sources.schemas import INPUT_TABLE_SCHEMAS

# Spark reads a table up to this size in only a few tasks, regardless of how many cores are idle.
_SMALL_INPUT_BYTES = 24 * 1024 * 1024


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        input_path(data_dir, name)
    )


def get_input_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input table's current fingerprint, used to invalidate derived data when the table grows."""
    return HadoopPath(spark, input_path(data_dir, name)).fingerprint()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are returned unchanged."""
    if estimate_input_bytes(df) > _SMALL_INPUT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
