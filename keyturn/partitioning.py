"""Repartitioning helpers that size shuffle partitions to fit in task memory.

Spark sizes partitions by compressed bytes. An observation takes a few bytes compressed but a few hundred in a hash
table or sort buffer, so a default-sized partition needs gigabytes of memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyturn.sources.filesystem import estimate_input_bytes

# Corresponds to at most about 350,000 observations.
_FILE_BYTES_PER_TASK = 1 << 20
# Above this many partitions Spark sorts each map task's output, so it is the cap unless the session configures more.
_UNSORTED_PARTITIONS = 200
# Exceeding the cap is worth the cost of sorting when a task would otherwise run out of memory.
_MOST_FILE_BYTES_PER_TASK = 4 << 20
_MOST_TASKS = 10_000


def partition_count_for_size(spark: SparkSession, size: int) -> int | None:
    """Return the partition count for ``size`` bytes of input files, or ``None`` if Spark's default is sufficient."""
    target_partitions = size // _FILE_BYTES_PER_TASK
    min_partitions = min(size // _MOST_FILE_BYTES_PER_TASK, _MOST_TASKS)
    if target_partitions <= spark.sparkContext.defaultParallelism:
        return None
    return min(
        target_partitions,
        max(
            min_partitions,
            _UNSORTED_PARTITIONS,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        ),
    )


def estimate_partition_count(df: DataFrame) -> int | None:
    """Apply ``partition_count_for_size`` to the estimated size of the input files of ``df``."""
    return partition_count_for_size(
        df.sparkSession, estimate_input_bytes(df, unknown=0)
    )


def repartition_by_hash(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, with the partition count from ``estimate_partition_count``."""
    return (
        df.repartition(num_partitions, *keys)
        if (num_partitions := estimate_partition_count(df))
        else df.repartition(*keys)
    )


def repartition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition ``df`` by ``keys``, with the partition count from ``estimate_partition_count``."""
    return (
        df.repartitionByRange(num_partitions, *keys)
        if (num_partitions := estimate_partition_count(df))
        else df.repartitionByRange(*keys)
    )


def repartition_for_grouping(df: DataFrame, *keys: str) -> DataFrame:
    """Prepare ``df`` for a high-cardinality aggregation whose grouping columns include ``keys``.

    Large inputs are shuffled first. Otherwise, map-side partial aggregation would hash each task's entire input
    while barely reducing the row count.
    """
    return (
        df.repartition(num_partitions, *keys)
        if (num_partitions := estimate_partition_count(df))
        else df
    )


def deduplicate_observations(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. ``df`` must have ``msm_id``, ``ts`` and ``vp`` columns."""
    return repartition_for_grouping(df, "msm_id", "ts", "vp").distinct()
