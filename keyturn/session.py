"""Spark session configuration tuned for these jobs. None of the settings affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that must be applied before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A micro-batch or iteration generates more classes than the default cache size of 100, and the next reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Additional startup settings for local mode, where the driver and all tasks share one JVM.
LOCAL_SETTINGS = {
    "spark.driver.defaultJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
    # By default Spark derives the page size from the heap size, so a ten-row lookup table would take 64 MB.
    "spark.buffer.pageSize": "2m",
    # With a class loader per session, every streaming query recompiles the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or ``spark-submit``.
QUERY_DEFAULTS = {
    # One zone can account for a large share of rows, so split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every lookup partition is within this size, to avoid sorting the observations.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Observations compress to a few bytes each, so in local mode even a small file is worth splitting across tasks.
LOCAL_QUERY_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``. ``settings`` take highest precedence."""
    builder = SparkSession.builder.appName("keyturn").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    defaults = QUERY_DEFAULTS | (
        LOCAL_QUERY_DEFAULTS if is_local(spark.sparkContext.master) else {}
    )
    for key in defaults.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, defaults[key])
    return spark


def is_local(master: str) -> bool:
    """Return whether a master URL specifies local mode, where all tasks run in the driver process."""
    return master.partition("[")[0] == "local"
