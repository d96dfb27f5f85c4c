"""Count the vantage points (VPs) that see each key in each time bucket.

``report_key`` lists the columns that identify a report, such as a zone and record type, or a command.
Publication and propagation differ only in their targets and bucket widths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyturn.functions.grouping import prepend_hash_key
from keyturn.functions.shares import percent, report_percent
from keyturn.joins import join_lookup
from keyturn.model import KEY_ROLES
from keyturn.partitioning import repartition_by_hash
from keyturn.sources.schemas import INT, LONG, TEXT, build_schema
from keyturn.sources.scratch import materialize

DELAY_REPORT_KEY = ["zone_id", "monitoring_goal", "query_type"]
# Identifies a cell: the DNS keys that share one responder count.
CELL_KEY = ["bucket", "target", "key_class"]
# Identifies a time series, plotted as one line in a chart.
SERIES_KEY = ["target", "key_class", "key_tag"]

KEY_COUNT_KEY_SCHEMA = build_schema(
    zone_id=LONG,
    monitoring_goal=TEXT,
    query_type=TEXT,
    bucket=LONG,
    target=TEXT,
    key_class=TEXT,
    key_tag=INT,
)
KEY_COUNT_VALUE_SCHEMA = build_schema(probes=LONG, responders=LONG)


def key_counts(observations: DataFrame, report_key: Sequence[str]) -> DataFrame:
    """Count ``probes`` (distinct VPs that saw the key) and ``responders`` per bucket, target and key.

    Responders are the distinct VPs that saw any key of the class, which is not the sum of probes. Both counts
    come from one shuffle by VP, which avoids skew on busy buckets. With a VP's observations sorted by tag,
    the first row of each tag counts towards that key, and the first row overall counts towards the class.
    """
    cell_cols = [*report_key, *CELL_KEY]
    vp_window = Window.partitionBy(*prepend_hash_key(*cell_cols, "vp")).orderBy(
        "key_tag"
    )
    previous_tag = F.col("previous_tag")
    return (
        # Repartition before adding the window's hash key, which would nearly double the shuffle size.
        repartition_by_hash(observations, *report_key, "bucket", "vp")
        .select(
            *cell_cols,
            "key_tag",
            F.lag("key_tag").over(vp_window).alias("previous_tag"),
        )
        .groupBy(*cell_cols, "key_tag")
        .agg(
            F.count_if(~previous_tag.eqNullSafe(F.col("key_tag"))).alias("probes"),
            F.count_if(previous_tag.isNull()).alias("responders"),
        )
        .withColumn(
            "responders", F.sum("responders").over(Window.partitionBy(*cell_cols))
        )
    )


def increment_counts(
    counts: DataFrame, deltas: DataFrame, report_key: Sequence[str]
) -> DataFrame:
    """Add the ``probes`` in ``deltas`` to the key counts. Null-tag rows increment their cell's ``responders``."""
    cell_window = Window.partitionBy(*report_key, *CELL_KEY)
    responder_delta = F.sum(
        F.when(F.col("key_tag").isNull(), F.col("probes")).otherwise(0)
    ).over(cell_window)
    return (
        counts.unionByName(deltas.withColumn("responders", F.lit(0)))
        .repartition(*report_key, *CELL_KEY)
        .groupBy(*report_key, *CELL_KEY, "key_tag")
        .agg(F.sum("probes").alias("probes"), F.max("responders").alias("responders"))
        .withColumn(
            "responders", F.max("responders").over(cell_window) + responder_delta
        )
        .dropna(subset="key_tag")
    )


def filter_reported_keys(counts: DataFrame) -> DataFrame:
    """Keep only the rows for ZSKs, KSKs and DS records."""
    return counts.filter(F.col("key_class").isin(*KEY_ROLES))


def zero_fill_series(counts: DataFrame, report_key: Sequence[str]) -> DataFrame:
    """Give every series a row in each of its report's buckets, filling missing counts with 0.

    Buckets with no observations for the report stay absent, since nothing was being measured then. The
    bucket-by-series grid contains only output rows, and is distributed by bucket even within a single report.
    """
    counts = materialize(counts)
    buckets = counts.select(*report_key, "bucket").distinct()
    series = counts.select(*report_key, *SERIES_KEY).distinct()
    responders = F.max("responders").over(Window.partitionBy(*report_key, *CELL_KEY))
    return (
        join_lookup(buckets, series, report_key, ["bucket"])
        .join(counts, [*report_key, *CELL_KEY, "key_tag"], "left")
        .withColumn("responders", responders)
        .fillna(0, ["probes", "responders"])
    )


def with_share(counts: DataFrame) -> DataFrame:
    """Add ``share``: the percentage of the class's responders that saw the key, to two decimals."""
    return counts.withColumn("share", report_percent("probes", "responders"))


def with_share_of_max(counts: DataFrame, report_key: Sequence[str]) -> DataFrame:
    """Add ``share_of_max``: probes as a percentage of the class's most-seen key; null for an unseen key."""
    max_probes = F.max("probes").over(Window.partitionBy(*report_key, *CELL_KEY))
    return counts.withColumn(
        "share_of_max", F.when(F.col("probes") > 0, percent("probes", max_probes))
    )


def build_visibility_report(counts: DataFrame, report_key: Sequence[str]) -> DataFrame:
    """Zero-fill the output of ``key_counts``, drop unreported key classes and add ``share``."""
    return with_share(filter_reported_keys(zero_fill_series(counts, report_key)))


def pivot_to_wide_matrix(counts: DataFrame, report_key: Sequence[str]) -> DataFrame:
    """Pivot to one row per bucket, with ``series``, ``probes`` and ``responders`` arrays aligned across buckets."""
    entry = F.struct(
        *SERIES_KEY,
        F.concat_ws("/", *SERIES_KEY).alias("series"),
        "probes",
        "responders",
    )
    return (
        zero_fill_series(counts, report_key)
        .groupBy(*report_key, "bucket")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(
            *report_key,
            "bucket",
            "entries.series",
            "entries.probes",
            "entries.responders",
        )
    )


def compute_count_changes(
    old_counts: DataFrame, observations: DataFrame, new_observations: DataFrame
) -> DataFrame:
    """Compute the ``insert``, ``update`` and ``delete`` changes to the key counts caused by ``new_observations``.

    ``observations`` must already include the new rows. Buckets that end before a report's earliest new row are
    not recomputed. This is also safe when the bucket origin shifts, because the row that shifts it precedes all
    existing buckets.
    """
    cutoffs = materialize(
        new_observations.groupBy(DELAY_REPORT_KEY).agg(
            F.expr("min(ts - width) AS settled")
        )
    )
    # Collect the earliest cutoff as a literal so the filter is pushed down and the scans skip older files.
    min_cutoff = F.lit(cutoffs.agg(F.min("settled")).first()[0]).cast("long")

    def filter_after_cutoff(
        df: DataFrame, time_col: str, distribution_col: str
    ) -> DataFrame:
        with_cutoff = join_lookup(
            df.filter(F.col(time_col) > min_cutoff),
            cutoffs,
            DELAY_REPORT_KEY,
            [distribution_col],
        )
        return with_cutoff.filter(F.col("bucket") > F.col("settled")).drop("settled")

    new_counts = key_counts(
        filter_after_cutoff(observations, "ts", "vp"), DELAY_REPORT_KEY
    )
    return diff_key_counts(
        filter_after_cutoff(old_counts, "bucket", "bucket"), new_counts
    )


def diff_key_counts(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the rows that differ between two ``key_counts`` outputs, with the old values and the ``change`` type."""
    old_counts = old_counts.withColumnsRenamed(
        {name: f"old_{name}" for name in KEY_COUNT_VALUE_SCHEMA.names}
    )
    is_updated = (F.col("probes") != F.col("old_probes")) | (
        F.col("responders") != F.col("old_responders")
    )
    change_type = (
        F.when(F.col("old_probes").isNull(), "insert")
        .when(F.col("probes").isNull(), "delete")
        .when(is_updated, "update")
    )
    return (
        new_counts.join(old_counts, KEY_COUNT_KEY_SCHEMA.names, "full")
        .withColumn("change", change_type)
        .dropna(subset="change")
    )
