"""Approximate counts from bounded-size sketches, for zones with so many probes that exact counts are too expensive.

Distinct VPs are counted with theta sketches. These are exact for small groups, and the estimate depends
only on the set of VPs, not on duplicates or input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.functions.addresses import vp_address
from keyturn.functions.grouping import prepend_hash_key
from keyturn.functions.times import utc_date
from keyturn.operators.visibility import CELL_KEY

# A sketch retains at most 2 ** 14 hashes (128 kB). Above that cardinality, its standard error is 0.8 percent.
SKETCH_LG_NOM_ENTRIES = 14

# A heavy hitter is an address with at least 1 percent of all rows. To avoid false negatives, the threshold is
# lowered by more than the error bound of a sketch with this many counters.
HEAVY_HITTER_THRESHOLD = 0.0075
HEAVY_HITTER_COUNTERS = 4096
# Per-task sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 64


def _vp_sketch_agg() -> Column:
    # Hash the VP first, because theta sketches ignore empty strings.
    return F.theta_sketch_agg(F.xxhash64("vp"), SKETCH_LG_NOM_ENTRIES).alias("sketch")


def _sketch_union_agg() -> Column:
    return F.theta_union_agg("sketch", SKETCH_LG_NOM_ENTRIES)


def estimate_key_counts(
    observations_df: DataFrame, report_cols: Sequence[str]
) -> DataFrame:
    """Approximate ``key_counts``. One sketch per key is shuffled, and their union gives the responders per key class."""
    cell_cols = [*report_cols, *CELL_KEY]
    responders = F.theta_sketch_estimate(
        _sketch_union_agg().over(Window.partitionBy(cell_cols))
    )
    probes = F.least(F.theta_sketch_estimate("sketch"), "responders")
    return (
        observations_df.groupBy(*prepend_hash_key(*cell_cols, "key_tag"))
        .agg(_vp_sketch_agg())
        .withColumn("responders", responders)
        .select(*cell_cols, "key_tag", probes.alias("probes"), "responders")
    )


def build_daily_vp_sketches(observations_df: DataFrame) -> DataFrame:
    """Count observations and build a ``sketch`` of their VPs per zone and UTC day."""
    # Spark sorts all of a task's rows when building many sketches, so pre-aggregate to one row per VP and day.
    daily_vp_counts_df = observations_df.groupBy(
        "zone_id", utc_date(F.col("ts")).alias("day"), "vp"
    ).count()
    return daily_vp_counts_df.groupBy("zone_id", "day").agg(
        F.sum("count").alias("observations"), _vp_sketch_agg()
    )


def roll_up_vp_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge the output of ``build_daily_vp_sketches`` by zone and day, by zone, by day, and overall (``all``)."""

    def dimension_label(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit("all"))

    return (
        sketches_df.cube("zone_id", "day")
        .agg(
            F.sum("observations").alias("rows"),
            F.theta_sketch_estimate(_sketch_union_agg()).alias("vps"),
        )
        .filter(F.col("rows") > 0)
        .select(
            dimension_label("zone_id").alias("zone_label"),
            dimension_label("day").alias("utc_day"),
            F.col("rows").alias("observations"),
            "vps",
        )
    )


def find_heavy_hitter_addresses(observations_df: DataFrame) -> DataFrame:
    """Find the addresses that account for roughly 1 percent of rows or more, using a frequent-items sketch."""
    top_k = int(1 / HEAVY_HITTER_THRESHOLD) * 2
    return (
        observations_df.select(
            vp_address(F.col("vp")).alias("address"),
            F.spark_partition_id().alias("task"),
        )
        .groupBy(F.col("task") % MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(address, {HEAVY_HITTER_COUNTERS})").alias(
                "summary"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(summary, {HEAVY_HITTER_COUNTERS})").alias(
                "summary"
            ),
            F.sum("rows").alias("total"),
        )
        .select(F.inline(F.expr(f"approx_top_k_estimate(summary, {top_k})")), "total")
        .toDF("address", "observations", "total")
        .filter(F.col("observations") >= F.col("total") * HEAVY_HITTER_THRESHOLD)
    )
