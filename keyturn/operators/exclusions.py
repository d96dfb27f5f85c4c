"""Manage the vantage points excluded from a zone's analyses. Their observations always remain in storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.operators.trust import is_unreliable

EXCLUSION_KEY = ["zone_id", "vp"]


def entries(exclusions: DataFrame) -> DataFrame:
    """Deduplicate a manually edited exclusion table and drop rows with a null VP."""
    return exclusions.filter(F.col("vp").isNotNull()).select(EXCLUSION_KEY).distinct()


def find_unreliable_vps(states: DataFrame) -> DataFrame:
    """Return the VPs that were bogus or inconsistent in at least one bucket, including partial buckets."""
    return entries(states.filter(is_unreliable()))


def apply_edits(exclusions: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest edit for each VP to the exclusions, and add that edit's ``edit_id``."""
    latest_edits = (
        edits.filter(F.col("vp").isNotNull() & F.col("op").isin("add", "remove"))
        .groupBy(EXCLUSION_KEY)
        .agg(F.max(F.struct("edited_ts", "edit_id", "op")).alias("edit"))
    )
    merged = entries(exclusions).join(latest_edits, EXCLUSION_KEY, "full")
    return merged.filter(~F.col("edit.op").eqNullSafe("remove")).select(
        *EXCLUSION_KEY, "edit.edit_id"
    )


def reassess_exclusions(exclusions: DataFrame, states: DataFrame) -> DataFrame:
    """Classify each excluded VP from its states as ``unseen``, ``healthy``, ``recovered`` or ``failing``."""
    vp_stats = (
        states.join(exclusions, EXCLUSION_KEY, "left_semi")
        .groupBy(EXCLUSION_KEY)
        .agg(
            F.count("*").alias("state_rows"),
            F.count_if(is_unreliable()).alias("bad_rows"),
            F.max(F.when(is_unreliable(), F.col("bucket"))).alias("last_bad_bucket"),
            F.max("bucket").alias("last_bucket"),
        )
    )
    verdict = (
        F.when(F.col("state_rows") == 0, "unseen")
        .when(F.col("bad_rows") == 0, "healthy")
        .when(F.col("last_bucket") > F.col("last_bad_bucket"), "recovered")
        .otherwise("failing")
    )
    return (
        entries(exclusions)
        .join(vp_stats, EXCLUSION_KEY, "left")
        .fillna(0, ["state_rows", "bad_rows"])
        .select(
            *EXCLUSION_KEY,
            "state_rows",
            "bad_rows",
            "last_bad_bucket",
            verdict.alias("verdict"),
        )
    )
