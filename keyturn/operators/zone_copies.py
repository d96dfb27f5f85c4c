"""Detect name servers that lag behind a zone's signer. A later SOA signature expiry indicates a newer zone version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyturn.joins import join_lookup
from keyturn.model import PUBLICATION
from keyturn.operators.running import runs
from keyturn.operators.signed_answers import SignedAnswers
from keyturn.sources.scratch import materialize

_SERVER_KEY = ["zone_id", "target"]
_ZONE_VERSION_KEY = ["zone_id", "expiry"]


def _compute_superseded_times(answers: DataFrame) -> DataFrame:
    """For each zone version, compute when any server first served a newer one.

    A server that signs on the fly produces one version per answer, so versions are binned by expiry into ranges
    of about a day to bound the window partition size.
    """
    versions = answers.groupBy(
        *_ZONE_VERSION_KEY, F.shiftright("expiry", 16).alias("stretch")
    ).agg(F.min("ts").alias("ts"))

    def newer_versions_window(order_col: str, *partition_cols: str) -> Window:
        return (
            Window.partitionBy("zone_id", *partition_cols)
            .orderBy(F.desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    later_bins_min_ts = (
        F.min(F.min("ts")).over(newer_versions_window("stretch")).alias("beyond")
    )
    same_bin_min_ts = F.min("ts").over(newer_versions_window("expiry", "stretch"))
    joined = versions.join(
        versions.groupBy("zone_id", "stretch").agg(later_bins_min_ts),
        ["zone_id", "stretch"],
    )
    return joined.select(
        *_ZONE_VERSION_KEY, F.least(same_bin_min_ts, "beyond").alias("superseded_ts")
    )


def find_stale_periods(signed_answers: SignedAnswers) -> DataFrame:
    """Find the periods in which each server served a zone version superseded more than one polling interval earlier."""
    answers = materialize(
        signed_answers.of_type("soa", [PUBLICATION])
        .groupBy(*_SERVER_KEY, "pub_interval", "ts")
        .agg(F.max(F.array_max("signatures.expiration")).alias("expiry"))
        .dropna(subset="expiry")
    )
    return (
        join_lookup(
            answers,
            _compute_superseded_times(answers),
            _ZONE_VERSION_KEY,
            ["target", "ts"],
        )
        .withColumn("max_lag_s", F.try_subtract("ts", "superseded_ts"))
        .withColumn("min_margin_s", F.try_subtract("expiry", "ts"))
        .withColumn("stale", F.expr("(max_lag_s > pub_interval) IS TRUE"))
        .transform(runs, _SERVER_KEY, "stale", max_lag_s=F.max, min_margin_s=F.min)
        .withColumn(
            "next_ts",
            F.lead("first_ts").over(
                Window.partitionBy(_SERVER_KEY).orderBy("first_ts")
            ),
        )
        .filter("stale")
        .select(
            *_SERVER_KEY,
            "first_ts",
            "last_ts",
            "next_ts",
            "polls",
            "max_lag_s",
            "min_margin_s",
        )
    )
