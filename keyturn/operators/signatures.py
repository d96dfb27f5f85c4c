"""Signature analysis: which keys sign a zone, and when its signatures do not match its keys.

Answers are never self-joined to neighbouring answers. Each only needs the latest answer as of a given time,
so ``accumulate`` is used as an as-of join, partitioned by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.functions.times import start_of_day
from keyturn.joins import join_lookup, join_ranges
from keyturn.model import DELAY_GOALS, PROPAGATION, PUBLICATION
from keyturn.operators.running import accumulate, runs
from keyturn.operators.signed_answers import (
    SignedAnswers,
    collect_distinct_elements,
    signers,
)
from keyturn.sources.scratch import materialize

_SERVER_GOALS = [PUBLICATION]
_SIGNER_KEY = ["zone_id", "name"]


def compute_daily_coverage(archive: SignedAnswers) -> DataFrame:
    """Compute VP coverage and time to signature expiry per zone, goal, day and signer of the DNSKEY set."""
    day_cols = ["zone_id", "monitoring_goal", "day_ts"]
    signer = F.col("signer")
    # Each answer also gets a row with a null signer, which is used to count all responders.
    signer_names = F.when(
        F.size("signatures") > 0, F.array_distinct(signers())
    ).otherwise(F.lit(["none"]))
    signer_signatures, signer_keys = (
        F.filter(array_col, lambda record: record["name"] == signer)
        for array_col in ("signatures", "keys")
    )
    expiry_margin = F.try_subtract(F.array_max(signer_signatures.expiration), "ts")
    return (
        archive.with_keys(DELAY_GOALS)
        .withColumns(
            {
                "day_ts": start_of_day(F.col("ts")),
                "signer": F.explode(F.array_append(signer_names, None)),
            }
        )
        .groupBy(*day_cols, "signer", "vp")
        .agg(
            F.min(F.array_min(signer_keys.flags)).alias("flags"),
            F.bool_or(
                F.array_contains(signer_signatures.current, True)
                & (F.size(signer_keys) > 0)
            ).alias("covered"),
            F.min(expiry_margin).alias("min_margin_s"),
            F.max(expiry_margin).alias("max_margin_s"),
        )
        .groupBy(*day_cols, "signer")
        .agg(
            F.min("flags").alias("flags"),
            F.count("*").alias("responders"),
            F.count("*").alias("vps"),
            F.count_if("covered").alias("covered"),
            F.min("min_margin_s").alias("min_margin_s"),
            F.max("max_margin_s").alias("max_margin_s"),
        )
        .withColumn(
            "responders", F.max("responders").over(Window.partitionBy(day_cols))
        )
        .filter(signer.isNotNull())
    )


def compute_signer_lifetimes(archive: SignedAnswers) -> DataFrame:
    """Compute when each key signed zone data at the servers, and whether cached answers could fail validation."""

    def ts_for_goal(goal: str) -> Column:
        return F.when(F.col("monitoring_goal") == goal, F.col("ts"))

    lifetimes_df = (
        archive.of_type("soa", DELAY_GOALS)
        .select("zone_id", "monitoring_goal", "ts", F.inline("signatures"))
        .groupBy(*_SIGNER_KEY, "algorithm", "key_tag")
        .agg(
            F.min(ts_for_goal(PUBLICATION)).alias("first_signed"),
            F.max(ts_for_goal(PUBLICATION)).alias("last_signed"),
            F.min(ts_for_goal(PROPAGATION)).alias("first_resolved"),
            F.max(ts_for_goal(PROPAGATION)).alias("last_resolved"),
        )
        .dropna(subset="first_signed")
    )
    exposure_defaults = {"exposed": 0, "used_early": False, "dropped_early": False}
    return (
        lifetimes_df.join(_find_exposed_answers(archive), _SIGNER_KEY, "left")
        .fillna(exposure_defaults)
        .drop("name")
    )


def _find_exposed_answers(archive: SignedAnswers) -> DataFrame:
    """Count, per signer, the answers that could be cached alongside a key set containing none of their signers."""
    key_sets_df = materialize(
        archive.with_keys(_SERVER_GOALS)
        .selectExpr("zone_id", "ts", "keys.name AS names")
        .distinct()
    )
    key_lifetimes = key_sets_df.withColumn("name", F.explode("names")).groupBy(
        _SIGNER_KEY
    )
    key_lifetimes = key_lifetimes.agg(
        F.min("ts").alias("first_held"), F.max("ts").alias("last_held")
    )
    # A cached key set may have been fetched at any time from one TTL before the answer until the answer expires.
    cache_windows_df = materialize(
        archive.of_type("soa", _SERVER_GOALS)
        .select(
            "*",
            F.sort_array(F.array_distinct(signers())).alias("signers"),
            F.inline("signatures"),
        )
        .groupBy(
            *_SIGNER_KEY, "signers", "target", "ts", F.expr("ts - ttl_dnskey AS opens")
        )
        .agg(F.max(F.expr("ts + original_ttl")).alias("closes"))
    )
    signer_set_cols = ["zone_id", "signers"]
    window_bounds_df = cache_windows_df.groupBy(signer_set_cols).agg(
        F.min("opens").alias("opens"), F.max("closes").alias("closes")
    )
    mismatches_df = (
        join_ranges(
            key_sets_df,
            window_bounds_df,
            ["zone_id"],
            "ts",
            F.col("opens"),
            F.col("closes"),
        )
        .filter("NOT arrays_overlap(names, signers)")
        .selectExpr(*signer_set_cols, "ts AS until", "ts AS clash")
    )
    # For each window, look up its latest mismatch overall and its latest one before the key was first served.
    as_of_times = F.array_distinct(
        F.array("closes", F.least("closes", F.col("first_held") - 1))
    )
    return (
        join_lookup(cache_windows_df, key_lifetimes, _SIGNER_KEY, ["ts"], "left")
        .withColumn("until", F.explode(as_of_times))
        .unionByName(mismatches_df, allowMissingColumns=True)
        .transform(accumulate, "clash", F.max, signer_set_cols, F.col("until"))
        .filter("clash >= opens")
        .groupBy(_SIGNER_KEY)
        .agg(
            F.count_distinct("target", "ts").alias("exposed"),
            F.expr("bool_or(first_held IS NULL OR clash < first_held) AS used_early"),
            F.expr("bool_or(last_held IS NULL OR clash > last_held) AS dropped_early"),
        )
    )


def find_signing_outages(archive: SignedAnswers) -> DataFrame:
    """Find each server's runs of DNSKEY or SOA answers that break the chain of trust with the same ``cause``."""
    series_cols = ["zone_id", "query_type", "target"]
    empty_array = F.array().cast("array<string>")

    def aggregate_by_timestamp(
        answers_df: DataFrame, trusted_names: Column, *group_cols: str
    ) -> DataFrame:
        conditions = {
            "signers": "true",
            "current": "s.current",
            "expired": "s.expiration < ts",
        }
        signer_aggs = (
            collect_distinct_elements(signers(condition)).alias(name)
            for name, condition in conditions.items()
        )
        return answers_df.groupBy(*group_cols, "ts").agg(
            collect_distinct_elements(trusted_names).alias("vouched"), *signer_aggs
        )

    def join_latest_anchors(
        answers_df: DataFrame,
        anchors_df: DataFrame,
        join_keys: list[str],
        anchors: Column,
    ) -> DataFrame:
        anchor_updates_df = anchors_df.select(
            *join_keys, "ts", F.struct("ts", "vouched").alias("latest")
        )
        as_of_df = accumulate(
            answers_df.unionByName(anchor_updates_df, allowMissingColumns=True),
            "latest",
            F.max,
            join_keys,
            F.col("ts"),
        )
        return as_of_df.filter(
            "query_type IS NOT NULL AND size(latest.vouched) > 0"
        ).withColumn("anchors", anchors)

    ds_df = aggregate_by_timestamp(
        archive.of_type("ds", _SERVER_GOALS), F.col("ds_names"), "zone_id"
    )
    dnskey_df = materialize(
        aggregate_by_timestamp(
            archive.with_keys(_SERVER_GOALS), F.col("keys.name"), *series_cols
        )
    )
    soa_df = aggregate_by_timestamp(
        archive.of_type("soa", _SERVER_GOALS), empty_array, *series_cols
    )
    cause = (
        F.when(F.size("signers") == 0, "unsigned")
        .when(~F.arrays_overlap("signers", "anchors"), "no_anchor")
        .when(F.arrays_overlap("current", "anchors"), "healthy")
        .when(F.arrays_overlap("expired", "anchors"), "expired")
        .otherwise("premature")
    )
    return (
        join_latest_anchors(
            dnskey_df,
            ds_df,
            ["zone_id"],
            F.array_intersect("vouched", "latest.vouched"),
        )
        .union(
            join_latest_anchors(
                soa_df, dnskey_df, ["zone_id", "target"], F.col("latest.vouched")
            )
        )
        .select(*series_cols, "ts", cause.alias("cause"))
        .transform(runs, series_cols, "cause")
        .withColumn(
            "next_ts",
            F.lead("first_ts").over(
                Window.partitionBy(series_cols).orderBy("first_ts")
            ),
        )
        .filter("cause != 'healthy'")
        .select(*series_cols, "first_ts", "last_ts", "next_ts", "polls", "cause")
    )
