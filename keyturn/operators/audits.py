"""Data quality checks: stored rows that no analysis uses, missed polls, and unnecessary measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyturn.functions.times import start_of_day
from keyturn.joins import join_lookup
from keyturn.model import DAY_S, PUBLICATION
from keyturn.operators.exclusions import EXCLUSION_KEY, entries
from keyturn.operators.registry import poll_interval
from keyturn.operators.responses import enrich_results
from keyturn.sources.scratch import materialize

# A measurement is considered silent after this many polling intervals without a result.
MAX_MISSED_POLLS = 3


def audit_stored_rows(
    parsed: DataFrame, registry: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Return the row count and time range of the ``parse_payloads`` output per measurement and verdict."""
    definition = F.struct("monitoring_goal", "query_type", "target")
    registered = registry.select(
        "msm_id", "zone_id", "registered_ts", definition.alias("ordered_as")
    )
    verdict = (
        F.when(F.col("zone_id").isNull(), "unregistered")
        .when(definition != F.col("ordered_as"), "mismatched")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("excluded"), "excluded")
        .when(F.col("ts") < F.col("registered_ts"), "early")
        .otherwise("ok")
    )
    return (
        join_lookup(parsed, registered, ["msm_id"], ["ts", "vp"], "left")
        .join(
            entries(exclusions).withColumn("excluded", F.lit(True)),
            EXCLUSION_KEY,
            "left",
        )
        .groupBy("msm_id", verdict.alias("verdict"))
        .agg(
            F.count("*").alias("stored_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def compute_poll_coverage(results: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the poll count, longest gap between polls and number of missed polls per measurement and probe."""
    intervals = registry.select("msm_id", poll_interval().alias("interval"))
    polls = enrich_results(
        results.select("msm_id", "prb_id", "timestamp"), intervals
    ).distinct()
    ts = F.col("timestamp")
    group_keys = ["msm_id", "prb_id", "interval"]
    initial_stats = {
        "polls": F.lit(1),
        "first_ts": ts,
        "last_ts": ts,
        "longest_gap_s": F.lit(None),
        "missed": F.lit(0),
    }
    daily_runs = _merge_poll_runs(
        polls.withColumns({"day": start_of_day(ts), **initial_stats}),
        [*group_keys, "day"],
    )
    return _merge_poll_runs(daily_runs, group_keys).drop("interval")


def _merge_poll_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate runs of polls by ``keys``, accounting for the gaps between consecutive runs."""
    gap = F.col("first_ts") - F.lag("last_ts").over(
        Window.partitionBy(keys).orderBy("first_ts")
    )
    missed_in_gap = F.greatest(
        F.floor(F.col("gap") / F.col("interval") + 0.5) - 1, F.lit(0)
    )
    return (
        runs.withColumn("gap", gap)
        .groupBy(keys)
        .agg(
            F.sum("polls").alias("polls"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max(F.greatest("longest_gap_s", "gap")).alias("longest_gap_s"),
            F.sum(F.col("missed") + missed_in_gap).alias("missed"),
        )
    )


def _infer_current_time(daily_stats: DataFrame) -> int:
    """Return the latest result timestamp, preferring days with multiple probes, then days with multiple results."""
    candidates = daily_stats.groupBy("day").agg(
        (F.min("least_probe") < F.max("greatest_probe")).alias("two_probes"),
        (F.sum("results") > 1).alias("two_results"),
        F.max("ts").alias("ts"),
    )
    return (
        candidates.agg(
            F.max(F.struct("two_probes", "two_results", "ts"))["ts"]
        ).first()[0]
        or 0
    )


def audit_measurements(
    registry: DataFrame,
    results: DataFrame,
    server_addresses: DataFrame,
    now: int | None,
) -> DataFrame:
    """Reconcile each measurement's running flag with its ``results (msm_id, probe, ts)``.

    If ``now`` is None, it is inferred from the results of registered measurements, in a way that is robust to
    clock skew on a single probe. Results more than a day after ``now`` are ignored.
    """
    daily_stats = results.groupBy("msm_id", start_of_day(F.col("ts")).alias("day")).agg(
        F.max("ts").alias("ts"),
        F.count("*").alias("results"),
        F.min(F.xxhash64("probe")).alias("least_probe"),
        F.max(F.xxhash64("probe")).alias("greatest_probe"),
    )
    registered_stats = materialize(daily_stats.join(registry, "msm_id", "left_semi"))
    now = _infer_current_time(registered_stats) if now is None else now
    latest_results = (
        registered_stats.filter(F.col("ts") <= now + DAY_S)
        .groupBy("msm_id")
        .agg(F.max("ts").alias("last_result_ts"))
    )
    is_silent = (
        now - F.greatest("last_result_ts", "registered_ts")
        > poll_interval() * MAX_MISSED_POLLS
    )
    dedup_key = ["zone_id", "monitoring_goal", "query_type", "target"]
    registration_order = F.struct("registered_ts", "msm_id")
    earliest_running = (
        registry.filter("running")
        .groupBy(dedup_key)
        .agg(F.min(registration_order).alias("eldest"))
    )
    listed_servers = server_addresses.select(
        "zone_id", F.col("address").alias("target"), "ns_name"
    )
    verdict = (
        F.when(
            ~F.col("running") & F.col("last_result_ts").isNotNull() & ~is_silent,
            "still_delivering",
        )
        .when(~F.col("running"), "stopped")
        .when(is_silent, "silent")
        .when(
            (F.col("monitoring_goal") == PUBLICATION) & F.col("ns_name").isNull(),
            "unlisted_server",
        )
        .when(registration_order != F.col("eldest"), "duplicate")
        .otherwise("ok")
    )
    return (
        registry.join(latest_results, "msm_id", "left")
        .join(earliest_running, dedup_key, "left")
        .join(listed_servers, ["zone_id", "target"], "left")
        .select("msm_id", *dedup_key, "last_result_ts", verdict.alias("verdict"))
    )
