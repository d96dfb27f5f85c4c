"""Aggregate trust states over time, across a probe's resolvers and across zones.

``states`` is always the output of ``compute_vp_states``. It has one row per VP and bucket, so a per-VP window
is bounded by the length of the history. Functions that compare buckets also require a ``width`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.functions.addresses import is_local, vp_address, vp_probe
from keyturn.functions.shares import percent
from keyturn.functions.times import start_of_day, utc_date
from keyturn.model import IP_FAMILIES, STATES
from keyturn.operators.running import in_periods, without_repeats
from keyturn.operators.trust import classified_total, count_states

RESOLVER_KEY = ["zone_id", "target", "vp"]

# Alert when a bucket's bogus share is at least this many percentage points above the preceding BASELINE_BUCKETS.
ALERT_THRESHOLD_POINTS = 10
BASELINE_BUCKETS = 3


def _state_at_offset(offset: int, *partition_cols: str) -> Column:
    """Return the VP's state exactly ``offset`` buckets later, or null if its window partition has no such row."""
    window = Window.partitionBy(*RESOLVER_KEY, *partition_cols).orderBy("bucket")
    is_contiguous = F.lead("bucket", offset).over(window) == F.col(
        "bucket"
    ) + offset * F.col("width")
    return F.when(is_contiguous, F.lead("state", offset).over(window))


def count_state_transitions(states: DataFrame) -> DataFrame:
    """Count VPs per bucket, IP family and state transition, using ``absent`` for a missing previous state."""
    return (
        states.withColumn("ts", F.col("bucket"))
        .transform(in_periods, look_back=F.col("width"))
        .withColumn(
            "from_state", F.coalesce(_state_at_offset(-1, "period"), F.lit("absent"))
        )
        .transform(without_repeats)
        .groupBy(
            "zone_id",
            "bucket",
            "target",
            "from_state",
            F.col("state").alias("to_state"),
        )
        .agg(F.count("*").alias("vps"))
    )


def find_failure_episodes(states: DataFrame) -> DataFrame:
    """Find each VP's runs of consecutive bogus buckets, with the states immediately before and after.

    Run boundaries are detected in daily partitions padded with one bucket on each side, so only the boundary
    rows of a VP's history are shuffled to a single task.
    """
    is_start, is_end = (
        ~F.col(neighbour).eqNullSafe("bogus") for neighbour in ("before", "after")
    )
    days = F.array(
        *(
            start_of_day(F.col("bucket") + offset * F.col("width"))
            for offset in (-1, 0, 1)
        )
    )
    return (
        states.withColumn("day", F.explode(F.array_distinct(days)))
        .withColumns(
            {"before": _state_at_offset(-1, "day"), "after": _state_at_offset(1, "day")}
        )
        .filter(
            (F.col("day") == start_of_day(F.col("bucket")))
            & (F.col("state") == "bogus")
            & (is_start | is_end)
        )
        .withColumn(
            "episode",
            F.count_if(is_start).over(
                Window.partitionBy(RESOLVER_KEY).orderBy("bucket")
            ),
        )
        .groupBy(*RESOLVER_KEY, "episode")
        .agg(
            F.min("bucket").alias("start_ts"),
            F.max(F.col("bucket") + F.col("width")).alias("end_ts"),
            F.expr("(max(bucket) - min(bucket)) DIV max(width) + 1 AS buckets"),
            F.min_by("before", "bucket").alias("state_before"),
            F.max_by("after", "bucket").alias("state_after"),
        )
        .drop("episode")
    )


def _with_baseline(totals: DataFrame) -> DataFrame:
    """Add ``was_bogus`` and ``was_total``, summed over the preceding ``BASELINE_BUCKETS`` rows."""
    baseline_window = (
        Window.partitionBy("zone_id", "target")
        .orderBy("bucket")
        .rowsBetween(-BASELINE_BUCKETS, -1)
    )
    return totals.withColumns(
        {
            f"was_{name}": F.sum(name).over(baseline_window)
            for name in ("bogus", "total")
        }
    )


def compare_to_baseline(totals: DataFrame) -> DataFrame:
    """Add ``bogus_share``, ``baseline_share`` and ``jumped``, which flags an increase of at least the threshold."""
    # Cross-multiply as decimals so that floating-point error cannot hide an increase of exactly the threshold.
    bogus, total, baseline_bogus, baseline_total = (
        F.col(name).cast("decimal(16, 0)")
        for name in ("bogus", "total", "was_bogus", "was_total")
    )
    return totals.withColumns(
        {
            "bogus_share": percent("bogus", "total"),
            "baseline_share": percent("was_bogus", "was_total"),
            "jumped": (bogus * baseline_total - baseline_bogus * total) * 100
            >= total * baseline_total * ALERT_THRESHOLD_POINTS,
        }
    )


def detect_bogus_spikes(totals: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Return the buckets whose bogus share spiked.

    ``changed_ts`` is the last time the zone published a new key before the end of the bucket.
    """
    alert_cols = [
        "zone_id",
        "target",
        "bucket",
        "total",
        "bogus_share",
        "baseline_share",
    ]
    key_changes = new_keys.groupBy("zone_id").agg(
        F.collect_set("first_published").alias("changes")
    )
    prior_changes = F.filter(
        "changes", lambda change_ts: change_ts < F.col("bucket") + F.col("width")
    )
    spikes = compare_to_baseline(
        _with_baseline(totals.filter(F.col("total") > 0))
    ).filter("jumped")
    return spikes.join(key_changes, "zone_id", "left").select(
        *alert_cols, F.array_max(prior_changes).alias("changed_ts")
    )


def compute_probe_outcomes(states: DataFrame) -> DataFrame:
    """Count probes by outcome per zone and bucket, assuming that a client fails over to its other resolvers."""
    outcome = (
        F.when(F.col("bogus") == classified_total(), "cut_off")
        .when(F.col("bogus") > 0, "degraded")
        .when(F.col("insecure") == 0, "validating")
        .otherwise("unprotected")
    )
    counts = (
        F.count_if(F.col("outcome") == name).alias(name)
        for name in ("cut_off", "degraded", "validating", "unprotected")
    )
    return (
        states.filter(F.col("state") != "inconsistent")
        .groupBy("zone_id", "bucket", vp_probe(F.col("vp")))
        .agg(*count_states())
        .withColumn("outcome", outcome)
        .groupBy("zone_id", "bucket")
        .agg(F.count("*").alias("probe_count"), *counts)
    )


def compare_ip_families(states: DataFrame) -> DataFrame:
    """Count dual-stack probes per zone and bucket, by the IP families in which all their classified VPs are bogus."""
    all_bogus_flags = (
        F.bool_and(F.when(F.col("target") == family, F.col("state") == "bogus")).alias(
            f"ipv{family}"
        )
        for family in IP_FAMILIES
    )
    ipv4_failed = F.col("ipv4")
    ipv6_failed = F.col("ipv6")
    return (
        states.filter(F.col("state") != "inconsistent")
        .groupBy("zone_id", "bucket", vp_probe(F.col("vp")))
        .agg(*all_bogus_flags)
        .filter(ipv4_failed.isNotNull() & ipv6_failed.isNotNull())
        .groupBy("zone_id", "bucket")
        .agg(
            F.count("*").alias("dual_stack_probes"),
            F.count_if(ipv4_failed & ~ipv6_failed).alias("ipv4_fails"),
            F.count_if(ipv6_failed & ~ipv4_failed).alias("ipv6_fails"),
            F.count_if(ipv4_failed & ipv6_failed).alias("both_fail"),
        )
    )


def rank_failing_resolvers(states: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` shared (non-local) resolvers per zone, ranked by number of failing VPs."""
    rank_window = Window.partitionBy("zone_id").orderBy(
        F.desc("failing_vps"), F.desc("bogus_rows"), "address"
    )
    return (
        states.groupBy("zone_id", "vp")
        .agg(*count_states(["bogus"]))
        .groupBy("zone_id", vp_address(F.col("vp")).alias("address"))
        .agg(
            F.count("*").alias("vps"),
            F.count_if(F.col("bogus") > 0).alias("failing_vps"),
            F.sum("bogus").alias("bogus_rows"),
        )
        .filter((F.col("failing_vps") > 0) & ~is_local(F.col("address")))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("zone_id", "place", "address", "vps", "failing_vps", "bogus_rows")
    )


def roll_up_fleet_states(states: DataFrame) -> DataFrame:
    """Count states across all zones by day and IP family, with subtotals and a grand total labelled ``all``."""
    return (
        states.groupBy(
            utc_date(F.col("bucket")).alias("day"), "target", "zone_id", "vp"
        )
        .agg(*count_states(STATES))
        .cube("day", "target")
        .agg(
            F.count_distinct("zone_id").alias("zone_count"),
            F.count_distinct("vp").alias("vps"),
            *(F.sum(state).alias(state) for state in STATES),
        )
        .filter(F.col("vps") > 0)
        .select(
            F.coalesce(F.col("day").cast("string"), F.lit("all")).alias("utc_day"),
            F.coalesce("target", F.lit("all")).alias("target"),
            *("zone_count", "vps", *STATES),
            percent("bogus", classified_total()).alias("bogus_share"),
        )
    )
