"""Plan incremental fetches of raw results from each measurement's high-water mark."""

from __future__ import annotations

from itertools import chain, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.joins import fits_broadcast, join_lookup
from keyturn.model import ANALYSIS_KEY, DAY_S, MEASUREMENT_KEY, OVERLAP_S
from keyturn.operators.responses import enrich_results
from keyturn.operators.running import accumulate

# These limit the size of the scan predicate and the broadcast table. They never change which results are fetched.
_NAMED_STRAGGLERS = 5000
_NUM_TIERS = 32
_LOWER_BOUND_SLOTS = 1 << 18


def with_fetch_start(registry: DataFrame, latest: DataFrame) -> DataFrame:
    """Add each measurement's high-water ``mark`` and ``fetch_from``: just before the mark, else its registration time.

    If a measurement was first fetched from its registration time, ``fetch_from`` never precedes that time.
    Otherwise fetching would not be idempotent: a second run could store additional rows.
    """
    registered_ts = F.col("registered_ts")
    max_timestamps = latest.groupBy(MEASUREMENT_KEY).agg(
        F.max("last_ts").alias("latest"),
        F.max(F.when(F.col("inherited"), F.col("last_ts"))).alias("latest_inherited"),
    )
    watermark = F.when(F.col("latest") >= registered_ts, F.col("latest"))
    lower_bound = F.when(F.col("latest_inherited") >= registered_ts, None).otherwise(
        registered_ts
    )
    return registry.join(max_timestamps, MEASUREMENT_KEY, "left").select(
        *registry.columns,
        watermark.alias("mark"),
        F.greatest(watermark - OVERLAP_S, lower_bound).alias("fetch_from"),
    )


def prefilter_due_results(results: DataFrame, fetch_starts: DataFrame) -> DataFrame:
    """Return a superset of the raw results at or after their measurement's ``fetch_from``, without shuffling them.

    A single global lower bound would be held back by any measurement that stopped long ago. Instead, the furthest
    behind are listed by id in tiers of days, and all others share the next bound. The bounds are literals, so they
    are pushed down to the scan. If too many measurements lag to list, a fixed-size broadcast table filters further.
    """
    oldest = (
        fetch_starts.select("fetch_from", "msm_id")
        .orderBy("fetch_from")
        .take(_NAMED_STRAGGLERS + 1)
    )
    if not oldest:
        return results.limit(0)
    days = [
        list(rows) for _, rows in groupby(oldest, lambda row: row.fetch_from // DAY_S)
    ]
    predicates = [f"timestamp >= {days.pop()[0].fetch_from}L"]
    days_per_tier = len(days) // _NUM_TIERS + 1
    for offset in range(0, len(days), days_per_tier):
        tier = list(chain(*days[offset : offset + days_per_tier]))
        predicates.append(
            f"msm_id IN ({', '.join(f'{row.msm_id}L' for row in tier)}) AND timestamp >= {tier[0][0]}L"
        )
    results = results.filter(" OR ".join(predicates))
    if len(oldest) <= _NAMED_STRAGGLERS or fits_broadcast(fetch_starts):
        return results
    slot = F.pmod("msm_id", F.lit(_LOWER_BOUND_SLOTS))
    lower_bounds = fetch_starts.groupBy(slot.alias("slot")).agg(
        F.min("fetch_from").alias("floor")
    )
    return results.join(
        F.broadcast(lower_bounds),
        (slot == F.col("slot")) & F.expr("timestamp >= floor"),
        "left_semi",
    )


def is_behind(stop_ts: Column | int) -> Column:
    """Check whether a measurement may be missing results up to ``stop_ts``."""
    return F.col("mark").isNull() | (F.col("mark") < stop_ts)


def is_due(ts: Column, stop_ts: Column | int) -> Column:
    """Check whether a fetch up to ``stop_ts`` reads the measurement's results with timestamp ``ts``."""
    return is_behind(stop_ts) & ts.between(F.col("fetch_from"), stop_ts)


def filter_due_results(
    results: DataFrame, fetch_starts: DataFrame, stop_ts: Column | int
) -> DataFrame:
    """Return the raw results read by a fetch up to ``stop_ts``, enriched with the ``with_fetch_start`` columns."""
    return enrich_results(
        prefilter_due_results(results, fetch_starts), fetch_starts
    ).filter(is_due(F.col("timestamp"), stop_ts))


def plan_fetches(
    requests: DataFrame, fetch_starts: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the fetch mode (``full``, ``resume`` or ``skip``) and result count per command and selected measurement.

    All fetches of a measurement start at the same time, so each count is a running total of its per-second
    counts. The results are counted only once, regardless of how many commands request them.
    """
    counts_per_second = (
        enrich_results(
            prefilter_due_results(results, fetch_starts),
            fetch_starts.select("msm_id", "fetch_from"),
        )
        .filter(F.col("timestamp") >= F.col("fetch_from"))
        .groupBy("msm_id", F.col("timestamp").alias("to_ts"))
        .agg(F.count("*").alias("results"))
    )
    fetches = join_lookup(requests, fetch_starts, ANALYSIS_KEY, ["command_id"]).select(
        "command_id", "msm_id", "mark", "fetch_from", "to_ts", F.lit(0).alias("results")
    )
    needs_fetch = is_behind(F.col("to_ts"))
    return (
        fetches.unionByName(counts_per_second, allowMissingColumns=True)
        .transform(accumulate, "results", F.sum, ["msm_id"], F.col("to_ts"))
        .filter(F.col("command_id").isNotNull())
        .select(
            *("command_id", "msm_id", "mark"),
            F.when(F.col("mark").isNull(), "full")
            .when(needs_fetch, "resume")
            .otherwise("skip")
            .alias("mode"),
            F.when(needs_fetch, F.col("fetch_from")).alias("fetch_from"),
            "to_ts",
            F.when(needs_fetch, F.col("results")).otherwise(0).alias("results"),
        )
    )


def compute_merge_stats(
    fetch_starts: DataFrame,
    stored: DataFrame,
    incoming: DataFrame,
    added: DataFrame,
    stop_ts: int,
) -> DataFrame:
    """Count stored, incoming, added and total rows per measurement, plus added rows that no fetch would read."""
    recovered = join_lookup(
        added,
        fetch_starts.select("msm_id", "mark", "fetch_from"),
        ["msm_id"],
        ["ts", "vp"],
    ).filter(~is_due(F.col("ts"), stop_ts))
    metric_dfs = {
        "stored_rows": stored,
        "offered_rows": incoming,
        "added_rows": added,
        "recovered_rows": recovered,
    }
    stats = fetch_starts.select("msm_id", "zone_id")
    for metric, df in metric_dfs.items():
        stats = stats.join(
            df.groupBy("msm_id").agg(F.count("*").alias(metric)), "msm_id", "left"
        )
    return stats.fillna(0).withColumn(
        "total_rows", F.col("stored_rows") + F.col("added_rows")
    )
