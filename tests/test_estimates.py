"""Compare estimates with exact counts on edge-case tables and on groups that exceed a sketch's capacity."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import functions as F

from keyturn.operators import sketches
from keyturn.plans import estimates
from tests.support import assert_same_rows, run_reference_sql


def day(ts: int) -> str:
    return datetime.fromtimestamp(ts, UTC).date().isoformat()


def assert_quantiles(values: list[float], quantiles: dict[float, float]) -> None:
    for fraction, estimate in quantiles.items():
        assert min(values) <= estimate <= max(values)
        assert (
            sum(value < estimate for value in values)
            <= (fraction + 0.005) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (fraction - 0.005) * len(values) - 1
        )


def test_small_group_vp_counts_are_exact(spark, odd_dir):
    assert_same_rows(
        estimates.approx_key_visibility(spark, odd_dir),
        run_reference_sql("vps_per_key", odd_dir),
    )


def test_large_group_estimates_are_accurate_and_invariant_to_duplicates_and_order(
    spark,
):
    observations_df = spark.range(150_000).selectExpr(
        "0 AS bucket",
        "'4' AS target",
        "'DS' AS key_class",
        "int(id >= 100000) AS key_tag",
        "string(id % 120000) AS vp",
    )
    baseline = sketches.estimate_key_counts(observations_df, []).collect()
    for row in baseline:
        assert math.isclose(
            row.probes, 50_000 if row.key_tag else 100_000, rel_tol=0.03
        )
        assert math.isclose(row.responders, 120_000, rel_tol=0.03)
    assert_same_rows(
        sketches.estimate_key_counts(
            observations_df.union(observations_df).repartition(5), []
        ),
        baseline,
    )
    assert_same_rows(
        sketches.estimate_key_counts(observations_df.coalesce(1), []), baseline
    )


def test_reach_counts_distinct_vps_across_zones_and_days(spark, odd_dir):
    groups = defaultdict(list)
    for row in run_reference_sql("load_observations", odd_dir):
        for group in product([str(row.zone_id), "all"], [day(row.ts), "all"]):
            groups[group].append(row.vp)
    expected = [(*group, len(vps), len(set(vps))) for group, vps in groups.items()]
    assert_same_rows(estimates.approx_vp_reach(spark, odd_dir), expected)


def test_arrival_lag_quantiles(spark, odd_dir):
    goals = {
        row.msm_id: row.monitoring_goal
        for row in run_reference_sql("registered", odd_dir)
    }
    groups = defaultdict(list)
    for row in run_reference_sql("offered_results", odd_dir):
        if row.msm_id in goals and row.stored_timestamp is not None:
            groups[goals[row.msm_id], day(row.timestamp)].append(
                row.stored_timestamp - row.timestamp
            )
    result = estimates.approx_arrival_lag(spark, odd_dir).collect()
    expected = [
        (*group, len(lags), sum(lag > 300 for lag in lags))
        for group, lags in groups.items()
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for row in result:
        assert_quantiles(
            groups[row[:2]], {0.5: row.p50_s, 0.95: row.p95_s, 0.99: row.p99_s}
        )


def assert_heavy_hitters(result: list, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {
        address for address, count in exact_counts.items() if count >= total / 100
    } <= {row.address for row in result}
    for row in result:
        assert row.total == total and exact_counts[row.address] >= total / 200
        assert abs(row.observations - exact_counts[row.address]) <= total / 200


def test_finds_heavy_hitter_resolvers_in_store(spark, odd_dir):
    stored_rows = (
        row
        for row in run_reference_sql("parsed_rows", odd_dir)
        if row.monitoring_goal in ("propdelay", "trustchain")
    )
    exact_counts = Counter(row.vp.partition("_")[2] for row in stored_rows)
    assert_heavy_hitters(
        estimates.heavy_resolvers(spark, odd_dir).collect(), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    address_expr = "if(id % 100 = 0, 'just', if(id % 201 = 1, 'not', if(id % 3 = 0, 'huge', string(id))))"
    observations_df = spark.range(0, 120_000, numPartitions=70).select(
        F.expr(f"'1_' || {address_expr}").alias("vp")
    )
    exact_counts = Counter(vp[2:] for vp in observations_df.toPandas().vp)
    assert_heavy_hitters(
        sketches.find_heavy_hitter_addresses(observations_df).collect(), exact_counts
    )
