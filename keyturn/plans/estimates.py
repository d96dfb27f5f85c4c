"""Approximate aggregation jobs that accept a small, known error in exchange for bounded memory per group."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.model import DELAY_GOALS, PROPAGATION, TRUST_CHAIN
from keyturn.operators import sketches, traffic
from keyturn.operators.responses import enrich_results
from keyturn.operators.visibility import DELAY_REPORT_KEY
from keyturn.workspace import WorkspaceOptions, Workspace


def approx_key_visibility(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Estimate vantage point counts per key and class, with about 1% error, for zones with very many probes."""
    observations_df = Workspace(spark, data_dir, **options).bucketed(*DELAY_GOALS)
    return sketches.estimate_key_counts(observations_df, DELAY_REPORT_KEY)


def approx_vp_reach(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct vantage points per zone and day, rolling up totals from the ``daily_vps`` sketches alone."""
    workspace = Workspace(spark, data_dir, work_dir)
    daily_sketches_df = sketches.build_daily_vp_sketches(
        workspace.each_once(workspace.observations())
    )
    return sketches.roll_up_vp_sketches(
        workspace.publish("daily_vps", daily_sketches_df)
    )


def approx_response_times(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Estimate hourly response-time percentiles per name server and IP family to detect slowdowns."""
    workspace = Workspace(spark, data_dir, **options)
    return traffic.compute_hourly_response_times(
        workspace.raw_results(), workspace.registry()
    )


def approx_arrival_lag(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Estimate the arrival lag of results at the platform, to check whether a five-minute lookback is sufficient."""
    workspace = Workspace(spark, data_dir, **options)
    return traffic.compute_daily_arrival_lags(
        enrich_results(workspace.raw_results(), workspace.registry())
    )


def heavy_resolvers(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Find heavy-hitter resolver addresses that account for enough stored rows to skew the reported shares."""
    stored_df = Workspace(spark, data_dir, work_dir).store.all_rows()
    return sketches.find_heavy_hitter_addresses(
        stored_df.filter(F.col("monitoring_goal").isin(PROPAGATION, TRUST_CHAIN))
    )
