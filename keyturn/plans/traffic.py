"""Jobs that analyze raw responses for side effects of a key rollover."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.model import PROPAGATION, PUBLICATION
from keyturn.operators import traffic
from keyturn.operators.responses import enrich_results
from keyturn.workspace import WorkspaceOptions, Workspace


def ttl_adherence(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find resolvers that serve a zone's keys with a longer TTL than configured, which slows a rollover."""
    workspace = Workspace(spark, data_dir, **options)
    return traffic.count_ttl_violations(
        enrich_results(workspace.results_to_decode(), workspace.registry(PROPAGATION))
    )


def response_sizes(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Report hourly DNSKEY response sizes and how often responses exceed the UDP limit or are truncated."""
    workspace = Workspace(spark, data_dir, **options)
    dnskey_measurements_df = workspace.registry().filter(
        F.col("query_type") == "dnskey"
    )
    return traffic.compute_hourly_sizes(
        enrich_results(workspace.raw_results(), dnskey_measurements_df)
    )


def response_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 4.0,
    min_hours: int = 3,
    **options: Unpack[WorkspaceOptions],
) -> DataFrame:
    """Flag hours in which a name server's timeouts, errors or response time deviate from its baseline.

    Returns one row per server address and hour with publication measurements. An hour is ``anomalous`` if any
    score reaches ``threshold`` standard deviations, and ``symptoms`` lists which ones. ``rolling_zones`` counts
    the zones whose keys changed on that server in that hour, which indicates whether a rollover may be the cause.
    Servers with fewer than ``min_hours`` hours of data are scored against the global baseline instead of their own.
    """
    workspace = Workspace(spark, data_dir, **options)
    server_responses_df = enrich_results(
        workspace.raw_results(), workspace.registry(PUBLICATION)
    )
    return traffic.score_hourly_anomalies(
        traffic.compute_hourly_server_stats(server_responses_df), threshold, min_hours
    )
