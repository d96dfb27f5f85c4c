"""Jobs that analyse the timing, impact and sources of DNSSEC validation failures."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from keyturn.model import PUBLICATION
from keyturn.operators import timelines, trust, trust_history
from keyturn.workspace import WorkspaceOptions, Workspace


def trust_transitions(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Count resolver trust state transitions between consecutive buckets."""
    return trust_history.count_state_transitions(
        Workspace(spark, data_dir, **options).trust_states()
    )


def bogus_episodes(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """List contiguous failure periods per resolver and zone, including how each began and ended."""
    return trust_history.find_failure_episodes(
        Workspace(spark, data_dir, **options).trust_states()
    )


def trust_alerts(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Flag buckets in which a zone's bogus share spikes, along with the preceding key change."""
    workspace = Workspace(spark, data_dir, **options)
    totals_df = trust.compute_family_totals(
        workspace.trust_states(), ["zone_id", "width"]
    )
    timeline_df = timelines.compute_key_lifetimes(workspace.sighting_ends(PUBLICATION))
    return trust_history.detect_bogus_spikes(
        totals_df, timelines.filter_new_keys(timeline_df)
    )


def probe_impact(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Count the probes that cannot resolve a zone, allowing for fallback to their other resolvers."""
    return trust_history.compute_probe_outcomes(
        Workspace(spark, data_dir, **options).trust_states()
    )


def family_gaps(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Compare IPv4 and IPv6 on dual-stack probes to distinguish transport problems from invalid signatures.

    The larger responses sent during a rollover tend to be dropped on one IP family only. A bad key fails on both.
    """
    return trust_history.compare_ip_families(
        Workspace(spark, data_dir, **options).trust_states()
    )


def top_failing_resolvers(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = 5,
    **options: Unpack[WorkspaceOptions],
) -> DataFrame:
    """Rank each zone's shared resolvers by vantage points affected by their failures, to prioritise outreach."""
    return trust_history.rank_failing_resolvers(
        Workspace(spark, data_dir, **options).trust_states(), top_n
    )


def fleet_trust_rollup(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Roll up trust states across all zones by day and IP family, with subtotals and a grand total."""
    return trust_history.roll_up_fleet_states(
        Workspace(spark, data_dir, **options).trust_states()
    )
