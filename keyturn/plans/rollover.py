"""Jobs that track rollovers per key: change timelines, propagation delays and anomalies."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from keyturn.model import DELAY_GOALS, PROPAGATION, PUBLICATION
from keyturn.operators import key_sets, rollover, timelines
from keyturn.operators.registry import fill_zone_defaults
from keyturn.workspace import WorkspaceOptions, Workspace


def key_timeline(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Compute when each key was first and last observed, and whether it was introduced or withdrawn."""
    return timelines.compute_key_lifetimes(
        Workspace(spark, data_dir, **options).sighting_ends(*DELAY_GOALS)
    )


def algorithm_timeline(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Track algorithm rollovers: when each zone published DNSKEYs, and its parent DS records, for each algorithm."""
    return timelines.compute_algorithm_lifetimes(
        Workspace(spark, data_dir, **options).sighting_ends(PUBLICATION)
    )


def publication_lag(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Measure in seconds how long each name server took to first serve a new key, and to serve it consistently."""
    workspace = Workspace(spark, data_dir, **options)
    return rollover.compute_server_lags(
        workspace.sightings(PUBLICATION), workspace.published_keys()
    )


def propagation_time(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Measure in seconds how long a new key took to reach 50%, 90% and 100% of resolvers."""
    workspace = Workspace(spark, data_dir, **options)
    return rollover.compute_adoption_times(
        workspace.sightings(PROPAGATION, bucketed=True), workspace.published_keys()
    )


def pickup_delays(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Compute the distribution of per-resolver adoption delays for each new key."""
    workspace = Workspace(spark, data_dir, **options)
    return rollover.compute_adoption_distribution(
        workspace.sightings(PROPAGATION), workspace.published_keys()
    )


def withdrawal_time(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find resolvers that still serve a key after the name servers withdrew it, and those that exceed its TTL."""
    workspace = Workspace(spark, data_dir, **options)
    return rollover.find_lingering_keys(
        workspace.sightings(PROPAGATION), workspace.published_keys()
    )


def key_regressions(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find vantage points that observed a new key and then lost it, a sign of inconsistent caches or lagging sites."""
    workspace = Workspace(spark, data_dir, **options)
    return rollover.find_lost_keys(
        workspace.sightings(*DELAY_GOALS), workspace.published_keys()
    )


def rollover_readiness(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Check whether all name servers and resolvers serve each new key, so the next rollover stage can begin."""
    workspace = Workspace(spark, data_dir, **options)
    return rollover.assess_readiness(
        workspace.sightings(*DELAY_GOALS, bucketed=True), workspace.trust_states()
    )


def rollover_schedule(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Compute when each new key becomes safe to use, and validate that time against resolver responses.

    ``answers`` counts resolver responses from ``safe_ts`` onwards while the key was published, and ``lacking``
    counts those missing the key. ``overrun_s`` is the number of seconds from ``safe_ts`` to the last response
    missing it, which is the safety margin to add to the next rollover.
    """
    workspace = Workspace(spark, data_dir, **options)
    timeline_df = workspace.published_keys()
    zone_settings_df = fill_zone_defaults(workspace.input("zones"))
    server_lags_df = rollover.compute_server_lags(
        workspace.sightings(PUBLICATION), timeline_df
    )
    return rollover.compute_waiting_periods(
        server_lags_df, workspace.sightings(PROPAGATION), timeline_df, zone_settings_df
    )


def key_handovers(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Check whether each withdrawn key was published alongside its successor for at least one TTL."""
    workspace = Workspace(spark, data_dir, **options)
    return timelines.find_key_handovers(
        workspace.published_keys(), fill_zone_defaults(workspace.input("zones"))
    )


def rollover_phases(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Split each name server's history into phases with a constant key set, listing the keys added and removed."""
    return key_sets.compute_key_set_phases(
        Workspace(spark, data_dir, **options).sightings(PUBLICATION, bucketed=True)
    )


def server_disagreement(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find when a zone's name servers were out of sync, and which keys each server was missing."""
    return key_sets.find_server_disagreements(
        Workspace(spark, data_dir, **options).sightings(PUBLICATION, bucketed=True)
    )


def dangling_ds(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Check each DS record at the parent against the latest keys observed on the zone's own name servers."""
    return key_sets.check_ds_anchoring(
        Workspace(spark, data_dir, **options).sightings(PUBLICATION, bucketed=True)
    )


def cached_chain_breaks(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find when a resolver's cached DS and DNSKEY sets did not match."""
    return key_sets.find_chain_breaks(
        Workspace(spark, data_dir, **options).sightings(PROPAGATION)
    )
