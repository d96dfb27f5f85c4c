"""Jobs that report key visibility at name servers (publication) and at resolvers (propagation)."""

from __future__ import annotations

from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from keyturn.concurrency import run_concurrently
from keyturn.ingestion import fetch_missing
from keyturn.kept_counts import KeyCountsStore
from keyturn.model import DELAY_GOALS, PROPAGATION, PUBLICATION
from keyturn.operators import charts, documents, visibility
from keyturn.operators.visibility import DELAY_REPORT_KEY
from keyturn.workspace import WorkspaceOptions, Workspace

# Sort orders of report files, chosen to speed up reads of a single zone, or of a single server within a zone.
REPORT_SORT_COLUMNS = ["zone_id", "query_type", "bucket"]
CHART_SORT_COLUMNS = ["zone_id", "target", "bucket"]


def _load_key_counts(
    workspace: Workspace, *goals: str, record_type: str | None = None
) -> DataFrame:
    return visibility.key_counts(
        workspace.bucketed(*goals, query_type=record_type), DELAY_REPORT_KEY
    )


def _publish_report(
    workspace: Workspace, name: str, goal: str, record_type: str | None
) -> DataFrame:
    report_df = visibility.build_visibility_report(
        _load_key_counts(workspace, goal, record_type=record_type), DELAY_REPORT_KEY
    )
    return workspace.publish_report(
        name,
        report_df.drop("monitoring_goal"),
        REPORT_SORT_COLUMNS,
        record_type=record_type,
    )


def _compute_chart_shares(workspace: Workspace, goal: str) -> DataFrame:
    counts_df = visibility.filter_reported_keys(_load_key_counts(workspace, goal))
    return visibility.with_share_of_max(counts_df, DELAY_REPORT_KEY)


def vps_per_key(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Count the vantage points that observed each key and each key class, including revoked and unusual keys."""
    return _load_key_counts(Workspace(spark, data_dir, **options), *DELAY_GOALS)


def publication_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    zone_id: int | None = None,
    record_type: str | None = None,
    start_ts: int | None = None,
    stop_ts: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Report the share of vantage points that see each DNSKEY or DS, per time bucket and name server."""
    workspace = Workspace(spark, data_dir, work_dir, zone_id, start_ts, stop_ts)
    return _publish_report(workspace, "publication_delay", PUBLICATION, record_type)


def propagation_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    zone_id: int | None = None,
    record_type: str | None = None,
    start_ts: int | None = None,
    stop_ts: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Report the share of recursive resolvers that see each DNSKEY or DS, per time bucket and IP family."""
    workspace = Workspace(spark, data_dir, work_dir, zone_id, start_ts, stop_ts)
    return _publish_report(workspace, "propagation_delay", PROPAGATION, record_type)


def publication_series(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Write key publication chart data, partitioned by key role and sorted by zone and name server."""
    workspace = Workspace(spark, data_dir, **options)
    shares_df = charts.with_server_names(
        _compute_chart_shares(workspace, PUBLICATION), workspace.address_book()
    )
    return workspace.publish_report(
        "publication_series",
        charts.publication_points(shares_df),
        CHART_SORT_COLUMNS,
        "role",
    )


def propagation_series(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Write key propagation chart data, partitioned by key role and sorted by zone and IP family."""
    workspace = Workspace(spark, data_dir, **options)
    points_df = charts.propagation_points(_compute_chart_shares(workspace, PROPAGATION))
    return workspace.publish_report(
        "propagation_series", points_df, CHART_SORT_COLUMNS, "role"
    )


def visibility_json(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Write the publication and propagation reports as JSON Lines, with one nested document per bucket."""
    workspace = Workspace(spark, data_dir, **options)
    report_df = visibility.build_visibility_report(
        _load_key_counts(workspace, *DELAY_GOALS), DELAY_REPORT_KEY
    )
    return workspace.publish_documents(
        "visibility_json",
        documents.build_visibility_documents(report_df, DELAY_REPORT_KEY),
    )


def visibility_wide(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Pivot key counts to wide format for display, with one row per bucket and one array element per series."""
    return visibility.pivot_to_wide_matrix(
        vps_per_key(spark, data_dir, **options), DELAY_REPORT_KEY
    )


def refresh_visibility(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Fetch missing results, incrementally refresh the ``key_counts`` table, and return the changes.

    Only buckets from each report's earliest new row onward are recomputed. A change to the stored input, zones,
    registry or exclusions triggers a full refresh, since any of these can affect any bucket.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    counts_store = KeyCountsStore(workspace)
    run_concurrently(
        spark,
        partial(fetch_missing, workspace, *DELAY_GOALS, importing=False),
        counts_store.first_count(),
    )
    return counts_store.refresh()
