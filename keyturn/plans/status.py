"""End-to-end commands: fetch missing results, store and analyze them, and write JSON and chart data.

Dates use the format ``yyyy-MM-dd HH:mm`` in UTC, and ``now`` is in epoch seconds; see ``parse_date_range``.
Invalid arguments raise ``ValueError`` before anything is written. Commands are safe to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyturn.concurrency import run_concurrently
from keyturn.ingestion import fetch_missing
from keyturn.model import GROUND_TRUTH, PROPAGATION, PUBLICATION, TRUST_CHAIN
from keyturn.operators import charts, commands, documents, trust, visibility
from keyturn.operators.exclusions import find_unreliable_vps
from keyturn.operators.requests import compute_requested_states
from keyturn.operators.slices import RequestSlices
from keyturn.operators.visibility import DELAY_REPORT_KEY
from keyturn.plans.trust import TRUST_SORT_COLUMNS, trust_chain
from keyturn.plans.visibility import CHART_SORT_COLUMNS, REPORT_SORT_COLUMNS
from keyturn.scope import parse_date_range
from keyturn.sources.scratch import materialize
from keyturn.workspace import Workspace

log = logging.getLogger(__name__)


def _fetch_and_load_observations(
    workspace: Workspace, goal: str, record_type: str | None = None
) -> DataFrame:
    """Validate the scope, fetch results missing from the store, and return the bucketed observations."""
    scope = workspace.scope(goal, query_type=record_type)
    if scope.zone_id is not None and workspace.zones().isEmpty():
        raise ValueError(f"there is no zone {scope.zone_id}")
    fetch_missing(workspace, goal, query_type=record_type)
    return workspace.bucketed(goal, query_type=record_type)


def _compute_key_shares(
    workspace: Workspace, goal: str, record_type: str | None
) -> DataFrame:
    counts_df = visibility.key_counts(
        _fetch_and_load_observations(workspace, goal, record_type), DELAY_REPORT_KEY
    )
    return visibility.with_share_of_max(
        visibility.build_visibility_report(counts_df, DELAY_REPORT_KEY),
        DELAY_REPORT_KEY,
    )


def _publish_key_shares(
    workspace: Workspace,
    name: str,
    record_type: str | None,
    shares_df: DataFrame,
    chart_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    report_df = workspace.publish_report(
        f"{name}_status", shares_df, REPORT_SORT_COLUMNS, record_type=record_type
    )
    documents_df = documents.build_visibility_documents(report_df, DELAY_REPORT_KEY)
    points_df = chart_fn(report_df)
    run_concurrently(
        workspace.spark,
        lambda: workspace.publish_documents(f"{name}_json", documents_df, record_type),
        lambda: workspace.publish_report(
            f"{name}_series",
            points_df,
            CHART_SORT_COLUMNS,
            "role",
            record_type=record_type,
        ),
    )
    return report_df.drop("monitoring_goal")


def publication_status(
    spark: SparkSession,
    data_dir: str,
    *,
    zone_id: int | None = None,
    record_type: str | None = None,
    start_date: str | None = None,
    stop_date: str | None = None,
    now: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Fetch results and report which keys the name servers publish. Writes ``publication_json`` and chart data."""
    workspace = Workspace(
        spark,
        data_dir,
        work_dir,
        zone_id,
        *parse_date_range(start_date, stop_date, now),
    )
    shares_df = charts.with_server_names(
        _compute_key_shares(workspace, PUBLICATION, record_type),
        workspace.address_book(),
    )
    return _publish_key_shares(
        workspace, "publication", record_type, shares_df, charts.publication_points
    )


def propagation_status(
    spark: SparkSession,
    data_dir: str,
    *,
    zone_id: int | None = None,
    record_type: str | None = None,
    start_date: str | None = None,
    stop_date: str | None = None,
    now: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Fetch results and report which keys the resolvers return. Writes ``propagation_json`` and chart data."""
    workspace = Workspace(
        spark,
        data_dir,
        work_dir,
        zone_id,
        *parse_date_range(start_date, stop_date, now),
    )
    shares_df = _compute_key_shares(workspace, PROPAGATION, record_type)
    return _publish_key_shares(
        workspace, "propagation", record_type, shares_df, charts.propagation_points
    )


def trust_status(
    spark: SparkSession,
    data_dir: str,
    *,
    zone_id: int | None = None,
    start_date: str | None = None,
    stop_date: str | None = None,
    now: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Fetch results and report whether resolvers can validate. Writes ``trust_json`` and chart data.

    Zones with insufficient data to classify are written to ``thin_zones``, and a warning is logged.
    """
    workspace = Workspace(
        spark,
        data_dir,
        work_dir,
        zone_id,
        *parse_date_range(start_date, stop_date, now),
    )
    totals_df = materialize(
        trust.compute_totals_with_sufficiency_mask(
            _fetch_and_load_observations(workspace, TRUST_CHAIN)
        )
    )
    report_df = trust.build_trust_report(totals_df)
    points_df = charts.build_trust_chart_points(totals_df)
    documents_df = documents.build_trust_documents(report_df, trust.ZONE_REPORT_KEY)
    published_df, *_ = run_concurrently(
        spark,
        lambda: workspace.publish_report("trust_status", report_df, TRUST_SORT_COLUMNS),
        lambda: workspace.publish_documents("trust_json", documents_df),
        lambda: workspace.publish_report(
            "trust_series", points_df, TRUST_SORT_COLUMNS, "chart"
        ),
        lambda: _warn_on_insufficient_data(workspace, totals_df),
    )
    return published_df


def _warn_on_insufficient_data(workspace: Workspace, totals_df: DataFrame) -> None:
    insufficient_zones_df = trust.thin_zones(totals_df, workspace.zones())
    if zone_count := workspace.publish_report(
        "thin_zones", insufficient_zones_df, trust.ZONE_REPORT_KEY
    ).count():
        log.warning(
            "%d zones have too little trust-chain data; see %s",
            zone_count,
            workspace.path("thin_zones"),
        )


def trust_after_ground_truth(
    spark: SparkSession,
    data_dir: str,
    *,
    zone_id: int | None = None,
    start_date: str | None = None,
    stop_date: str | None = None,
    now: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Fetch results, exclude vantage points that ground-truth commands flag as unreliable, and report the trust chain.

    With ``zone_id``, run the single command defined by the arguments and report on its time range.
    Otherwise, run all logged ground-truth commands, each over its own time range.
    """
    if zone_id is not None:
        start_ts, stop_ts = parse_date_range(start_date, stop_date, now)
        workspace = Workspace(spark, data_dir, work_dir, zone_id, start_ts, stop_ts)
        workspace.exclude(
            find_unreliable_vps(
                trust.compute_vp_states(
                    _fetch_and_load_observations(workspace, TRUST_CHAIN)
                )
            )
        )
        scope_kwargs = {"zone_id": zone_id, "start_ts": start_ts, "stop_ts": stop_ts}
        return trust_chain(spark, data_dir, **scope_kwargs, work_dir=workspace.work_dir)
    if start_date or stop_date:
        raise ValueError("dates need a zone; logged commands have their own")
    workspace = Workspace(spark, data_dir, work_dir)
    requests_df = commands.build_report_requests(
        commands.filter_by_task(workspace.commands(), GROUND_TRUTH)
    )
    fetch_missing(workspace, TRUST_CHAIN)
    observations_df = workspace.observations(TRUST_CHAIN)
    workspace.exclude(
        find_unreliable_vps(
            compute_requested_states(
                RequestSlices(requests_df, observations_df), observations_df
            )
        )
    )
    return trust_chain(spark, data_dir, work_dir=workspace.work_dir)
