"""Jobs that process all logged reporting commands in one batch against the current state of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyturn.ingestion import get_fetch_starts
from keyturn.model import DELAY_GOALS, TRUST_CHAIN
from keyturn.operators import commands, fetching, requests
from keyturn.operators.slices import RequestSlices
from keyturn.workspace import Workspace

# Sorting by these columns enables data skipping when reading a single command's report.
REPORT_SORT_COLUMNS = ["command_id", "bucket"]


def _load_status_slices(
    workspace: Workspace, *goals: str
) -> tuple[RequestSlices, DataFrame]:
    observations_df = workspace.observations(*goals)
    requests_df = commands.build_report_requests(
        commands.filter_by_task(workspace.commands(), "status")
    )
    return RequestSlices(requests_df, observations_df), observations_df


def request_ranges(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Return each reporting command's time range, with counts of the measurements and stored data it covers."""
    workspace = Workspace(spark, data_dir, work_dir)
    requests_df = commands.build_report_requests(workspace.commands())
    observations_df = workspace.each_once(workspace.observations(), "analysis")
    counts_df = requests.with_request_counts(
        requests_df, workspace.registry(), observations_df, workspace.store.all_rows()
    )
    return counts_df.select(
        "command_id",
        "zone_id",
        "goal",
        "from_ts",
        "to_ts",
        "selected",
        "observations",
        "vps",
    )


def fetch_plan(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Determine which results still need to be fetched for each reporting command and measurement."""
    workspace = Workspace(spark, data_dir, work_dir)
    requests_df = commands.build_report_requests(workspace.commands())
    fetch_starts_df = get_fetch_starts(workspace, workspace.registry())
    return fetching.plan_fetches(
        requests_df, fetch_starts_df, workspace.input("raw_results")
    )


def visibility_requests(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build reports for all publication and propagation status commands, each over its own time range."""
    workspace = Workspace(spark, data_dir, work_dir)
    reports_df = requests.build_visibility_reports(
        *_load_status_slices(workspace, *DELAY_GOALS)
    )
    return workspace.publish_report(
        "visibility_requests", reports_df, REPORT_SORT_COLUMNS
    )


def trust_requests(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build reports for all trust-chain status commands, each over its own time range."""
    workspace = Workspace(spark, data_dir, work_dir)
    reports_df = requests.build_trust_reports(
        *_load_status_slices(workspace, TRUST_CHAIN)
    )
    return workspace.publish_report("trust_requests", reports_df, REPORT_SORT_COLUMNS)
