"""Jobs that populate, read and export the observation store (``observations`` in the workspace).

Writes to the store are idempotent: rerunning a job never inserts duplicate rows. Responses that are malformed,
lack an address or match no registered measurement are written to ``rejected_responses`` with a rejection reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn import ingestion
from keyturn.concurrency import run_concurrently
from keyturn.model import MEASUREMENT_KEY
from keyturn.operators import fetching
from keyturn.operators.observations import get_usable_observations
from keyturn.operators.payloads import to_json_rows
from keyturn.operators.responses import (
    select_observations,
    decode_responses,
    enrich_results,
)
from keyturn.partitioning import repartition_by_range, deduplicate_observations
from keyturn.scope import resolve_goals
from keyturn.sources.exports import with_group_row_numbers
from keyturn.sources.schemas import TYPED_ROW_SCHEMA
from keyturn.sources.scratch import materialize
from keyturn.workspace import Workspace


def ingest_results(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Decode raw results and store them as observations: the keys and return codes seen by each vantage point.

    Returns the deduplicated observations from the results, including those that were already stored.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return ingestion.ingest(
        workspace, workspace.results_to_decode(), workspace.store.hold
    )


def ingest_result_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    multi_line: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest downloaded JSON files with the same logic as ``ingest_results``; see ``read_result_files``."""
    workspace = Workspace(spark, data_dir, work_dir)
    results_df = ingestion.read_downloaded_results(workspace, folder, multi_line)
    return ingestion.ingest(workspace, results_df, workspace.store.hold)


def import_store(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Migrate ``measurement_data`` from JSON payloads to the typed store read by downstream jobs.

    Rows whose payload cannot be parsed are quarantined unchanged in ``unreadable_rows``.
    """
    store = Workspace(spark, data_dir, work_dir).store
    is_initial_load = not store.table.exists()
    inserted_df = store.import_given()
    return (
        inserted_df.select(TYPED_ROW_SCHEMA.names)
        if is_initial_load
        else store.given_rows()
    )


def incremental_ingest(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Ingest new results, reading each measurement from five minutes before its high-water mark.

    The first run also copies ``measurement_data`` into the store. Returns the inserted observations. High-water
    marks advance only after all of them are stored, so an interrupted run cannot leave a gap below a mark.
    """
    return ingestion.fetch_missing(Workspace(spark, data_dir, work_dir))


def backfill_store(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Merge all available results into the store, and return row counts per measurement.

    ``recovered_rows`` counts late-arriving rows that ``incremental_ingest`` would never have read.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    store = workspace.store
    registry_df = workspace.registry()
    enriched_df = enrich_results(
        workspace.results_to_decode(), registry_df, keep_unregistered=True
    )
    _, fetch_starts_df, incoming_df = run_concurrently(
        spark,
        store.import_given,
        lambda: ingestion.get_fetch_starts(workspace, registry_df),
        lambda: ingestion.extract_observations(
            workspace, enriched_df, lambda df: materialize(deduplicate_observations(df))
        ),
    )
    existing_df = store.table.read()
    inserted_df = store.table.add(incoming_df)
    return fetching.compute_merge_stats(
        fetch_starts_df,
        existing_df,
        incoming_df,
        inserted_df,
        ingestion.get_latest_result_time(workspace, fetch_starts_df),
    )


def high_water_marks(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Return the high-water mark and stored row count of each measurement.

    Per-file statistics are cached in ``file_marks``, so later runs in the same workspace scan only new files.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return workspace.store.extent(workspace.measurements())


def export_observations(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write the observations from the raw results to ``export``, using the ``measurement_data`` schema.

    Output files are sorted by measurement and time. The result adds ``seq``, the row number within each measurement.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    decoded_df = decode_responses(
        enrich_results(workspace.results_to_decode(), workspace.registry())
    )
    sort_columns = ["ts", "vp", "vals"]
    observations_df = deduplicate_observations(
        to_json_rows(select_observations(decoded_df))
    )
    exported_df = workspace.publish(
        "export",
        repartition_by_range(
            observations_df, "msm_id", *sort_columns
        ).sortWithinPartitions("msm_id", *sort_columns),
    )
    return with_group_row_numbers(exported_df, "msm_id", sort_columns)


def scan_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    msm_ids: Sequence[int] | None = None,
    goal: str | None = None,
    query_type: str | None = None,
    target: str | None = None,
    start_ts: int | None = None,
    stop_ts: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Return stored rows in the ``measurement_data`` schema, sorted by measurement and time.

    Includes only the rows that reports use: registered, parseable and not from excluded vantage points.
    """
    workspace = Workspace(spark, data_dir, work_dir, start_ts=start_ts, stop_ts=stop_ts)
    scope = workspace.scope(*resolve_goals(goal), query_type=query_type)
    registry_df = workspace.registry()
    if target is not None:
        registry_df = registry_df.filter(F.col("target") == target)
    observations_df = get_usable_observations(
        workspace.store.typed_rows(scope, msm_ids), registry_df, workspace.exclusions()
    )
    sort_columns = ["msm_id", "ts", "vp"]
    return to_json_rows(
        repartition_by_range(
            observations_df.select(TYPED_ROW_SCHEMA.names), *sort_columns
        )
        .distinct()
        .sortWithinPartitions(sort_columns)
    )


def load_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    zone_id: int | None = None,
    goal: str | None = None,
    query_type: str | None = None,
    start_ts: int | None = None,
    stop_ts: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Load the stored observations used by analyses, deduplicated and assigned to time buckets."""
    workspace = Workspace(spark, data_dir, work_dir, zone_id, start_ts, stop_ts)
    bucketed_df = workspace.bucketed(*resolve_goals(goal), query_type=query_type)
    deduplicated_df = workspace.each_once(
        bucketed_df, "monitoring_goal", "query_type", "target", "key_class", "bucket"
    )
    return deduplicated_df.select(
        "zone_id",
        *MEASUREMENT_KEY,
        "ts",
        "vp",
        "key_class",
        "key_tag",
        "return_code",
        "bucket",
    )
