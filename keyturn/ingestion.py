"""Steps for ingesting measurement results into a workspace, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.concurrency import run_concurrently
from keyturn.operators.fetching import filter_due_results, with_fetch_start
from keyturn.operators.responses import (
    select_observations,
    decode_responses,
    select_rejects,
    enrich_results,
)
from keyturn.scope import measurement_id_filter
from keyturn.sources import result_files
from keyturn.sources.dated_tables import null_safe_anti_join
from keyturn.sources.inputs import get_input_fingerprint, repartition_if_small
from keyturn.sources.scratch import materialize
from keyturn.workspace import Workspace


def read_downloaded_results(
    workspace: Workspace, folder: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a folder of JSON files and parse it with ``parse_result_lines``.

    If ``folder`` is not given, the ``result_lines`` table is exported to files and read instead.
    """
    spark = workspace.spark
    if folder is None:
        if multi_line:
            raise ValueError("multi_line is for a folder of files")
        fingerprint = get_input_fingerprint(spark, workspace.data_dir, "result_lines")
        line_files = result_files.LineFiles(spark, workspace.path("result_files"))
        folder = line_files.folder_of(
            repartition_if_small(workspace.input("result_lines")), fingerprint
        )
    return parse_result_lines(
        workspace, result_files.read_folder(spark, folder, multi_line), multi_line
    )


def parse_result_lines(
    workspace: Workspace, lines: DataFrame, multi_line: bool, label: str | None = None
) -> DataFrame:
    """Parse downloaded lines or files and return the valid results.

    Malformed text and invalid results are quarantined in ``unusable_text``. A stream reads each file only once,
    so passing its batch ``label`` skips deduplication against the rows already quarantined.
    """
    parsed = materialize(result_files.parse_lines(lines, multi_line))
    quarantine_table = workspace.unusable_text
    invalid = result_files.unusable_text(parsed)
    quarantine_table.append(
        (
            invalid
            if label
            else null_safe_anti_join(
                invalid, quarantine_table.read(), quarantine_table.schema.names
            )
        ),
        label,
    )
    return result_files.usable_results(parsed)


def extract_observations(
    workspace: Workspace,
    enriched_results: DataFrame,
    process: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Decode enriched results once, quarantine invalid responses, and return ``process(observations)`` for the rest.

    The observations may contain duplicates.
    """
    decoded = materialize(decode_responses(enriched_results))
    processed, _ = run_concurrently(
        workspace.spark,
        lambda: process(select_observations(decoded)),
        lambda: workspace.rejected_responses.add(select_rejects(decoded)),
    )
    return processed


def ingest(
    workspace: Workspace, results: DataFrame, process: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``extract_observations`` on raw results, also quarantining those from unregistered measurements."""
    return extract_observations(
        workspace,
        enrich_results(results, workspace.registry(), keep_unregistered=True),
        process,
    )


def get_latest_result_time(workspace: Workspace, fetch_starts: DataFrame) -> int:
    """Return the latest raw result timestamp, or 0 if none. Older data is scanned only if there is no recent data."""
    results = workspace.input("raw_results")
    recent_cutoff = (
        fetch_starts.agg(F.percentile_approx("fetch_from", 0.99)).first()[0] or 0
    )
    for candidates in (results.filter(F.col("timestamp") >= recent_cutoff), results):
        if (latest_ts := candidates.agg(F.max("timestamp")).first()[0]) is not None:
            return latest_ts
    return 0


def get_fetch_starts(workspace: Workspace, registry: DataFrame) -> DataFrame:
    """Return ``registry`` with the start time of each measurement's next fetch. See ``with_fetch_start``."""
    return materialize(
        with_fetch_start(
            registry, workspace.store.latest_times(workspace.measurements())
        )
    )


def fetch_missing(
    workspace: Workspace,
    *goals: str,
    query_type: str | None = None,
    importing: bool = True,
) -> DataFrame:
    """Incrementally load the selected measurements for ``goals`` and return the newly added observations.

    Each measurement resumes from its high-water mark to avoid gaps, so the selected range sets only the end time.
    If ``importing`` is set, input rows not yet in the typed store are imported concurrently, limited to the goal
    if exactly one is given. A single-zone fetch skips this import, since it would copy every zone.
    """
    store = workspace.store
    scope = workspace.scope(*goals, query_type=query_type)
    msm_ids = workspace.measurement_ids

    def import_input_rows() -> None:
        if importing and scope.zone_id is None:
            store.import_given(goals[0] if len(goals) == 1 else None)

    def read_due_observations() -> DataFrame:
        fetch_starts = get_fetch_starts(
            workspace, workspace.registry().filter(scope.covers_kind())
        )
        stop_ts = (
            get_latest_result_time(workspace, fetch_starts)
            if scope.stop_ts is None
            else scope.stop_ts
        )
        results = repartition_if_small(
            workspace.input("raw_results").filter(measurement_id_filter(msm_ids))
        )
        return extract_observations(
            workspace,
            filter_due_results(results, fetch_starts, stop_ts),
            lambda observations: observations,
        )

    _, fetched = run_concurrently(
        workspace.spark, import_input_rows, read_due_observations
    )
    return store.add_fetched(fetched, scope.goals, msm_ids)
