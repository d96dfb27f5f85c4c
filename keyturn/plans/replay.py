"""Job that replays the command log in order, so each command sees the effects of earlier ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn import ingestion
from keyturn.concurrency import run_concurrently
from keyturn.functions.times import in_range
from keyturn.model import DELAY_GOALS, GROUND_TRUTH, TRUST_CHAIN
from keyturn.operators import commands, replay
from keyturn.operators.fetching import filter_due_results
from keyturn.operators.registry import get_registered_measurements
from keyturn.partitioning import deduplicate_observations
from keyturn.plans.requests import REPORT_SORT_COLUMNS
from keyturn.scope import Scope
from keyturn.sources.exports import ReportTable
from keyturn.sources.scratch import materialize
from keyturn.sources.tables import AppendOnlyTable
from keyturn.workspace import Workspace


def replay_commands(
    spark: SparkSession,
    data_dir: str,
    *,
    until_ts: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the pending commands issued up to ``until_ts``, in the order they were issued.

    Returns the journal, with one row per command: its verdict, the measurements it ``started`` and ``stopped``,
    the observations it ``fetched``, the VPs it ``excluded`` and its number of ``report_rows``. Reports are
    written to ``replay/visibility_reports`` and ``replay/trust_reports``. An interrupted replay resumes
    from its last completed step and reaches the same final state.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    journal = AppendOnlyTable(
        spark, workspace.path("replay/journal"), replay.JOURNAL_SCHEMA
    )
    issued_df = workspace.commands().filter(
        in_range(F.col("issued_ts"), None, until_ts)
    )
    while not (
        pending_df := issued_df.join(journal.read(), "command_id", "left_anti")
    ).isEmpty():
        label = f"replay-{len(journal.batches()) + 1}"
        journal.append(_ReplayBatch(workspace, pending_df, label).run(), label)
    return journal.read()


class _ReplayBatch:
    """A batch of logged commands. All its changes are written ahead under one label before any is applied."""

    def __init__(self, workspace: Workspace, pending_df: DataFrame, label: str) -> None:
        self.workspace, self.label = workspace, label
        self.log = self._record("commands", replay.with_sequence_numbers(pending_df))
        self.requests = commands.build_report_requests(self.log)

    def run(self) -> DataFrame:
        workspace = self.workspace
        registry_history_df = self._registry_history()
        registry_df = get_registered_measurements(
            registry_history_df, workspace.input("zones")
        )
        fetched_df = self._fetched(registry_df)
        key_observations_df, trust_observations_df = run_concurrently(
            workspace.spark,
            lambda: self._requested_observations(
                Scope(DELAY_GOALS), registry_df, fetched_df
            ),
            lambda: self._requested_observations(
                Scope((TRUST_CHAIN,)), registry_df, fetched_df
            ),
        )
        ground_truth_requests_df = commands.filter_by_task(self.requests, GROUND_TRUTH)
        exclusions_df = self._record(
            "exclusions",
            replay.build_exclusion_history(
                ground_truth_requests_df, trust_observations_df
            ),
        )
        visibility_rows_df, trust_rows_df = run_concurrently(
            workspace.spark,
            lambda: self._report(
                "visibility_reports",
                replay.visibility_reports,
                key_observations_df,
                exclusions_df,
            ),
            lambda: self._report(
                "trust_reports",
                replay.trust_reports,
                trust_observations_df,
                exclusions_df,
            ),
        )

        run_concurrently(
            workspace.spark,
            lambda: workspace.registry_table.replace(
                registry_history_df.select(commands.REGISTRY_COLUMNS)
            ),
            lambda: workspace.store.table.add(fetched_df.drop("fetched"), self.label),
            lambda: workspace.exclude(exclusions_df),
        )
        return replay.build_journal_entries(
            self.log,
            registry_history_df,
            fetched_df,
            exclusions_df,
            visibility_rows_df.union(trust_rows_df),
        )

    def _record(self, name: str, df: DataFrame) -> DataFrame:
        return AppendOnlyTable(
            self.workspace.spark, self.workspace.path(f"replay/{name}")
        ).append(df, self.label)

    def _registry_history(self) -> DataFrame:
        workspace = self.workspace
        history_df = replay.build_registry_history(
            workspace.measurements(),
            self.log,
            workspace.measurement_orders(),
            workspace.input("platform_replies"),
        )
        return self._record("registry", history_df)

    def _fetched(self, registry_df: DataFrame) -> DataFrame:
        workspace = self.workspace
        fetch_starts_df = ingestion.get_fetch_starts(workspace, registry_df)
        fetches_df = replay.derive_fetches(self.requests, fetch_starts_df)
        fetch_ranges_df = fetch_starts_df.join(
            fetches_df.groupBy("msm_id").agg(F.max("to_ts").alias("to_ts")), "msm_id"
        )
        due_results_df = filter_due_results(
            workspace.results_to_decode(), materialize(fetch_ranges_df), F.col("to_ts")
        )
        incoming_df = ingestion.extract_observations(
            workspace,
            due_results_df,
            lambda df: materialize(deduplicate_observations(df)),
        )
        return self._record(
            "observations",
            replay.with_fetch_sequence_number(
                workspace.store.lacking(incoming_df), fetches_df
            ),
        )

    def _requested_observations(
        self, scope: Scope, registry_df: DataFrame, fetched_df: DataFrame
    ) -> DataFrame:
        """Materialize the stored and fetched rows in ``scope`` that commands may request, for reuse by later steps."""
        stored_df = self.workspace.store.typed_rows(scope).withColumn(
            "fetched", F.lit(replay.BEFORE).cast("long")
        )
        combined_df = stored_df.unionByName(
            fetched_df.filter(scope.covers_observation()).drop("zone_id")
        )
        return materialize(
            replay.get_requested_observations(
                self.requests, combined_df, registry_df, self.workspace.exclusions()
            )
        )

    def _report(
        self,
        name: str,
        build_reports: Callable[..., DataFrame],
        observations_df: DataFrame,
        exclusions_df: DataFrame,
    ) -> DataFrame:
        """Write one type of report for the status commands, and return the ``command_id`` of each report row."""
        reports_df = build_reports(
            commands.filter_by_task(self.requests, "status"),
            replay.with_validity_range(observations_df, exclusions_df),
        )
        recorded_df = self._record(f"recorded_{name}", reports_df)
        ReportTable(
            self.workspace.spark,
            self.workspace.path(f"replay/{name}"),
            REPORT_SORT_COLUMNS,
        ).extend(recorded_df)
        return recorded_df.select("command_id")
