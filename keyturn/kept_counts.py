"""A persisted table of key counts, maintained incrementally from the observation store."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from keyturn.model import DELAY_GOALS
from keyturn.operators import visibility
from keyturn.operators.observations import get_usable_observations
from keyturn.operators.visibility import (
    KEY_COUNT_KEY_SCHEMA,
    KEY_COUNT_VALUE_SCHEMA,
    DELAY_REPORT_KEY,
)
from keyturn.sources.schemas import LONG, TEXT, build_schema
from keyturn.sources.scratch import materialize
from keyturn.sources.tables import ResultTable, SnapshotTable, partition_by_date
from keyturn.workspace import Workspace


class KeyCountsStore:
    """The ``key_counts`` table, with a checkpoint of its last completed batch and the inputs and fetches it covers.

    A refresh resumes from the checkpoint, so after a crash it reports all changes, including partially applied ones.
    """

    def __init__(self, workspace: Workspace) -> None:
        spark = workspace.spark
        self.workspace = workspace
        self.edition = workspace.edition()
        self.table = ResultTable(
            spark,
            workspace.path("key_counts"),
            build_schema(KEY_COUNT_KEY_SCHEMA, KEY_COUNT_VALUE_SCHEMA),
            **partition_by_date("bucket"),
        )
        self._basis = SnapshotTable(
            spark,
            workspace.path("key_counts_basis"),
            build_schema(covered=TEXT, version=LONG),
        )

    def first_count(self) -> Callable[[], None]:
        """Return a callable that writes the initial counts, or a no-op if counts already exist.

        The counts reflect the store at the time of this call, regardless of when the callable runs.
        """
        if self._basis.version:
            return lambda: None
        folders = self.workspace.store.fetched_folders()
        counts = self._all_counts()

        def write_initial_counts() -> None:
            self.table.revise(None, lambda _: counts)
            self._note(folders)

        return write_initial_counts

    def refresh(self) -> DataFrame:
        """Bring the table up to date and return the changes since the last checkpoint."""
        workspace = self.workspace
        checkpoint = self._basis.read().collect()
        processed_sources = {row.covered for row in checkpoint}
        version = checkpoint[0].version
        folders = workspace.store.fetched_folders()
        previous_counts = self.table.read(up_to=version)
        if self.edition in processed_sources:
            unprocessed = workspace.store.table.rows_in(
                sorted(set(folders) - processed_sources)
            ).drop("zone_id")
            new_observations = get_usable_observations(
                unprocessed, workspace.registry(*DELAY_GOALS), workspace.exclusions()
            )
            changes = materialize(
                visibility.compute_count_changes(
                    previous_counts, workspace.bucketed(*DELAY_GOALS), new_observations
                )
            )
        else:
            changes = materialize(
                visibility.diff_key_counts(previous_counts, self._all_counts())
            )

        uncommitted_dates = (
            date
            for date, partition_version in self.table.versions().items()
            if partition_version > version
        )
        affected_dates = {*self.table.parts_of(changes), *uncommitted_dates}
        unchanged = self.table.read(affected_dates, version).join(
            changes, KEY_COUNT_KEY_SCHEMA.names, "left_anti"
        )
        self.table.revise(
            affected_dates,
            lambda _: unchanged.union(
                changes.filter("change != 'delete'").select(previous_counts.columns)
            ),
        )
        self._note(folders)
        return changes

    def _all_counts(self) -> DataFrame:
        return visibility.key_counts(
            self.workspace.bucketed(*DELAY_GOALS), DELAY_REPORT_KEY
        )

    def _note(self, folders: list[str]) -> None:
        processed_sources = [self.edition, *folders]
        checkpoint = pa.table(
            {
                "covered": processed_sources,
                "version": [self.table.version] * len(processed_sources),
            }
        )
        self._basis.replace(
            self.workspace.spark.createDataFrame(checkpoint).coalesce(1)
        )
