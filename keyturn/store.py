"""The observation store, which combines rows from the input dataset with rows fetched later."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.concurrency import run_concurrently
from keyturn.model import GOALS, MEASUREMENT_KEY
from keyturn.operators import marks
from keyturn.operators.payloads import parse_payloads_per_row, parse_payloads
from keyturn.partitioning import deduplicate_observations
from keyturn.scope import Scope, measurement_id_filter
from keyturn.sources.dated_tables import null_safe_anti_join, near
from keyturn.sources.filesystem import HadoopPath, file_identity, list_files
from keyturn.sources.inputs import input_path, read_input
from keyturn.sources.observation_table import ObservationTable
from keyturn.sources.schemas import (
    JSON_ROW_SCHEMA,
    TEXT,
    TYPED_ROW_SCHEMA,
    build_schema,
)
from keyturn.sources.scratch import materialize
from keyturn.sources.tables import AppendOnlyTable

_IMPORT, _ALL_GOALS = "import", "all"


class ObservationStore:
    """A unified view of the ``measurement_data`` input table and the typed ``observations`` table.

    Fetched rows are always written to the typed table. Input rows can be imported into it, all at once or one
    goal at a time, after which readers skip JSON parsing and can prune partitions by goal and date.
    Imports and high-water marks are tracked per input file, so updating them reads only newly added files.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = work_dir
        self.table = ObservationTable(spark, f"{work_dir}/observations")
        self.unreadable_rows = AppendOnlyTable(
            spark, f"{work_dir}/unreadable_rows", JSON_ROW_SCHEMA
        )
        self._imports = AppendOnlyTable(
            spark, f"{work_dir}/imported_files", build_schema(file=TEXT, goal=TEXT)
        )
        self._marks = AppendOnlyTable(
            spark, f"{work_dir}/file_marks", marks.FILE_MARKS_SCHEMA
        )
        self._imports_read: set[str] = set()
        self._imported: dict[str, frozenset[str]] = defaultdict(frozenset)

    # Reading

    def typed_rows(
        self, scope: Scope, msm_ids: Sequence[int] | None = None, bucketed: bool = False
    ) -> DataFrame:
        """Return the parseable rows in ``scope`` for all zones. There may be duplicates until they are imported.

        After the import, ``bucketed`` allows joining them to the registry without a shuffle; see ``read_bucketed``.
        """
        row_filter = scope.covers_observation() & measurement_id_filter(msm_ids)
        unimported_df = self._unimported(scope.goals)
        read = (
            self.table.read_bucketed
            if bucketed and unimported_df is None
            else self.table.read
        )
        typed_df = read(
            goal=scope.goals, utc_date=self.table.dates(scope.start_ts, scope.stop_ts)
        )
        typed_df = typed_df.filter(row_filter).drop("zone_id")
        if unimported_df is None:
            return typed_df
        return (
            parse_payloads(unimported_df.filter(row_filter))
            .filter("readable")
            .select(TYPED_ROW_SCHEMA.names)
            .union(typed_df)
        )

    def all_rows(self) -> DataFrame:
        """Return the measurement key, timestamp and VP of every row, including rows with malformed payloads."""
        columns = [*MEASUREMENT_KEY, "ts", "vp"]
        return self._given().select(columns).union(self.fetched().select(columns))

    def fetched_folders(self) -> list[str]:
        """List the typed table's directories that were written by ingestion. They are immutable."""
        return [
            folder
            for folder in self.table.batch_folders()
            if f"/batch={_IMPORT}" not in folder
        ]

    def fetched(self) -> DataFrame:
        """Return the observations added by ingestion."""
        return self.table.rows_in(self.fetched_folders())

    def given_rows(self) -> DataFrame:
        """Return the parseable input rows, typed and deduplicated, ignoring the rest of the store."""
        return deduplicate_observations(
            parse_payloads(self._given())
            .filter("readable")
            .select(TYPED_ROW_SCHEMA.names)
        )

    def is_imported(self) -> bool:
        """Return whether the input is imported for every goal, in which case ``typed_rows`` has no duplicates."""
        return self._unimported(GOALS) is None

    def lacking(self, observations_df: DataFrame) -> DataFrame:
        """Return the observations that are not stored yet."""
        folders = self.table.date_folders(**self.table.touched_by(observations_df))
        candidates_df = self.table.possible_copies(observations_df, folders)
        return null_safe_anti_join(
            self._not_given(observations_df), candidates_df, TYPED_ROW_SCHEMA.names
        )

    # Writing

    def hold(self, observations_df: DataFrame) -> DataFrame:
        """Insert missing observations into the typed table, and return all of ``observations_df`` deduplicated."""
        was_empty = not self.table.exists()
        inserted_df = self.table.add(observations_df)
        return inserted_df if was_empty else deduplicate_observations(observations_df)

    def add_fetched(
        self,
        observations_df: DataFrame,
        goals: Sequence[str],
        msm_ids: Sequence[int] | None,
    ) -> DataFrame:
        """Insert and return the observations that are not stored yet. All must belong to ``goals`` and ``msm_ids``.

        A failed fetch may have written a later day but not an earlier one. A fetch is therefore marked as open until
        all its rows are written, and rows from an open fetch do not advance the high-water marks.
        """
        label = f"fetch-{uuid.uuid4().hex}"
        open_marker = HadoopPath(self.spark, f"{self.work_dir}/open_fetches/{label}")
        open_marker.make_folder()
        inserted_df = self.table.add(
            self._not_given(observations_df, goals, msm_ids), label
        )
        open_marker.delete()
        return inserted_df

    def import_given(self, goal: str | None = None) -> DataFrame:
        """Import the pending input files, optionally for a single goal, and return the inserted rows.

        Rows with malformed payloads are quarantined unchanged in ``unreadable_rows``.
        """
        pending_files = [
            file
            for file, imported_goals in self._imported_goals().items()
            if not imported_goals & {goal, _ALL_GOALS}
        ]
        if not pending_files:
            return self.table.rows_in([])
        parsed_df = parse_payloads(self._unimported([goal] if goal else None))
        valid_df = parsed_df.filter("readable").selectExpr(
            "bigint(NULL) AS zone_id", *TYPED_ROW_SCHEMA.names
        )
        malformed_df = parsed_df.filter("NOT readable").select(JSON_ROW_SCHEMA.names)
        inserted_df, _ = run_concurrently(
            self.spark,
            lambda: self.table.add(valid_df, f"{_IMPORT}-{uuid.uuid4().hex}"),
            lambda: self.unreadable_rows.append(
                null_safe_anti_join(
                    malformed_df, self.unreadable_rows.read(), JSON_ROW_SCHEMA.names
                )
            ),
        )
        import_records = pa.table(
            {"file": pending_files, "goal": [goal or _ALL_GOALS] * len(pending_files)}
        )
        self._imports.append(self.spark.createDataFrame(import_records).coalesce(1))
        return inserted_df

    # High-water marks

    def latest_times(self, measurements_df: DataFrame) -> DataFrame:
        """Return each measurement's ``last_ts`` per file, excluding open fetches because they may have gaps."""
        open_fetches = set(
            HadoopPath(self.spark, f"{self.work_dir}/open_fetches").matches("*")
        )
        return self._file_marks(measurements_df).filter(
            ~F.substring_index("file", "/batch=", -1).isin(open_fetches)
        )

    def extent(self, measurements_df: DataFrame) -> DataFrame:
        """Return each measurement's row count (``stored_rows``) and high-water mark (``mark``) since registration."""
        could_be_stale = self._marks.exists()
        marks_df = marks.get_marks_since_registration(
            self._file_marks(measurements_df), measurements_df
        )
        if could_be_stale and (
            stale_files := _collect_file_paths(marks_df.filter("stored_rows IS NULL"))
        ):
            marks_df = marks.get_marks_since_registration(
                self._file_marks(measurements_df, stale_files), measurements_df
            )
        return marks.aggregate_high_water_marks(measurements_df, marks_df)

    def _file_marks(
        self, measurements_df: DataFrame, stale_files: Collection[str] = ()
    ) -> DataFrame:
        """Return the ``file_marks`` of each input file and fetched directory, scanning only new or stale ones."""
        cached_files = (
            _collect_file_paths(self._marks.read()) - set(stale_files)
            if self._marks.exists()
            else set()
        )
        fetched_folders = set(self.fetched_folders())
        columns = [*MEASUREMENT_KEY, "ts"]
        pending_dfs = []
        if pending_files := self._input_files.keys() - cached_files:
            pending_dfs.append(
                self._given(pending_files).select(
                    *columns, file_identity(), F.lit(True)
                )
            )
        if pending_folders := sorted(fetched_folders - cached_files):
            pending_dfs.append(
                self.table.scan(pending_folders).select(
                    *columns, self.table.folder_name(), F.lit(False)
                )
            )
        if pending_dfs:
            combined_df = reduce(DataFrame.union, pending_dfs).toDF(
                *columns, "file", "inherited"
            )
            self._marks.append(marks.file_marks(combined_df, measurements_df))
        return self._marks.read().filter(
            ~F.col("file").isin(
                cached_files - fetched_folders - self._input_files.keys()
            )
        )

    # Input files

    @cached_property
    def _input_files(self) -> dict[str, str]:
        return list_files(self.spark, input_path(self.data_dir, "measurement_data"))

    def _given(self, files: Collection[str] | None = None) -> DataFrame:
        """Read the given input files, or all of them by default. Other files are not opened."""
        input_df = read_input(self.spark, self.data_dir, "measurement_data")
        if files is None or len(files) == len(self._input_files):
            return input_df
        return input_df.filter(
            F.col("_metadata.file_path").isin(
                [self._input_files[file] for file in files]
            )
        )

    def _imported_goals(self) -> dict[str, frozenset[str]]:
        """Map each input file to the goals that have been fully imported from it."""
        if new_folders := [
            folder
            for folder in self._imports.folders("batch=*")
            if folder not in self._imports_read
        ]:
            for file, goal in self._imports.rows_in(new_folders).collect():
                self._imported[file] |= {goal}
            self._imports_read.update(new_folders)
        return {file: self._imported[file] for file in self._input_files}

    def _unimported(self, goals: Sequence[str] | None) -> DataFrame | None:
        """Return the input rows pending import for ``goals`` (or any goal), or ``None`` if the import is complete."""
        goal_col = F.col("monitoring_goal")
        goal_filter = goal_col.isin(*goals) if goals else F.lit(True)
        if not self._imports.exists():
            return self._given().filter(goal_filter)
        files_by_imported_goals = defaultdict(list)
        for file, imported_goals in self._imported_goals().items():
            if _ALL_GOALS not in imported_goals and not (
                goals and imported_goals.issuperset(goals)
            ):
                files_by_imported_goals[imported_goals].append(file)
        pending_dfs = [
            self._given(files).filter(
                goal_filter & ~goal_col.isin(list(imported_goals))
            )
            for imported_goals, files in files_by_imported_goals.items()
        ]
        return reduce(DataFrame.union, pending_dfs) if pending_dfs else None

    def _not_given(
        self,
        observations_df: DataFrame,
        goals: Sequence[str] = GOALS,
        msm_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Drop observations that duplicate input rows still pending import."""
        if (unimported_df := self._unimported(goals)) is None:
            return observations_df
        candidates_df = near(
            unimported_df.filter(measurement_id_filter(msm_ids)), observations_df
        )
        return materialize(
            null_safe_anti_join(
                observations_df,
                parse_payloads_per_row(candidates_df).filter("readable"),
                TYPED_ROW_SCHEMA.names,
            )
        )


def _collect_file_paths(df: DataFrame) -> set[str]:
    return {row.file for row in df.select("file").distinct().collect()}
