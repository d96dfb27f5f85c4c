"""Streaming ingestion of raw results into observations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.concurrency import run_concurrently
from keyturn.ingestion import ingest, parse_result_lines
from keyturn.model import OVERLAP_S
from keyturn.sources.dated_tables import DeduplicatedTable
from keyturn.sources.observation_table import ObservationTable
from keyturn.sources.schemas import RAW_RESULT_SCHEMA
from keyturn.streaming.feeds import REPLAY_SOURCE, StreamSource, StreamingView
from keyturn.workspace import Workspace


class StoreIngest(StreamingView):
    """Appends new observations to the store. Batch labels identify the rows that this stream appended."""

    name, source = "stream_ingest", "raw_results"

    def run(self) -> DataFrame:
        self.workspace.store.import_given()
        return super().run()

    def merge(self, batch_df: DataFrame, batch_number: int) -> None:
        ingest(
            self.workspace,
            batch_df,
            partial(self.workspace.store.table.add, label=self.label(batch_number)),
        )

    def result(self) -> DataFrame:
        table = self.workspace.store.table
        return table.rows_in(table.batch_folders(f"{self.name}-*"))


class DownloadIngest(StoreIngest):
    """Like ``StoreIngest``, but parses the raw results from downloaded text files."""

    name, source = "stream_result_files", "result_lines"

    def merge(self, batch_df: DataFrame, batch_number: int) -> None:
        super().merge(
            parse_result_lines(
                self.workspace, batch_df, self.feed.multi_line, self.label(batch_number)
            ),
            batch_number,
        )


class ObservationDeduplicator(StreamingView):
    """Deduplicates on-time observations, and writes late results to a separate table, deduplicated but unparsed."""

    name, source = "stream_dedup", "raw_results"

    def __init__(
        self, workspace: Workspace, feed: StreamSource = REPLAY_SOURCE
    ) -> None:
        super().__init__(workspace, feed)
        self.passed_on = ObservationTable(self.spark, self.path("observations"))
        self.late_results = DeduplicatedTable(
            self.spark,
            self.path("late_results"),
            RAW_RESULT_SCHEMA,
            "prb_id",
            time="timestamp",
        )

    def merge(self, batch_df: DataFrame, batch_number: int) -> None:
        is_late = (
            F.col("stored_timestamp") - F.col("timestamp") > OVERLAP_S
        ).eqNullSafe(True)
        run_concurrently(
            self.spark,
            lambda: self.late_results.add(batch_df.filter(is_late), batch_number),
            lambda: ingest(
                self.workspace,
                batch_df.filter(~is_late),
                partial(self.passed_on.add, label=batch_number),
            ),
        )

    def result(self) -> DataFrame:
        return self.passed_on.read()


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: StreamSource = REPLAY_SOURCE,
    work_dir: str | None = None,
) -> DataFrame:
    """Continuously ingest raw results into the store, deduplicating observations.

    Returns the rows that the stream has appended.
    """
    return StoreIngest(Workspace(spark, data_dir, work_dir), feed).run()


def stream_result_files(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: StreamSource = REPLAY_SOURCE,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest downloaded JSON files as they arrive, like ``stream_ingest``. Malformed text goes to ``unusable_text``."""
    return DownloadIngest(Workspace(spark, data_dir, work_dir), feed).run()


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: StreamSource = REPLAY_SOURCE,
    work_dir: str | None = None,
) -> DataFrame:
    """Deduplicate a live feed of observations, accepting results up to five minutes late.

    Lateness is ``stored_timestamp`` minus ``timestamp`` rather than watermark-based, so it does not depend on
    other rows in the stream. Later results are written to ``stream_dedup/late_results`` for backfilling.
    """
    return ObservationDeduplicator(Workspace(spark, data_dir, work_dir), feed).run()
