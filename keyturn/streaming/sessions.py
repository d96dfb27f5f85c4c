"""Streaming sessionization of probe activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyturn.functions.times import bucket_start, format_utc_date
from keyturn.sources.schemas import LONG, build_schema
from keyturn.sources.scratch import materialize
from keyturn.sources.tables import partition_by_date
from keyturn.streaming.feeds import REPLAY_SOURCE, StreamSource, StreamingView
from keyturn.streaming.state import with_event_day
from keyturn.workspace import Workspace

# Inactivity gap that ends a probe's session.
SESSION_GAP_S = 3600


def merge_sessions(intervals_df: DataFrame, *key_cols: str) -> DataFrame:
    """Merge ``start_ts`` to ``end_ts`` intervals per ``key_cols`` that overlap or are under ``SESSION_GAP_S`` apart."""
    window = Window.partitionBy(*key_cols).orderBy("start_ts", "end_ts")
    gap = F.col("start_ts") - F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn("silence", gap)
        .withColumn(
            "session", F.count_if(F.col("silence") >= SESSION_GAP_S).over(window)
        )
        .groupBy(*key_cols, "session")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("results").alias("results"),
        )
        .drop("session")
    )


class ProbeSessionsView(StreamingView):
    """Deduplicates polls and merges each micro-batch into the sessions that had not ended before its earliest poll.

    Spark's session windows need a watermark to close, which would drop a late result that bridges two sessions.
    """

    name, source = "stream_probe_sessions", "raw_results"

    def __init__(
        self, workspace: Workspace, feed: StreamSource = REPLAY_SOURCE
    ) -> None:
        super().__init__(workspace, feed)
        session_schema = build_schema(
            prb_id=LONG, start_ts=LONG, end_ts=LONG, results=LONG
        )
        self.sessions = self.results(
            "sessions", session_schema, partition_by_date("end_ts")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        polls_df = stream_df.select("prb_id", "msm_id", F.col("timestamp").alias("ts"))
        return with_event_day(polls_df, "ts", self.feed.horizon_days).dropDuplicates()

    def merge(self, batch_df: DataFrame, batch_number: int) -> None:
        # Polls in the same gap-sized bucket share a session, so pre-aggregating leaves few rows even for a busy probe.
        intervals_df = self.once(
            batch_df.groupBy("prb_id", bucket_start(F.col("ts"), SESSION_GAP_S))
            .agg(
                F.min("ts").alias("start_ts"),
                F.max("ts").alias("end_ts"),
                F.count("*").alias("results"),
            )
            .select(self.sessions.schema.names)
        )
        if (min_start_ts := intervals_df.agg(F.min("start_ts")).first()[0]) is None:
            return
        # An extended session may move to a later date partition, so read the previous version for idempotent replays.
        existing_df = self.sessions.read(
            self.sessions.parts_from(format_utc_date(min_start_ts - SESSION_GAP_S)),
            up_to=batch_number - 1,
        )
        merged_df = materialize(
            merge_sessions(existing_df.union(intervals_df), "prb_id")
        )
        changed_df = (
            existing_df.union(merged_df)
            .groupBy(existing_df.columns)
            .count()
            .filter("count = 1")
        )
        self.sessions.revise(
            self.sessions.parts_of(changed_df), lambda _: merged_df, batch_number
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_probe_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: StreamSource = REPLAY_SOURCE,
    work_dir: str | None = None,
) -> DataFrame:
    """Track the sessions in which each probe delivers results, so that outages are not mistaken for key changes."""
    return ProbeSessionsView(Workspace(spark, data_dir, work_dir), feed).run()
