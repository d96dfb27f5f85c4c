"""Streaming views that detect failures of individual vantage points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyturn.concurrency import run_concurrently
from keyturn.functions.times import utc_date
from keyturn.joins import join_lookup
from keyturn.model import OVERLAP_S, TRUST_CHAIN, UNRELIABLE_STATES
from keyturn.operators import trust
from keyturn.operators.exclusions import EXCLUSION_KEY
from keyturn.operators.observations import with_epoch_buckets
from keyturn.operators.running import in_periods, without_repeats
from keyturn.operators.trust_history import RESOLVER_KEY
from keyturn.sources.schemas import LONG, TEXT, build_schema
from keyturn.sources.scratch import materialize
from keyturn.sources.tables import partition_by_date
from keyturn.streaming.feeds import REPLAY_SOURCE, StreamSource, StreamingView
from keyturn.streaming.state import vp_state_updates, with_event_day
from keyturn.workspace import Workspace


class ExclusionProposals(StreamingView):
    """Upserts provisional results into ``bad_buckets`` per micro-batch, and writes ``proposals`` once caught up.

    Until the feed ends, only closed buckets count. A bucket closes when its zone's event-time clock, which lags the
    zone's latest row by five minutes, reaches the bucket's end. Late rows may still update or retract a proposal.
    """

    name, source, output_mode = "stream_ground_truth", "measurement_data", "update"

    def __init__(
        self, workspace: Workspace, feed: StreamSource = REPLAY_SOURCE
    ) -> None:
        super().__init__(workspace, feed)
        vp_schema = build_schema(zone_id=LONG, vp=TEXT)
        bucket_schema = build_schema(
            vp_schema, target=TEXT, bucket=LONG, bucket_end=LONG
        )
        self.bad_buckets = self.results(
            "bad_buckets", bucket_schema, partition_by_date("bucket")
        )
        self.clocks = self.snapshot("clocks", build_schema(zone_id=LONG, now=LONG))
        self.unfinished = self.snapshot("unfinished", bucket_schema)
        self.proposals = self.snapshot(
            "proposals", build_schema(vp_schema, first_bad_bucket=LONG)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        observations_df = with_epoch_buckets(self.observations(stream_df, TRUST_CHAIN))
        with_bucket_end_df = observations_df.withColumn(
            "bucket_end", F.col("bucket") + F.col("width")
        )
        with_event_day_df = with_event_day(
            with_bucket_end_df, "bucket", self.feed.horizon_days
        )
        return vp_state_updates(
            with_event_day_df,
            ["zone_id", "bucket_end"],
            (F.max("ts") - OVERLAP_S).alias("now"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = self.once(batch_df)
        transitions_df = updates_df.filter(
            trust.is_unreliable()
            != F.col("previous").isin(*UNRELIABLE_STATES).eqNullSafe(True)
        )
        changed_keys_df = transitions_df.select(self.bad_buckets.schema.names)
        clocks_df = self.clocks.read().union(updates_df.select("zone_id", "now"))
        run_concurrently(
            self.spark,
            lambda: self.bad_buckets.upsert(
                transitions_df.filter(trust.is_unreliable()), changed_keys_df, batch_id
            ),
            lambda: self.clocks.replace(
                clocks_df.groupBy("zone_id").agg(F.max("now").alias("now")), batch_id
            ),
        )

    def settle(self, ended: bool) -> None:
        finalized_version = self.unfinished.version
        merged_version = self.clocks.version
        if finalized_version == merged_version:
            return
        changed_dates = [
            date
            for date, version in self.bad_buckets.versions().items()
            if version > finalized_version
        ]

        def is_in_changed_partition(bucket_col: str) -> Column:
            return utc_date(F.col(bucket_col)).cast("string").isin(changed_dates)

        def with_finished_flag(buckets_df: DataFrame) -> DataFrame:
            with_clock_df = join_lookup(
                buckets_df, self.clocks.read(), ["zone_id"], ["vp"]
            )
            return with_clock_df.select(
                *buckets_df.columns,
                (F.lit(ended) | F.expr("bucket_end <= now")).alias("finished"),
            )

        pending_df = self.unfinished.read().filter(~is_in_changed_partition("bucket"))
        candidates_df = materialize(
            with_finished_flag(pending_df.union(self.bad_buckets.read(changed_dates)))
        )
        proposals_df = self.proposals.read().withColumnRenamed(
            "first_bad_bucket", "bucket"
        )
        retracted_df = materialize(
            proposals_df.filter(is_in_changed_partition("bucket")).join(
                candidates_df, proposals_df.columns, "left_anti"
            )
        )
        bad_buckets_df = candidates_df
        if not retracted_df.isEmpty():
            # Reprocess the later dates only for VPs whose first bad bucket was retracted.
            reprocess_dates = self.bad_buckets.parts_from(min(changed_dates))
            history_df = self.bad_buckets.read(reprocess_dates).join(
                retracted_df, EXCLUSION_KEY, "left_semi"
            )
            bad_buckets_df = candidates_df.unionByName(with_finished_flag(history_df))
        confirmed_df = (
            bad_buckets_df.filter("finished")
            .select(proposals_df.columns)
            .union(proposals_df.join(retracted_df, EXCLUSION_KEY, "left_anti"))
        )
        self.proposals.replace(
            confirmed_df.groupBy(EXCLUSION_KEY).agg(
                F.min("bucket").alias("first_bad_bucket")
            ),
            merged_version,
        )
        self.unfinished.replace(candidates_df.filter("NOT finished"), merged_version)

    def result(self) -> DataFrame:
        return self.proposals.read()


class IncrementalFailureDetector(StreamingView):
    """Keeps each VP's polls of the valid name in the state store by day, and re-evaluates the days a batch updates.

    A successful poll still in the backlog can change a failure's ``last_good_ts``. Failures are therefore staged in
    ``provisional`` and written to ``failures`` only once the stream has caught up.
    """

    name, source, output_mode = "stream_fresh_failures", "measurement_data", "update"

    def __init__(
        self, workspace: Workspace, feed: StreamSource = REPLAY_SOURCE
    ) -> None:
        super().__init__(workspace, feed)
        poll_schema = build_schema(zone_id=LONG, target=TEXT, vp=TEXT, ts=LONG)
        self.provisional = self.results(
            "provisional",
            build_schema(poll_schema, last_good_ts=LONG),
            partition_by_date("ts"),
        )
        self.failures = self.results(
            "failures", self.provisional.schema, partition_by_date("ts")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        polls_df = (
            self.observations(stream_df, TRUST_CHAIN, query_type="valid")
            .filter(F.col("return_code").isin("NOERROR", "SERVFAIL"))
            .withColumn("failed", F.col("return_code") == "SERVFAIL")
            .transform(in_periods, look_back=F.col("ttl_dnskey"))
        )
        return (
            with_event_day(polls_df, "period", self.feed.horizon_days)
            .groupBy("event_day", *RESOLVER_KEY, "period", "ttl_dnskey")
            .agg(F.collect_set(F.struct("ts", "failed")).alias("polls"))
            .filter(F.array_contains("polls.failed", True))
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Failures sort first on timestamp ties, so a success counts only if it is strictly earlier.
        poll_window = Window.partitionBy(*RESOLVER_KEY, "period").orderBy(
            "ts", F.desc("failed")
        )
        failures_df = self.once(
            batch_df.select("*", F.inline("polls"))
            .withColumn(
                "last_good_ts",
                F.max(F.when(~F.col("failed"), F.col("ts"))).over(poll_window),
            )
            .transform(without_repeats)
            .filter("failed AND ts - last_good_ts <= ttl_dnskey")
            .select(self.failures.schema.names)
        )
        self.provisional.upsert(failures_df, failures_df.drop("last_good_ts"), batch_id)

    def settle(self, ended: bool) -> None:
        published_versions = self.failures.versions()
        stale_dates = [
            date
            for date, version in self.provisional.versions().items()
            if version > published_versions.get(date, 0)
        ]
        self.failures.revise(
            stale_dates,
            lambda _: self.provisional.read(stale_dates),
            self.provisional.version,
        )

    def result(self) -> DataFrame:
        return self.failures.read()


def stream_ground_truth(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: StreamSource = REPLAY_SOURCE,
    work_dir: str | None = None,
) -> DataFrame:
    """Propose vantage points for exclusion as soon as a closed bucket shows them failing or inconsistent.

    Results that the input backlog could still change are staged in ``bad_buckets``, so each proposal is written
    once, regardless of input order or micro-batch boundaries.
    """
    return ExclusionProposals(Workspace(spark, data_dir, work_dir), feed).run()


def stream_fresh_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: StreamSource = REPLAY_SOURCE,
    work_dir: str | None = None,
) -> DataFrame:
    """Report each failure to resolve the correctly signed name within one TTL of that resolver's last success."""
    return IncrementalFailureDetector(Workspace(spark, data_dir, work_dir), feed).run()
