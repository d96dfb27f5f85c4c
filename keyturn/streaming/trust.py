"""Streaming views of the trust chain, computed directly from raw results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.functions.times import start_of_day
from keyturn.model import REPORTED_STATES, TRUST_CHAIN
from keyturn.operators import early_alerts, trust
from keyturn.operators.early_alerts import FAMILY_DAY_KEY
from keyturn.operators.observations import (
    filter_matching_goal,
    drop_excluded_vps,
    with_epoch_buckets,
)
from keyturn.operators.responses import return_codes, explode_responses, enrich_results
from keyturn.operators.trust import ZONE_REPORT_KEY
from keyturn.sources.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from keyturn.sources.scratch import materialize
from keyturn.sources.tables import partition_by_date
from keyturn.streaming.feeds import (
    REPLAY_SOURCE,
    VpCountView,
    StreamSource,
    StreamingView,
)
from keyturn.streaming.state import (
    vp_states_from_state_store,
    latest_state_updates,
    vp_state_updates,
    with_event_day,
)
from keyturn.workspace import Workspace

FAMILY_BUCKET_SCHEMA = build_schema(zone_id=LONG, bucket=LONG, target=TEXT)


def _build_trust_observations(workspace: Workspace, results_df: DataFrame) -> DataFrame:
    responses_df = explode_responses(
        enrich_results(results_df, workspace.registry(TRUST_CHAIN))
    )
    return with_epoch_buckets(
        filter_matching_goal(
            return_codes(drop_excluded_vps(responses_df, workspace.exclusions()))
        )
    )


class StateSharesView(VpCountView):
    """Tracks each VP's outcomes per bucket in the state store.

    When a VP's state changes, the previous state's count is decremented and the new state's count is incremented.
    """

    name, source, output_mode = "stream_trust", "raw_results", "update"

    def __init__(
        self, workspace: Workspace, feed: StreamSource = REPLAY_SOURCE
    ) -> None:
        super().__init__(workspace, feed)
        schema = build_schema(
            FAMILY_BUCKET_SCHEMA, state=TEXT, probes=LONG, share=DOUBLE
        )
        self.shares = self.results("shares", schema, partition_by_date("bucket"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        observations_df = with_event_day(
            _build_trust_observations(self.workspace, stream_df),
            "bucket",
            self.feed.horizon_days,
        )
        return vp_state_updates(observations_df, ZONE_REPORT_KEY).filter(
            "state IS DISTINCT FROM previous"
        )

    def merge(self, batch_df: DataFrame, batch_number: int) -> None:
        vp_deltas_df = batch_df.selectExpr(
            *FAMILY_BUCKET_SCHEMA.names,
            "stack(2, previous, -1, state, 1) AS (state, probes)",
        )
        deltas_df = self.once(
            vp_deltas_df.groupBy(*FAMILY_BUCKET_SCHEMA.names, "state").agg(
                F.sum("probes").alias("probes")
            )
        )

        def apply_deltas(existing_df: DataFrame) -> DataFrame:
            return trust.build_trust_report(
                trust.compute_family_totals(
                    existing_df.drop("share").unionByName(deltas_df), weight="probes"
                )
            )

        self.shares.revise(self.shares.parts_of(deltas_df), apply_deltas, batch_number)

    def vps_in(self, state_df: DataFrame) -> DataFrame:
        return vp_states_from_state_store(state_df)

    def count(self, vps_df: DataFrame) -> DataFrame:
        return trust.build_trust_report(trust.compute_family_totals(vps_df))


class EarlyAlertsView(StreamingView):
    """Like ``StateSharesView``, but classifies each VP by its latest answers as of each poll of a bucket.

    ``days`` indexes the days on which each zone has classified buckets, so baseline lookups can skip the other days.
    """

    name, source, output_mode = "stream_early_alerts", "raw_results", "update"

    def __init__(
        self, workspace: Workspace, feed: StreamSource = REPLAY_SOURCE
    ) -> None:
        super().__init__(workspace, feed)
        poll_schema = build_schema(FAMILY_BUCKET_SCHEMA, poll=INT)
        notice_schema = build_schema(
            poll_schema,
            as_of_ts=LONG,
            event=TEXT,
            total=LONG,
            bogus_share=DOUBLE,
            baseline_share=DOUBLE,
        )
        self.totals = self.results(
            "totals",
            build_schema(poll_schema, width=LONG, bogus=LONG, total=LONG),
            partition_by_date("bucket"),
        )
        self.days = self.snapshot(
            "days", build_schema(zone_id=LONG, target=TEXT, day=LONG, classified=LONG)
        )
        self.notices = self.results(
            "notices", notice_schema, partition_by_date("bucket")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        observations_df = _build_trust_observations(self.workspace, stream_df)
        return latest_state_updates(
            with_event_day(observations_df, "bucket", self.feed.horizon_days)
        )

    def merge(self, batch_df: DataFrame, batch_number: int) -> None:
        deltas_df = self._count(batch_df, batch_number)
        changed_days_df = (
            deltas_df.withColumn("day", start_of_day(F.col("bucket")))
            .select(FAMILY_DAY_KEY)
            .distinct()
        )
        evaluable_days_df = early_alerts.get_evaluable_days(
            early_alerts.filter_by_days(
                self.totals.read(self._dates(changed_days_df)), changed_days_df
            )
        )
        days_df = self.days.replace(
            self.days.read()
            .join(changed_days_df, FAMILY_DAY_KEY, "left_anti")
            .union(evaluable_days_df),
            batch_number,
        )

        required_days_df = materialize(
            early_alerts.get_affected_and_lookback_days(days_df, changed_days_df)
        )
        affected_days_df = required_days_df.filter("affected")
        notices_df = early_alerts.notices(
            early_alerts.filter_by_days(
                self.totals.read(self._dates(required_days_df)), required_days_df
            )
        )

        def replace_affected_notices(existing_df: DataFrame) -> DataFrame:
            unaffected_df = early_alerts.filter_by_days(
                existing_df, affected_days_df, "left_anti"
            )
            return unaffected_df.unionByName(
                early_alerts.filter_by_days(notices_df, affected_days_df)
            )

        self.notices.revise(
            self._dates(affected_days_df), replace_affected_notices, batch_number
        )

    def result(self) -> DataFrame:
        return self.notices.read()

    def _count(self, batch_df: DataFrame, batch_number: int) -> DataFrame:
        """Update ``totals`` from a micro-batch and return the deltas that were applied."""

        def count_delta(*states: str) -> Column:
            return F.count_if(F.col("state").isin(*states)) - F.count_if(
                F.col("previous").isin(*states)
            )

        group_cols = [*FAMILY_BUCKET_SCHEMA.names, "poll", "width"]
        sum_aggs = [F.sum(name).alias(name) for name in ("bogus", "total")]
        delta_aggs = count_delta("bogus").alias("bogus"), count_delta(
            *REPORTED_STATES
        ).alias("total")
        deltas_df = self.once(batch_df.groupBy(group_cols).agg(*delta_aggs))
        self.totals.revise(
            self.totals.parts_of(deltas_df),
            lambda existing_df: existing_df.union(deltas_df)
            .groupBy(group_cols)
            .agg(*sum_aggs),
            batch_number,
        )
        return deltas_df

    def _dates(self, days_df: DataFrame) -> set[str]:
        return self.totals.parts_of(days_df.withColumnRenamed("day", "bucket"))


def stream_trust(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: StreamSource = REPLAY_SOURCE,
    work_dir: str | None = None,
    recount: bool = False,
) -> DataFrame:
    """Maintain trust chain state shares per bucket from a stream of raw results.

    With ``recount``, the returned shares omit VPs that were excluded after they had been counted.
    """
    return StateSharesView(Workspace(spark, data_dir, work_dir), feed).run(recount)


def stream_early_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: StreamSource = REPLAY_SOURCE,
    work_dir: str | None = None,
) -> DataFrame:
    """Alert on a rising bogus share while a bucket is still open, and withdraw the alert if it clears.

    A bucket is evaluated after each of its four polls, using each VP's latest answer to either test name up to
    ``as_of_ts``. It triggers an alert if its bogus share is ten percentage points above its baseline: the share in
    the last three buckets with classified VPs, regardless of age. A row is emitted whenever the alert status changes,
    with ``event`` set to ``raised`` or ``withdrawn``. The first bucket has no baseline, so a share of ten percent
    there is reported as ``started_high``. Polls are assigned by event time, so the output does not depend on
    micro-batch boundaries.
    """
    return EarlyAlertsView(Workspace(spark, data_dir, work_dir), feed).run()
