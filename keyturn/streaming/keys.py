"""Streaming views of key visibility."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from keyturn.functions.keys import key_name
from keyturn.functions.times import bucket_start
from keyturn.joins import NUM_SALTS
from keyturn.model import DELAY_GOALS, PROPAGATION
from keyturn.operators import visibility
from keyturn.operators.observations import sightings
from keyturn.operators.payloads import parse_streaming_payloads
from keyturn.operators.visibility import KEY_COUNT_KEY_SCHEMA, DELAY_REPORT_KEY
from keyturn.sources.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from keyturn.sources.tables import partition_by_id_block, partition_by_date
from keyturn.streaming.feeds import (
    REPLAY_SOURCE,
    VpCountView,
    StreamSource,
    StreamingView,
)
from keyturn.streaming.state import (
    explode_by_period,
    deduplicate_sightings,
    sightings_from_state_store,
)
from keyturn.workspace import Workspace

_SERIES_COLUMNS = [*DELAY_REPORT_KEY, *visibility.SERIES_KEY]


class KeySharesView(VpCountView):
    """Deduplicates each VP's sightings per bucket, by key and by key class, so that counts are additive."""

    name, source = "stream_visibility", "measurement_data"
    output_mode, state_operator = "update", 1

    def __init__(
        self, workspace: Workspace, feed: StreamSource = REPLAY_SOURCE
    ) -> None:
        super().__init__(workspace, feed)
        self.shares = self.results(
            "shares",
            build_schema(
                KEY_COUNT_KEY_SCHEMA, visibility.KEY_COUNT_VALUE_SCHEMA, share=DOUBLE
            ),
            partition_by_date("bucket"),
        )

    def parse(self, stored_df: DataFrame) -> DataFrame:
        # Repartition to co-locate each VP's polls regardless of arrival order, and to bound the data per task.
        if num_partitions := self.feed.tasks_per_batch(self.workspace, self.source):
            stored_df = stored_df.repartition(num_partitions, "msm_id", "vp")
        return parse_streaming_payloads(stored_df)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        sightings_df = visibility.filter_reported_keys(
            self.observations(stream_df, *DELAY_GOALS)
        )
        buckets = F.array_distinct(
            F.transform("times", lambda ts: bucket_start(ts, F.col("width")))
        )
        bucketed_df = sightings_df.select(
            *_SERIES_COLUMNS, "vp", buckets.alias("buckets")
        )
        return deduplicate_sightings(
            explode_by_period(bucketed_df, self.feed.horizon_days)
        )

    def merge(self, batch_df: DataFrame, batch_number: int) -> None:
        # Shuffle before exploding, while one row covers many buckets. The aggregation then needs no further shuffle.
        exploded_df = batch_df.repartition(*_SERIES_COLUMNS, "period").withColumn(
            "bucket", F.explode("buckets")
        )
        deltas_df = self.once(_count_new_vps(exploded_df, "period"))
        self.shares.revise(
            self.shares.parts_of(deltas_df),
            lambda existing_df: _increment_shares(existing_df, deltas_df),
            batch_number,
        )

    def vps_in(self, state_df: DataFrame) -> DataFrame:
        return sightings_from_state_store(state_df).select(
            *KEY_COUNT_KEY_SCHEMA.names, "vp"
        )

    def count(self, vps_df: DataFrame) -> DataFrame:
        return _increment_shares(self.shares.read([]), _count_new_vps(vps_df))


def _count_new_vps(vps_df: DataFrame, *partition_cols: str) -> DataFrame:
    return (
        vps_df.groupBy(*KEY_COUNT_KEY_SCHEMA.names, *partition_cols)
        .agg(F.count("*").alias("probes"))
        .drop(*partition_cols)
    )


def _increment_shares(shares_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    return visibility.with_share(
        visibility.increment_counts(
            shares_df.drop("share"), deltas_df, DELAY_REPORT_KEY
        )
    )


class KeyedUpsertView(StreamingView):
    """A view with one state row per ``key``. Emitted rows are upserted into a table partitioned by zone ID block."""

    output_mode = "update"
    key: StructType
    values: StructType

    def __init__(
        self, workspace: Workspace, feed: StreamSource = REPLAY_SOURCE
    ) -> None:
        super().__init__(workspace, feed)
        self.table = self.results(
            "rows",
            build_schema(self.key, self.values),
            partition_by_id_block("zone_id"),
        )

    def merge(self, batch_df: DataFrame, batch_number: int) -> None:
        updates_df = self.once(batch_df)
        self.table.upsert(updates_df, updates_df.select(self.key.names), batch_number)

    def result(self) -> DataFrame:
        return self.table.read()


class KeySightingsView(KeyedUpsertView):
    """Aggregates first and last sightings. State is bounded at one row per key and target, however long it runs."""

    name, source = "stream_key_sightings", "measurement_data"
    key = build_schema(
        zone_id=LONG, monitoring_goal=TEXT, target=TEXT, key_class=TEXT, key_tag=INT
    )
    values = build_schema(first_seen=LONG, last_seen=LONG, first_vp=TEXT)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        sightings_df = sightings(self.observations(stream_df, *DELAY_GOALS))
        # A min over a struct containing a string forces a sort-based aggregation, so salt to keep partitions small.
        if num_partitions := self.feed.tasks_per_batch(self.workspace, self.source):
            sightings_df = sightings_df.repartition(
                num_partitions, *self.key.names, F.pmod(F.hash("vp"), F.lit(NUM_SALTS))
            )
        first_sighting = F.min(F.struct("ts", "vp"))
        return sightings_df.groupBy(self.key.names).agg(
            first_sighting["ts"].alias("first_seen"),
            F.max("ts").alias("last_seen"),
            first_sighting["vp"].alias("first_vp"),
        )


class CurrentKeysView(KeyedUpsertView):
    """Tracks each resolver's latest key set in the state store, and emits a row when the set or its ``ts`` changes."""

    name, source = "stream_current_keys", "measurement_data"
    key = build_schema(zone_id=LONG, query_type=TEXT, target=TEXT, vp=TEXT)
    values = build_schema(ts=LONG, key_set=ArrayType(TEXT))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        columns = self.table.schema.names

        def update_key_set(
            group_key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            latest_ts, key_set = previous_state = (
                (state.get[0], set(state.get[1])) if state.exists else (None, set())
            )
            for pdf in pdf_iter:
                timestamps = pdf["ts"].to_numpy()
                chunk_max_ts = int(timestamps.max())
                if latest_ts is None or chunk_max_ts >= latest_ts:
                    chunk_keys = set(pdf["key"].to_numpy()[timestamps == chunk_max_ts])
                    latest_ts, key_set = chunk_max_ts, (
                        key_set | chunk_keys
                        if chunk_max_ts == latest_ts
                        else chunk_keys
                    )
            if (latest_ts, key_set) != previous_state:
                state.update((latest_ts, sorted(key_set)))
                yield pd.DataFrame(
                    [(*group_key, latest_ts, sorted(key_set))], columns=columns
                )

        sightings_df = sightings(self.observations(stream_df, PROPAGATION))
        return (
            sightings_df.select(
                *self.key.names,
                "ts",
                key_name(F.col("key_class"), F.col("key_tag")).alias("key"),
            )
            .groupBy(self.key.names)
            .applyInPandasWithState(
                update_key_set,
                self.table.schema,
                self.values,
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )


def stream_visibility(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: StreamSource = REPLAY_SOURCE,
    work_dir: str | None = None,
    recount: bool = False,
) -> DataFrame:
    """Maintain exact publication and propagation shares from a stream of stored rows.

    With ``recount``, the returned shares omit VPs that were excluded after they had been counted.
    """
    return KeySharesView(Workspace(spark, data_dir, work_dir), feed).run(recount)


def stream_key_sightings(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: StreamSource = REPLAY_SOURCE,
    work_dir: str | None = None,
) -> DataFrame:
    """Track when each key was first and last seen per name server or IP family, and which VP saw it first."""
    return KeySightingsView(Workspace(spark, data_dir, work_dir), feed).run()


def stream_current_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: StreamSource = REPLAY_SOURCE,
    work_dir: str | None = None,
) -> DataFrame:
    """Maintain a live view of each resolver's current key set."""
    return CurrentKeysView(Workspace(spark, data_dir, work_dir), feed).run()
