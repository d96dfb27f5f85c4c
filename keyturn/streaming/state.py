"""Stateful streaming transformations. They use only built-in operators, so no Python code runs per key."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.functions.times import bucket_start, utc_date
from keyturn.model import DAY_S, HOUR_S
from keyturn.operators import trust
from keyturn.session import is_local
from keyturn.sources.schemas import LONG, build_schema

# RocksDB keeps state on disk, so it can outgrow the heap, and a batch checkpoints only the rows that it changed.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every partition preallocates about 70 MB of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_QUERY_START_LOCK = threading.Lock()

# Per-VP state of ``vp_state_updates``: the first and last batch timestamp for each outcome, and for any answer.
_BATCH_TIME_COLUMNS = [
    f"{name}_{suffix}"
    for name in (*trust.OUTCOMES, "answered")
    for suffix in ("from", "to")
]

# Buckets that start in the same period share one state row, which a batch reads and writes in full.
_PERIOD_S = 6 * HOUR_S


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Apply any ``ROCKSDB_SETTINGS`` not already set on the session, only for queries started in this context.

    Each shuffle partition has its own RocksDB instance, so local mode defaults to one partition per core.
    """
    sc = spark.sparkContext
    settings = dict(ROCKSDB_SETTINGS)
    if is_local(sc.master):
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with _QUERY_START_LOCK:
        unset_keys = settings.keys() - spark.conf.getAll.keys()
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def with_event_day(
    stream_df: DataFrame, time: str, horizon_days: int | None
) -> DataFrame:
    """Add ``event_day``, ``time`` truncated to the UTC day. Include it in the key of any state that grows over time.

    With ``horizon_days``, a watermark evicts state and drops late rows for days more than that far behind the latest.
    Rows over a day in the future are also dropped, since one bad clock would advance the watermark past all others.
    """
    epoch_day = F.unix_date(utc_date(F.col(time))).cast("long")
    dated_df = stream_df.withColumn("event_day", F.timestamp_seconds(epoch_day * DAY_S))
    if horizon_days is None:
        return dated_df
    return dated_df.filter(_is_plausible_timestamp(F.col(time))).withWatermark(
        "event_day", f"{horizon_days + 1} days"
    )


def _is_plausible_timestamp(time: Column) -> Column:
    return time <= F.unix_seconds(F.current_timestamp()) + DAY_S


def explode_by_period(stream_df: DataFrame, horizon_days: int | None) -> DataFrame:
    """Split each row's ``buckets`` into one row per ``period``, then apply ``with_event_day``."""
    if horizon_days is not None:
        stream_df = stream_df.withColumn(
            "buckets", F.filter("buckets", _is_plausible_timestamp)
        )
    periods = F.array_distinct(
        F.transform("buckets", lambda bucket: bucket_start(bucket, _PERIOD_S))
    )
    period_buckets = F.filter(
        "buckets",
        lambda bucket: bucket_start(bucket, _PERIOD_S).eqNullSafe(F.col("period")),
    )
    exploded_df = stream_df.withColumn("period", F.explode(periods)).withColumn(
        "buckets", F.sort_array(period_buckets)
    )
    return with_event_day(exploded_df, "period", horizon_days)


def _batch_timestamp() -> Column:
    """Return the current micro-batch's start time. Spark keeps it constant within the batch and across replays."""
    return F.unix_micros(F.current_timestamp())


def deduplicate_sightings(sightings_df: DataFrame) -> DataFrame:
    """Return the ``buckets`` in which a VP saw a key for the first time. A null tag means any key of the class.

    ``sightings_df`` must come from ``explode_by_period``, and the query must run in update mode. State is keyed by
    period rather than by bucket. The state of ``collect_set`` is internal to Spark, so rows first pass through
    ``dropDuplicates``, whose state ``sightings_from_state_store`` can read.
    """
    sighting_cols = ["key_class", "key_tag", "buckets"]
    group_cols = sightings_df.drop(*sighting_cols).columns
    aggregated_df = (
        sightings_df.dropDuplicates()
        .withColumn(
            "seen", F.struct(*sighting_cols, _batch_timestamp().alias("batch_time"))
        )
        .groupBy(group_cols)
        .agg(F.collect_set("seen").alias("seen"))
    )

    def expand_to_key_and_class(sighting: Column) -> Column:
        return F.array(
            *(
                F.struct(sighting.key_class, tag.alias("key_tag"))
                for tag in (sighting.key_tag, F.lit(None))
            )
        )

    def get_buckets(in_current_batch: bool) -> Column:
        def is_match(sighting: Column) -> Column:
            matches_key = (sighting.key_class == F.col("key_class")) & (
                F.isnull("key_tag") | (sighting.key_tag == F.col("key_tag"))
            )
            return matches_key & (
                (sighting.batch_time == _batch_timestamp()) == in_current_batch
            )

        return F.flatten(F.filter("seen", is_match).buckets)

    return (
        aggregated_df.select(
            "*",
            F.inline(
                F.array_distinct(
                    F.flatten(F.transform("seen", expand_to_key_and_class))
                )
            ),
        )
        .withColumn(
            "buckets",
            F.array_except(
                get_buckets(in_current_batch=True), get_buckets(in_current_batch=False)
            ),
        )
        .drop("event_day", "seen")
    )


def sightings_from_state_store(state_df: DataFrame) -> DataFrame:
    """Rebuild the output of ``deduplicate_sightings`` from its ``dropDuplicates`` state, one row per ``bucket``."""
    return (
        state_df.select("key.*")
        .withColumn("bucket", F.explode("buckets"))
        .withColumn("key_tag", F.explode(F.array("key_tag", F.lit(None))))
        .drop("event_day", "period", "buckets")
        .distinct()
    )


def vp_state_updates(
    observations_df: DataFrame, report_key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the ``state`` and ``previous`` state (null if none) of each bucket and VP updated by a micro-batch.

    The query must run in update mode. An aggregation emits only its new value, so this one tracks the min and max
    batch timestamp at which a VP had each outcome. An outcome is new if both equal the current batch's timestamp.
    """
    conditions = {name: trust.is_outcome(name) for name in trust.OUTCOMES} | {
        "answered": F.lit(True)
    }
    batch_ts = _batch_timestamp()
    batch_time_aggs = (
        agg_func(F.when(condition, F.col("batch_time"))).alias(f"{name}_{suffix}")
        for name, condition in conditions.items()
        for suffix, agg_func in (("from", F.min), ("to", F.max))
    )
    group_cols = [*report_key, *trust.VP_BUCKET_KEY]
    aggregated_df = (
        observations_df.withColumn("batch_time", batch_ts)
        .groupBy("event_day", *group_cols)
        .agg(*extra_aggs, *batch_time_aggs)
    )

    def is_seen(name: str) -> Column:
        return F.isnotnull(f"{name}_from")

    def was_seen_before(name: str) -> Column:
        return is_seen(name) & (
            (F.col(f"{name}_from") != batch_ts) | (F.col(f"{name}_to") != batch_ts)
        )

    state_cols = {
        "state": trust.state_from_outcomes(is_seen),
        "previous": F.when(
            was_seen_before("answered"), trust.state_from_outcomes(was_seen_before)
        ),
    }
    return aggregated_df.withColumns(state_cols).drop("event_day", *_BATCH_TIME_COLUMNS)


def vp_states_from_state_store(state_df: DataFrame) -> DataFrame:
    """Read each bucket and VP's ``state`` from the state store of a ``vp_state_updates`` with no extra aggregates."""
    # The state store names its fields after their aggregate functions, so they can only be identified by position.
    batch_times = F.col("value").cast(
        build_schema(**dict.fromkeys(_BATCH_TIME_COLUMNS, LONG))
    )
    state = trust.state_from_outcomes(
        lambda outcome: batch_times[f"{outcome}_from"].isNotNull()
    )
    return state_df.select("key.*", state.alias("state")).drop("event_day")


def latest_state_updates(observations_df: DataFrame) -> DataFrame:
    """Like ``vp_state_updates``, but with one row per ``poll`` of a bucket, using ``latest_state`` as of that poll."""
    group_cols = ["zone_id", "width", *trust.VP_BUCKET_KEY]
    poll = F.col("poll")
    answer = F.struct(
        F.coalesce(
            *(F.when(trust.is_outcome(name), name) for name in trust.OUTCOMES)
        ).alias("outcome"),
        (
            F.floor(
                (F.col("ts") - F.col("bucket"))
                * trust.POLLS_PER_BUCKET
                / F.col("width")
            )
            + 1
        ).alias("poll"),
        "ts",
        _batch_timestamp().alias("batch_time"),
    )
    grouped_by_vp = observations_df.withColumn("answer", answer).groupBy(
        "event_day", *group_cols
    )

    def get_latest_ts(answers_col: str, outcome: str) -> Column:
        return F.array_max(
            F.filter(
                answers_col, lambda x: (x.outcome == outcome) & (x.poll <= poll)
            ).ts
        )

    def derive_state(answers_col: str) -> Column:
        return trust.latest_state(
            {outcome: F.col(f"{answers_col}_{outcome}") for outcome in trust.OUTCOMES}
        )

    return (
        grouped_by_vp.agg(F.collect_set("answer").alias("now"))
        .withColumn(
            "before", F.filter("now", lambda x: x.batch_time != _batch_timestamp())
        )
        .withColumn(
            "poll", F.explode(F.sequence(F.lit(1), F.lit(trust.POLLS_PER_BUCKET)))
        )
        .withColumns(
            {
                f"{answers_col}_{name}": get_latest_ts(answers_col, name)
                for answers_col in ("now", "before")
                for name in trust.OUTCOMES
            }
        )
        .select(
            *group_cols,
            "poll",
            derive_state("now").alias("state"),
            derive_state("before").alias("previous"),
        )
    )
