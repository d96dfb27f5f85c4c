"""Rollover metrics: how long name servers and resolvers took to pick up a key change.

``sightings_df`` is always the output of ``sightings`` and ``lifetimes_df`` that of ``compute_key_lifetimes``.
Rows are aggregated to one per second before any sort by time, so partition size is bounded by the length of
the history and does not grow with the number of probes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.functions.shares import percent
from keyturn.functions.times import explode_min_max, start_of_day
from keyturn.joins import join_lookup
from keyturn.model import DNS_KEY, PROPAGATION, PUBLICATION
from keyturn.operators.registry import record_ttl
from keyturn.operators.running import changes
from keyturn.operators.timelines import (
    RECORD_SET_KEY,
    filter_new_keys,
    compute_published_lifetimes,
)
from keyturn.operators.trust import classified_total, count_states
from keyturn.operators.visibility import key_counts
from keyturn.partitioning import repartition_for_grouping
from keyturn.sources.scratch import materialize

# An observer is one VP querying one target (a server or an IP family) for one record set.
OBSERVER_KEY = [*RECORD_SET_KEY, "monitoring_goal", "target", "vp"]


def _key_identifier() -> Column:
    """Return a struct that identifies a key within its zone."""
    return F.struct("key_tag", "key_class")


def _filter_by_record_sets(sightings_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter sightings to the record sets that contain a key in ``keys_df``."""
    return join_lookup(
        sightings_df, keys_df.select(RECORD_SET_KEY).distinct(), RECORD_SET_KEY, ["vp"]
    )


def _assign_key_bits(keys_df: DataFrame) -> DataFrame:
    """Assign each key in a record set a unique ``word`` and ``bit``, so up to 64 keys fit in one bitmask."""
    key_index = (
        F.row_number().over(
            Window.partitionBy(RECORD_SET_KEY).orderBy(
                "first_published", _key_identifier()
            )
        )
        - 1
    )
    bit_cols = {
        "word": F.expr("place div 64"),
        "bit": F.expr("shiftleft(1L, place % 64)"),
    }
    return keys_df.withColumn("place", key_index).withColumns(bit_cols).drop("place")


def _aggregate_key_bitmasks(
    keys_df: DataFrame, sightings_df: DataFrame, per: Sequence[str], period: Column
) -> DataFrame:
    """Aggregate the observed keys into a ``shown`` bitmask per observer, ``word`` and ``per`` columns."""
    bit_lookup_df = keys_df.groupBy(*RECORD_SET_KEY, "word").agg(
        F.map_from_entries(F.collect_list(F.struct(_key_identifier(), "bit"))).alias(
            "bits"
        ),
        F.min("first_published").alias("first_published"),
        F.max("last_published").alias("last_published"),
    )
    group_cols = [*OBSERVER_KEY, "word", *per]
    key_bit = F.coalesce(F.col("bits")[_key_identifier()], F.lit(0))
    bits_df = (
        join_lookup(sightings_df, bit_lookup_df, RECORD_SET_KEY, ["vp"])
        .filter(period)
        .select(*group_cols, key_bit.alias("shown"))
    )
    # Co-locate the answers for each target and second so they can be counted in the same task.
    partitioned_df = (
        repartition_for_grouping(bits_df, *RECORD_SET_KEY, "target", "ts")
        if "ts" in per
        else bits_df
    )
    return partitioned_df.groupBy(group_cols).agg(F.bit_or("shown").alias("shown"))


def check_key_presence(
    keys_df: DataFrame, sightings_df: DataFrame, per: Sequence[str], period: Column
) -> DataFrame:
    """Return one row per key, observer of its record set and ``per`` value, with ``shows_key`` true if it saw the key.

    With ``per=["ts"]``, this is one row per key and answer. ``period`` is a time filter based on ``first_published``
    and ``last_published``. Sightings are shuffled once for all keys in a zone and only then expanded to one row
    per key; callers aggregate the expanded rows in the task that produces them.
    """
    keys_df = _assign_key_bits(keys_df)
    per_key_df = join_lookup(
        _aggregate_key_bitmasks(keys_df, sightings_df, per, period),
        keys_df,
        [*RECORD_SET_KEY, "word"],
        ["vp"],
    )
    return per_key_df.filter(period).withColumn("shows_key", F.expr("shown & bit != 0"))


def seconds_since_publication() -> Column:
    return F.col("ts") - F.col("first_published")


def _is_in_publication_period() -> Column:
    return F.col("ts").between(F.col("first_published"), F.col("last_published"))


def compute_server_lags(sightings_df: DataFrame, lifetimes_df: DataFrame) -> DataFrame:
    """Compute the seconds until each server first served each new key, and until it did so consistently."""
    server_cols = [*DNS_KEY, "target"]
    elapsed = F.col("elapsed")
    missing_count = F.col("lacking")
    per_second_df = (
        check_key_presence(
            filter_new_keys(lifetimes_df),
            sightings_df,
            ["ts"],
            _is_in_publication_period(),
        )
        .groupBy(
            *server_cols,
            "query_type",
            "ts",
            seconds_since_publication().alias("elapsed"),
        )
        .agg(
            F.count("*").alias("answers"),
            F.count_if(~F.col("shows_key")).alias("lacking"),
        )
        .withColumns(
            {
                "day": start_of_day(elapsed),
                "lag_s": F.when(missing_count < F.col("answers"), elapsed),
                "settled_s": elapsed,
                "last_lacking": F.when(missing_count > 0, elapsed).otherwise(-1),
            }
        )
    )
    daily_df = _merge_lags(
        repartition_for_grouping(per_second_df, *server_cols, "day"),
        [*server_cols, "day"],
    )
    return _merge_lags(daily_df, server_cols).drop("last_lacking")


def _merge_lags(lags_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Roll up lag statistics from shorter periods to one row per ``group_cols``."""
    settled_s = F.col("settled_s")
    return (
        lags_df.withColumn(
            "last_lacking", F.max("last_lacking").over(Window.partitionBy(group_cols))
        )
        .groupBy(*group_cols, "last_lacking")
        .agg(
            F.sum("answers").alias("answers"),
            F.sum("lacking").alias("lacking"),
            F.min("lag_s").alias("lag_s"),
            F.min(F.when(settled_s > F.col("last_lacking"), settled_s)).alias(
                "settled_s"
            ),
        )
    )


def compute_adoption_times(
    sightings_df: DataFrame, lifetimes_df: DataFrame
) -> DataFrame:
    """Compute the seconds until a bucket ended with 50, 90 and 100 percent adoption, per new key and IP family."""
    counts_df = key_counts(
        _filter_by_record_sets(sightings_df, filter_new_keys(lifetimes_df)),
        [*RECORD_SET_KEY, "width"],
    )
    elapsed = F.col("bucket") + F.col("width") - F.col("first_published")
    threshold_aggs = (
        F.min(
            F.when(F.col("probes") * 100 >= F.col("responders") * threshold, elapsed)
        ).alias(name)
        for name, threshold in {"half_s": 50, "most_s": 90, "all_s": 100}.items()
    )
    new_key_counts_df = join_lookup(
        counts_df, filter_new_keys(lifetimes_df), [*DNS_KEY, "query_type"], ["bucket"]
    )
    return (
        new_key_counts_df.filter(elapsed > 0)
        .groupBy(*DNS_KEY, "target")
        .agg(*threshold_aggs)
    )


def _compute_adoption_delays(sightings_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Compute the ``delay`` until each observer active since a key's publication saw it, or null if it never did."""
    keys_df = keys_df.select(*DNS_KEY, "query_type", "first_published")
    observers_df = (
        join_lookup(
            _filter_by_record_sets(sightings_df, keys_df),
            keys_df,
            [*DNS_KEY, "query_type"],
            ["vp"],
            "left",
        )
        .groupBy(*OBSERVER_KEY, "key_class", "key_tag")
        .agg(
            F.min(
                F.when(seconds_since_publication() >= 0, seconds_since_publication())
            ).alias("delay"),
            F.max("ts").alias("ts"),
        )
        .groupBy(OBSERVER_KEY)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(_key_identifier(), "delay"))
            ).alias("delays"),
            F.max("ts").alias("ts"),
        )
    )
    active_observers_df = join_lookup(
        observers_df, keys_df, RECORD_SET_KEY, ["vp"]
    ).filter(seconds_since_publication() >= 0)
    return active_observers_df.withColumn("delay", F.col("delays")[_key_identifier()])


def compute_adoption_distribution(
    sightings_df: DataFrame, lifetimes_df: DataFrame
) -> DataFrame:
    """Count the VPs that have and have not seen each new key, with exact delay quantiles, per IP family.

    Quantiles are computed from a histogram of whole seconds, so no task has to hold one row per VP.
    """
    family_cols = [*DNS_KEY, "target"]
    delay = F.col("delay")
    adopted_count = F.sum(F.when(delay.isNotNull(), F.col("vps")).otherwise(0))
    family_window = Window.partitionBy(family_cols)

    def delay_at_decile(decile: int) -> Column:
        return F.min(F.when(F.col("so_far") * 10 >= F.col("in_all") * decile, delay))

    return (
        _compute_adoption_delays(sightings_df, filter_new_keys(lifetimes_df))
        .groupBy(*family_cols, "delay")
        .agg(F.count("*").alias("vps"))
        .withColumns(
            {
                "so_far": adopted_count.over(family_window.orderBy("delay")),
                "in_all": adopted_count.over(family_window),
            }
        )
        .groupBy(family_cols)
        .agg(
            adopted_count.alias("picked_up"),
            (F.sum("vps") - adopted_count).alias("waiting"),
            delay_at_decile(5).alias("median_s"),
            delay_at_decile(9).alias("p90_s"),
            F.max(delay).alias("max_s"),
        )
    )


def find_lingering_keys(sightings_df: DataFrame, lifetimes_df: DataFrame) -> DataFrame:
    """Find resolvers that returned a key after the servers withdrew it, flagged ``overdue`` if beyond its TTL."""
    withdrawn_df = lifetimes_df.filter("withdrawn").select(*DNS_KEY, "last_published")
    linger_s = F.max("ts") - F.col("last_published")
    return (
        join_lookup(sightings_df, withdrawn_df, DNS_KEY, ["vp"])
        .filter(F.col("ts") > F.col("last_published"))
        .groupBy(*DNS_KEY, "target", "vp", "last_published", "width")
        .agg(
            F.max("ts").alias("last_seen"),
            F.count_distinct("ts").alias("polls"),
            linger_s.alias("linger_s"),
            (linger_s > F.col("width")).alias("overdue"),
        )
        .drop("last_published", "width")
    )


def find_lost_keys(sightings_df: DataFrame, lifetimes_df: DataFrame) -> DataFrame:
    """Find VPs for which a new, still published key was present in one answer and missing from the next."""
    keys_df = _assign_key_bits(filter_new_keys(lifetimes_df, still_published=True))
    answers_df = _aggregate_key_bitmasks(
        keys_df, sightings_df, per=["ts"], period=F.lit(True)
    )
    return (
        join_lookup(
            changes(answers_df, [*OBSERVER_KEY, "word"], "shown"),
            keys_df,
            [*RECORD_SET_KEY, "word"],
            ["vp"],
        )
        .filter("previous & ~shown & bit != 0")
        .groupBy(*DNS_KEY, "monitoring_goal", "target", "vp")
        .agg(
            F.count("*").alias("regressions"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def assess_readiness(sightings_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Compute the minimum coverage of each new, still published key across the targets' latest buckets.

    A key is ``ready`` when both server and resolver coverage are 100 percent.
    """
    target_cols = [*RECORD_SET_KEY, "monitoring_goal", "target"]
    # The first and last sighting per key and target are enough to derive both lifetimes and latest buckets.
    first_last_df = materialize(
        sightings_df.groupBy(*target_cols, "key_class", "key_tag", "pub_interval").agg(
            F.max("bucket").alias("bucket"), explode_min_max("ts")
        )
    )
    latest_buckets_df = first_last_df.groupBy(target_cols).agg(
        F.max("bucket").alias("bucket")
    )
    latest_sightings_df = join_lookup(
        sightings_df, latest_buckets_df, latest_buckets_df.columns, ["vp"]
    )
    keys_df = filter_new_keys(
        compute_published_lifetimes(first_last_df), still_published=True
    )

    def min_coverage(goal: str) -> Column:
        return F.min(F.when(F.col("monitoring_goal") == goal, F.col("coverage")))

    coverage_df = (
        check_key_presence(keys_df, latest_sightings_df, per=[], period=F.lit(True))
        .groupBy(*DNS_KEY, "monitoring_goal", "target")
        .agg(percent(F.count_if("shows_key"), F.count("*")).alias("coverage"))
        .groupBy(DNS_KEY)
        .agg(
            min_coverage(PUBLICATION).alias("server_share"),
            min_coverage(PROPAGATION).alias("resolver_share"),
        )
    )
    bogus_share_df = (
        states_df.groupBy("zone_id", "bucket")
        .agg(*count_states())
        .filter(classified_total() > 0)
        .groupBy("zone_id")
        .agg(
            F.max_by(percent("bogus", classified_total()), "bucket").alias(
                "bogus_share"
            )
        )
    )
    is_ready = F.col("server_share").eqNullSafe(100) & F.col(
        "resolver_share"
    ).eqNullSafe(100)
    return coverage_df.join(bogus_share_df, "zone_id", "left").withColumn(
        "ready", is_ready
    )


def compute_waiting_periods(
    lags_df: DataFrame,
    sightings_df: DataFrame,
    lifetimes_df: DataFrame,
    settings_df: DataFrame,
) -> DataFrame:
    """Compute when every cache should hold each new key, and count later resolver answers that were missing it.

    ``safe_ts`` is one TTL after the last server in ``compute_server_lags`` has settled (RFC 7583, section 3.2.1).
    It is null until all servers have settled.
    """
    all_settled_s = F.when(F.count("settled_s") == F.count("*"), F.max("settled_s"))
    keys_df = materialize(
        lifetimes_df.join(
            lags_df.groupBy(DNS_KEY).agg(all_settled_s.alias("settled_s")), DNS_KEY
        )
        .join(settings_df, "zone_id")
        .select(
            *DNS_KEY,
            "query_type",
            "first_published",
            "last_published",
            "settled_s",
            record_ttl().alias("ttl_s"),
        )
        .withColumn(
            "safe_ts", F.col("first_published") + F.col("settled_s") + F.col("ttl_s")
        )
    )
    is_key_missing = ~F.col("shows_key")
    post_wait_stats_df = (
        check_key_presence(keys_df, sightings_df, ["ts"], _is_in_publication_period())
        .filter(F.col("ts") >= F.col("safe_ts"))
        .groupBy(DNS_KEY)
        .agg(
            F.count("*").alias("answers"),
            F.count_if(is_key_missing).alias("lacking"),
            F.max(F.when(is_key_missing, F.col("ts") - F.col("safe_ts"))).alias(
                "overrun_s"
            ),
        )
    )
    return (
        keys_df.drop("query_type", "last_published")
        .join(post_wait_stats_df, DNS_KEY, "left")
        .fillna(0, ["answers", "lacking"])
    )
