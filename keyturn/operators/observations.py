"""Filter stored observations for analysis and assign them to time buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.functions.bloom import might_contain
from keyturn.functions.times import bucket_start, explode_min_max, start_of_day
from keyturn.joins import broadcast_if_small, fits_broadcast, join_lookup, anti_join
from keyturn.model import (
    ANALYSIS_KEY,
    DAY_S,
    DELAY_GOALS,
    IP_FAMILIES,
    MEASUREMENT_KEY,
    RECORD_TYPES,
    TEST_NAMES,
    TRUST_CHAIN,
)
from keyturn.operators.exclusions import EXCLUSION_KEY, entries
from keyturn.partitioning import repartition_for_grouping
from keyturn.sources.schemas import PAYLOAD_SCHEMA
from keyturn.sources.scratch import materialize

_MATCHES_GOAL_SQL = f"""
    monitoring_goal IN {DELAY_GOALS} AND query_type IN {RECORD_TYPES} AND key_tag IS NOT NULL
    OR monitoring_goal = '{TRUST_CHAIN}' AND query_type IN {TEST_NAMES} AND target IN {IP_FAMILIES}
       AND return_code IS NOT NULL
"""


def _join_registry(rows: DataFrame, registry: DataFrame) -> DataFrame:
    return join_lookup(rows, registry, MEASUREMENT_KEY, ["ts", "vp"])


def drop_excluded_vps(
    rows: DataFrame, exclusions: DataFrame, reduced: bool = False
) -> DataFrame:
    """Drop rows from VPs that are excluded for their zone.

    Set ``reduced`` for input pre-aggregated to a few rows per VP, which is cheaper to shuffle than to recompute
    for a Bloom filter.
    """
    if fits_broadcast(exclusions):
        return rows.join(exclusions, EXCLUSION_KEY, "left_anti")
    return (
        rows.join(entries(exclusions), EXCLUSION_KEY, "left_anti")
        if reduced
        else anti_join(rows, entries(exclusions))
    )


def filter_matching_goal(observations: DataFrame) -> DataFrame:
    """Keep rows whose query type, target and payload are valid for their monitoring goal."""
    return observations.filter(_MATCHES_GOAL_SQL)


def filter_accepted_observations(
    observations: DataFrame, exclusions: DataFrame, reduced: bool = False
) -> DataFrame:
    """Keep rows that match their goal and come from a VP that is not excluded for their zone.

    Adds ``key_class`` for key observations: the DNSKEY flags as a string, or ``DS`` if the flags are null.
    """
    key_class = F.expr(
        f"if(monitoring_goal = '{TRUST_CHAIN}', NULL, coalesce(string(flags), 'DS'))"
    )
    return drop_excluded_vps(
        filter_matching_goal(observations), exclusions, reduced
    ).withColumn("key_class", key_class)


def get_usable_observations(
    typed_rows: DataFrame, registry: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Join stored rows to their registered measurement and apply ``filter_accepted_observations``.

    Rows are not deduplicated, since most analyses count distinct VPs anyway.
    """
    return filter_accepted_observations(
        _join_registry(typed_rows, registry), exclusions
    )


def get_first_last_observations(
    typed_rows: DataFrame, registry: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Return usable observations for analyses that need only the first and last time a VP saw each payload.

    If the joins would shuffle, the intermediate rows are dropped before joining.
    """
    registry, is_small = broadcast_if_small(registry)
    if is_small and broadcast_if_small(exclusions)[1]:
        return get_usable_observations(typed_rows, registry, exclusions)
    grouped = repartition_for_grouping(typed_rows, "msm_id", "vp").groupBy(
        typed_rows.drop("ts").columns
    )
    first_last_rows = grouped.agg(explode_min_max("ts"))
    return filter_accepted_observations(
        _join_registry(first_last_rows, registry), exclusions, reduced=True
    )


def get_bucketed_observations(
    typed_rows: DataFrame, registry: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Return usable observations with a ``bucket`` aligned to the midnight before their analysis' first row.

    Bucket origins are joined to the registry so that the observations are joined only once.
    """
    registry_with_origins = registry.join(
        _compute_bucket_origins(typed_rows, registry, exclusions), ANALYSIS_KEY, "left"
    )
    registered = join_lookup(
        typed_rows,
        registry_with_origins,
        MEASUREMENT_KEY,
        ["ts", "vp"],
        bounded_by=registry,
    )
    accepted = filter_accepted_observations(registered, exclusions)
    return accepted.withColumn(
        "bucket",
        bucket_start(F.col("ts"), F.col("width"), F.expr("coalesce(origin, 0)")),
    )


def _compute_bucket_origins(
    typed_rows: DataFrame, registry: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Compute origins only for widths that do not divide a day. Other widths give the same buckets from any midnight."""
    unaligned_registry = registry.filter(f"{DAY_S} % width != 0")
    rows = filter_matching_goal(typed_rows)
    if fits_broadcast(unaligned_registry):
        # Spark pushes the semi-join down to the scan, so rows of other measurements add almost no cost.
        rows = rows.join(F.broadcast(unaligned_registry), "msm_id", "left_semi")
    else:
        # The join may shuffle, so prefilter measurements with a Bloom filter and keep only each VP's first row.
        unaligned_registry = materialize(unaligned_registry)
        rows = rows.filter(
            might_contain(unaligned_registry.select("msm_id"), F.xxhash64("msm_id"))
        )
        rows = rows.groupBy(rows.drop("ts", *PAYLOAD_SCHEMA.names).columns).agg(
            F.min("ts").alias("ts")
        )
    accepted = drop_excluded_vps(
        _join_registry(rows, unaligned_registry), exclusions, reduced=True
    )
    return accepted.groupBy(ANALYSIS_KEY).agg(start_of_day(F.min("ts")).alias("origin"))


def with_epoch_buckets(observations: DataFrame) -> DataFrame:
    """Add an epoch-aligned ``bucket``. Required for streaming, where late data must not shift earlier buckets."""
    return observations.withColumn("bucket", bucket_start(F.col("ts"), F.col("width")))


def filter_by_goal(observations: DataFrame, goal: str) -> DataFrame:
    return observations.filter(F.col("monitoring_goal") == goal)


def sightings(observations: DataFrame) -> DataFrame:
    """Keep key observations whose record type matches the query type."""
    return observations.filter(
        f"monitoring_goal IN {DELAY_GOALS} AND (key_class = 'DS') = (query_type = 'ds')"
    )
