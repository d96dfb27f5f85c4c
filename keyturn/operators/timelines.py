"""Lifetimes of keys and their algorithms: when they were introduced and withdrawn.

``sightings_df`` is always the output of ``sightings`` and ``lifetimes_df`` that of ``compute_key_lifetimes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.functions.keys import algorithm_name, key_role
from keyturn.model import DNS_KEY, PROPAGATION, PUBLICATION
from keyturn.operators.observations import filter_by_goal
from keyturn.operators.registry import record_ttl
from keyturn.sources.scratch import materialize

RECORD_SET_KEY = ["zone_id", "query_type"]
TIMELINE_COLUMNS = [
    *DNS_KEY,
    *(
        "query_type",
        "first_published",
        "last_published",
        "first_resolved",
        "last_resolved",
    ),
    *("servers", "introduced", "withdrawn"),
]


def _lifecycle_flags() -> dict[str, Column]:
    """Return the ``introduced`` and ``withdrawn`` flag columns.

    They are true if the servers were monitored for more than one polling interval before the first publication
    and after the last publication, respectively.
    """
    first_published = F.col("first_published")
    last_published = F.col("last_published")
    poll_interval = F.col("pub_interval")
    record_set_window = Window.partitionBy(RECORD_SET_KEY)
    return {
        "introduced": (
            first_published - F.min(first_published).over(record_set_window)
            > poll_interval
        ).eqNullSafe(True),
        "withdrawn": (
            F.max(last_published).over(record_set_window) - last_published
            > poll_interval
        ).eqNullSafe(True),
    }


def compute_key_lifetimes(sightings_df: DataFrame) -> DataFrame:
    """Return one row per key with its first and last sighting at servers and resolvers, and its server count."""

    def value_for_goal(goal: str, column: str) -> Column:
        return F.when(F.col("monitoring_goal") == goal, F.col(column))

    key_cols = [*DNS_KEY, "query_type", "pub_interval"]
    return (
        sightings_df.groupBy(*key_cols, "monitoring_goal", "target")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .groupBy(key_cols)
        .agg(
            F.min(value_for_goal(PUBLICATION, "first_ts")).alias("first_published"),
            F.max(value_for_goal(PUBLICATION, "last_ts")).alias("last_published"),
            F.min(value_for_goal(PROPAGATION, "first_ts")).alias("first_resolved"),
            F.max(value_for_goal(PROPAGATION, "last_ts")).alias("last_resolved"),
            F.count(value_for_goal(PUBLICATION, "target")).alias("servers"),
        )
        .withColumns(_lifecycle_flags())
        .select(TIMELINE_COLUMNS)
    )


def compute_published_lifetimes(sightings_df: DataFrame) -> DataFrame:
    """Compute key lifetimes from name server sightings only."""
    return compute_key_lifetimes(filter_by_goal(sightings_df, PUBLICATION)).drop(
        "first_resolved", "last_resolved"
    )


def filter_new_keys(
    lifetimes_df: DataFrame, still_published: bool = False
) -> DataFrame:
    """Filter to the keys that were introduced while the zone was being monitored."""
    introduced_df = lifetimes_df.filter("introduced")
    return (
        introduced_df.filter(~F.col("withdrawn")) if still_published else introduced_df
    )


def find_key_handovers(lifetimes_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Find each withdrawn key's ``successor_tag`` and check whether the two keys overlapped for at least one TTL.

    With less overlap, a cache can hold a key set that predates the successor while only the successor is in use
    (RFC 7583, section 3). Candidates are keys of the same class that outlive the withdrawn key and appeared no
    later than two polling intervals after it was last seen; the one with the longest overlap is the successor.
    A revoked key counts as a KSK. One DS may replace another instantly while both KSKs are published, so the
    KSK overlap also counts.

    The verdict is ``safe``, ``hasty``, ``no_successor``, or ``unknown`` if the overlap was short only because
    the successor was already published when monitoring began.
    """
    ksks_df = lifetimes_df.filter("key_class = '257'").selectExpr(
        "zone_id",
        "'DS' AS key_class",
        "key_tag",
        "struct(first_published, last_published, introduced) AS ksk",
    )
    keys_df = lifetimes_df.join(ksks_df, DNS_KEY, "left").withColumn(
        "kind", F.expr("if(key_class = '385', '257', key_class)")
    )
    lifetime = F.struct(
        "key_tag", "first_published", "last_published", "introduced", "ksk"
    )
    peers_df = keys_df.groupBy("zone_id", "kind").agg(
        F.collect_list(lifetime).alias("peers")
    )
    last_published = F.col("last_published")

    def is_successor_candidate(peer: Column) -> Column:
        return (peer.last_published > last_published) & (
            peer.first_published <= last_published + 2 * F.col("pub_interval")
        )

    def build_handover(peer: Column) -> Column:
        overlap = F.greatest(
            last_published - peer.first_published,
            F.col("ksk.last_published") - peer.ksk.first_published,
        )
        is_fully_observed = peer.introduced & ~peer.ksk.introduced.eqNullSafe(False)
        return F.struct(
            overlap.alias("overlap_s"),
            peer.key_tag.alias("key_tag"),
            is_fully_observed.alias("seen_whole"),
        )

    successor, ttl = F.col("best"), record_ttl()
    verdict = (
        F.when(successor.isNull(), "no_successor")
        .when(successor.overlap_s >= ttl, "safe")
        .when(successor.seen_whole, "hasty")
        .otherwise("unknown")
    )
    return (
        keys_df.filter("withdrawn")
        .join(peers_df, ["zone_id", "kind"])
        .join(settings_df, "zone_id")
        .withColumn(
            "best",
            F.array_max(
                F.transform(F.filter("peers", is_successor_candidate), build_handover)
            ),
        )
        .select(
            *DNS_KEY,
            "last_published",
            successor.key_tag.alias("successor_tag"),
            successor.overlap_s.alias("overlap_s"),
            ttl.alias("ttl_s"),
            verdict.alias("verdict"),
        )
    )


def compute_algorithm_lifetimes(sightings_df: DataFrame) -> DataFrame:
    """Compute key counts, publication period and DS period per zone and DNSKEY algorithm at the name servers."""
    first_published = F.min("first_published").alias("first_published")
    last_published = F.max("last_published").alias("last_published")
    is_ds = F.col("query_type") == "ds"
    role = key_role(F.col("key_class"))
    keys_df = materialize(
        sightings_df.withColumns(
            {"first_published": F.col("ts"), "last_published": F.col("ts")}
        )
        .groupBy(*DNS_KEY, "query_type", "algorithm", "pub_interval")
        .agg(first_published, last_published)
    )
    ds_lifetimes_df = (
        keys_df.filter(is_ds)
        .groupBy("zone_id", "key_tag")
        .agg(first_published, last_published)
    )
    return (
        keys_df.filter(~is_ds & F.col("algorithm").isNotNull())
        .join(
            ds_lifetimes_df.toDF(
                "zone_id", "key_tag", "first_anchored", "last_anchored"
            ),
            ["zone_id", "key_tag"],
            "left",
        )
        .groupBy(
            *RECORD_SET_KEY,
            "pub_interval",
            "algorithm",
            algorithm_name(F.col("algorithm")).alias("mnemonic"),
        )
        .agg(
            *(
                F.count_if(role == "ZSK").alias("zsks"),
                F.count_if(role == "KSK").alias("ksks"),
                first_published,
                last_published,
            ),
            F.min("first_anchored").alias("first_anchored"),
            F.max("last_anchored").alias("last_anchored"),
        )
        .withColumns(_lifecycle_flags())
        .drop("query_type", "pub_interval")
    )
