"""Transformations for zones, their name servers and the measurement registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.functions.addresses import ip_family, split_addresses, vp_probe
from keyturn.joins import fits_broadcast, join_lookup
from keyturn.model import (
    DEFAULT_PUB_INTERVAL_S,
    DEFAULT_TTL_S,
    PROPAGATION,
    PUBLICATION,
    TRUST_CHAIN,
)

_ZONE_DEFAULTS = {
    "ttl_dnskey": DEFAULT_TTL_S,
    "ttl_ds": DEFAULT_TTL_S,
    "pub_interval": DEFAULT_PUB_INTERVAL_S,
}
_RECORD_TTL_SQL = "if(query_type = 'ds', ttl_ds, ttl_dnskey)"


def fill_zone_defaults(zones: DataFrame) -> DataFrame:
    """Replace zone settings that are null or below 1 with their defaults."""
    settings = (
        f"bigint(if({name} >= 1, {name}, {default})) AS {name}"
        for name, default in _ZONE_DEFAULTS.items()
    )
    return zones.selectExpr(
        "zone_id", "zone_name", "valid_name", "bogus_name", *settings
    )


def analysis_name(
    goal_col: str = "monitoring_goal", record_type_col: str = "query_type"
) -> Column:
    """Build the analysis name used to join measurements to commands. Both trust-chain test names share one analysis."""
    return F.expr(
        f"if({goal_col} = '{TRUST_CHAIN}', {goal_col}, {goal_col} || '/' || {record_type_col})"
    )


def record_ttl() -> Column:
    """Return the zone's TTL for the record type in ``query_type``."""
    return F.expr(_RECORD_TTL_SQL)


def _seconds_by_goal(trust_chain_sql: str) -> Column:
    return F.expr(f"""
        CASE monitoring_goal
            WHEN '{PUBLICATION}' THEN pub_interval
            WHEN '{PROPAGATION}' THEN {_RECORD_TTL_SQL}
            ELSE {trust_chain_sql}
        END
    """)


def poll_interval() -> Column:
    """Return the polling interval in seconds, based on goal, query type and zone settings. May end in .5."""
    return _seconds_by_goal("ttl_dnskey / 2")


def get_registered_measurements(measurements: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner-join measurements to their zone settings and add the ``analysis`` and its bucket ``width``.

    A delay bucket covers one poll. A trust bucket covers four, so a single lost response cannot decide the result.
    """
    return (
        measurements.withColumnRenamed("ts", "registered_ts")
        .join(fill_zone_defaults(zones).drop("valid_name", "bogus_name"), "zone_id")
        .withColumns(
            {"analysis": analysis_name(), "width": _seconds_by_goal("ttl_dnskey * 2")}
        )
    )


def explode_nameserver_addresses(nameservers: DataFrame) -> DataFrame:
    """Explode child and parent servers to one row per address, with its list index in ``place``. Keeps duplicates."""
    return (
        nameservers.filter(F.col("relationship").isin("child", "parent"))
        .select(
            "*",
            F.posexplode(split_addresses(F.col("addresses"))).alias("place", "address"),
        )
        .withColumn("af", ip_family(F.col("address")))
        .drop("addresses")
    )


def address_book(nameservers: DataFrame) -> DataFrame:
    """Deduplicate to one server name per zone and address, preferring parents, then the latest declaration."""
    precedence = F.struct(
        F.col("relationship") == "parent", "ns_id", "ns_name", "relationship"
    )
    return (
        explode_nameserver_addresses(nameservers)
        .groupBy("zone_id", "address", "af")
        .agg(F.max(precedence).alias("last"), F.count("*").alias("listings"))
        .select(
            "zone_id", "address", "af", "last.ns_name", "last.relationship", "listings"
        )
    )


def get_oldest_measurements(measurements: DataFrame) -> DataFrame:
    """Return each zone's oldest measurement, regardless of goal or running state. Ties are broken by lowest ID."""
    oldest = measurements.groupBy("zone_id").agg(
        F.min(F.struct("ts", "msm_id")).alias("first")
    )
    return oldest.select(
        "zone_id", "first.msm_id", F.col("first.ts").alias("registered_ts")
    )


def resolve_probe_sources(
    zones: DataFrame, measurements: DataFrame, stored_rows: DataFrame
) -> DataFrame:
    """Resolve the probe source for each zone's next measurement: its oldest measurement, or else the whole area."""
    oldest = get_oldest_measurements(measurements)
    vps = stored_rows.select("msm_id", "vp")
    probe_counts = (
        join_lookup(
            vps if fits_broadcast(oldest) else vps.distinct(),
            oldest,
            ["msm_id"],
            ["vp"],
        )
        .groupBy("zone_id")
        .agg(F.count_distinct(vp_probe(F.col("vp"))).alias("known_probes"))
    )
    return (
        zones.join(oldest, "zone_id", "left")
        .join(probe_counts, "zone_id", "left")
        .select(
            "zone_id",
            "msm_id",
            "registered_ts",
            F.when(F.col("msm_id").isNull(), "area")
            .otherwise("msm")
            .alias("source_type"),
            F.coalesce("known_probes", F.lit(0)).alias("known_probes"),
        )
    )
