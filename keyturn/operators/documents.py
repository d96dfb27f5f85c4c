"""Serialize reports and orders as nested JSON. Each bucket is a separate document, so none grows with history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.functions.json_values import to_json_string
from keyturn.joins import join_lookup
from keyturn.model import PUBLICATION, REPORTED_STATES, TRUST_CHAIN, UDP_PAYLOAD_BYTES
from keyturn.operators.visibility import SERIES_KEY


def _json_member(name: str) -> Column:
    """Format a JSON member as ``"<name>":<doc>``. Only ``target`` is free text that may need escaping."""
    key = (
        to_json_string(name)
        if name == "target"
        else F.concat(F.lit('"'), F.col(name).cast("string"), F.lit('"'))
    )
    return F.concat(key, F.lit(":"), "doc")


def _json_object(members: Column) -> Column:
    return F.concat(F.lit("{"), members, F.lit("}"))


def _build_nested_json(
    df: DataFrame, report_keys: Sequence[str], levels: Mapping[str, Column]
) -> DataFrame:
    """Build one nested ``doc`` per bucket. ``levels`` maps each nesting column, outermost first, to its sort key."""
    leaf = F.to_json(F.struct("probes", "share"), {"ignoreNullFields": "false"})
    # Repartition by document once so that the groupBy at every level reuses the same shuffle.
    nested = df.repartition(*report_keys, "bucket").withColumn("doc", leaf)
    outer_levels = list(levels)
    while outer_levels:
        level = outer_levels.pop()
        members = F.sort_array(
            F.collect_list(F.struct(levels[level], _json_member(level).alias("text")))
        )
        nested = nested.groupBy(*report_keys, "bucket", *outer_levels).agg(
            _json_object(F.array_join(members["text"], ",")).alias("doc")
        )
    return nested.withColumn("doc", _json_object(_json_member("bucket")))


def build_visibility_documents(df: DataFrame, report_keys: Sequence[str]) -> DataFrame:
    """Build ``{bucket: {target: {key class: {key tag: {probes, share}}}}}``, sorted ascending at each level."""
    return _build_nested_json(
        df, report_keys, {level: F.col(level) for level in SERIES_KEY}
    )


def build_trust_documents(df: DataFrame, report_keys: Sequence[str]) -> DataFrame:
    """Build ``{bucket: {IP family: {state: {probes, share}}}}``, with states sorted from best to worst."""
    rank = F.array_position(F.lit(list(REPORTED_STATES)), F.col("state"))
    return _build_nested_json(
        df, report_keys, {"target": F.col("target"), "state": rank}
    )


def build_order_documents(
    orders: DataFrame, zones: DataFrame, num_probes: int, bill_to: str | None
) -> DataFrame:
    """Serialize each command's ``measurement_orders`` as one document that reuses the probes of the zone's ``msm_id``.

    Zones without such a measurement request probes worldwide. Trust chain queries request A or AAAA records.
    Only name server queries set ``server``; the others use the probe's resolvers. A query's ``description``
    uniquely identifies it in the platform's listings.
    """
    goal = F.col("monitoring_goal")
    address_type = F.when(F.col("af") == 6, "AAAA").otherwise("A")
    query = F.struct(
        *("pos", "af", "query_name", F.lit("IN").alias("query_class")),
        F.when(goal == TRUST_CHAIN, address_type)
        .otherwise(F.upper("query_type"))
        .alias("rr_type"),
        F.when(goal == PUBLICATION, F.col("target")).alias("server"),
        *(
            "interval_s",
            "spread_s",
            F.lit(UDP_PAYLOAD_BYTES).alias("udp_payload_bytes"),
        ),
        F.concat_ws("_", "zone_name", goal, "query_type", "target", "start_ts").alias(
            "description"
        ),
    )
    probe_spec = F.struct(
        F.lit(num_probes).alias("requested"),
        F.col("msm_id").alias("same_as_msm"),
        F.when(F.col("msm_id").isNull(), "WW").alias("area"),
    )
    bill_to_col = F.lit(bill_to).cast("string").alias("bill_to")
    order = F.struct(
        "monitoring_goal",
        "start_ts",
        "stop_ts",
        bill_to_col,
        probe_spec.alias("probes"),
        "queries",
    )
    return (
        join_lookup(
            orders,
            zones.select("zone_id", "zone_name", "msm_id"),
            ["zone_id"],
            ["command_id"],
        )
        .groupBy(
            "command_id", "zone_id", "monitoring_goal", "start_ts", "stop_ts", "msm_id"
        )
        .agg(F.sort_array(F.collect_list(query)).alias("queries"))
        .select("command_id", "zone_id", F.to_json(order).alias("doc"))
    )
