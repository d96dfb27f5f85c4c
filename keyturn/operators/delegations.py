"""Check whether a zone's DS and key-signing key rollovers left enough time for cached records to expire.

The *served key set* of a DS answer is its DS records. For a DNSKEY answer, it is the keys present with a signature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.joins import join_lookup
from keyturn.model import PUBLICATION, RECORD_TYPES
from keyturn.operators.running import accumulate
from keyturn.operators.signed_answers import (
    SignedAnswers,
    collect_distinct_elements,
    signers,
)
from keyturn.sources.scratch import materialize

_DS_CHANGE_COLUMNS = ["zone_id", "new_ds", "old_ds", "published_ts"]


def _get_served_key_sets(answers: SignedAnswers) -> DataFrame:
    """Return the distinct non-empty sets of key ``names`` served per zone, query type and timestamp."""
    parent = answers.of_type("ds", [PUBLICATION]).withColumn(
        "names", F.array_distinct("ds_names")
    )
    child = answers.with_keys([PUBLICATION]).withColumn(
        "names", F.array_intersect("keys.name", signers())
    )
    columns = ["zone_id", "query_type", "ts", F.sort_array("names").alias("names")]
    return materialize(
        parent.select(columns).union(child.select(columns)).distinct()
    ).filter(F.size("names") > 0)


def _detect_ds_changes(ds_sets: DataFrame) -> DataFrame:
    """Pair each new DS with every DS in the parent's latest answers before it first appeared."""
    by_ds = ds_sets.select("zone_id", "ts", F.explode("names").alias("new_ds")).groupBy(
        "zone_id", "new_ds"
    )
    lookups = by_ds.agg(
        F.min("ts").alias("published_ts"), (F.min("ts") - 1).alias("ts")
    )
    snapshots = ds_sets.groupBy("zone_id", "ts").agg(
        collect_distinct_elements(F.col("names")).alias("names")
    )
    history = snapshots.select("zone_id", "ts", F.struct("ts", "names").alias("latest"))
    rows = accumulate(
        lookups.unionByName(history, allowMissingColumns=True),
        "latest",
        F.max,
        ["zone_id"],
        F.col("ts"),
    )
    return (
        rows.dropna(subset="new_ds")
        .withColumn("old_ds", F.explode("latest.names"))
        .select(_DS_CHANGE_COLUMNS)
    )


def _join_changes_to_answers(
    key_sets: DataFrame, changes: DataFrame, *join_keys: str
) -> DataFrame:
    """Join each change to the answers that contain its old or new DS, with the matching DS as ``name``."""
    by_name = changes.withColumn("name", F.explode(F.array("new_ds", "old_ds")))
    return join_lookup(
        key_sets.withColumn("name", F.explode("names")),
        by_name,
        ["zone_id", "name", *join_keys],
        ["ts"],
    )


def evaluate_ds_rollovers(answers: SignedAnswers) -> DataFrame:
    """For each DS rollover, compute the minimum and maximum time caches had to expire, and a ``verdict``."""
    key_sets = _get_served_key_sets(answers)
    changes = materialize(_detect_ds_changes(key_sets.filter("query_type = 'ds'")))
    group_keys = [*_DS_CHANGE_COLUMNS, "query_type"]
    outer_bounds = (
        _join_changes_to_answers(key_sets, changes)
        .groupBy(group_keys)
        .agg(
            F.expr(
                "max(ts) FILTER (WHERE NOT array_contains(names, new_ds)) AS last_old_alone"
            ),
            F.expr(
                "min(ts) FILTER (WHERE NOT array_contains(names, old_ds)) AS first_new_alone"
            ),
        )
    )
    bounds = (
        _join_changes_to_answers(key_sets, materialize(outer_bounds), "query_type")
        .groupBy(outer_bounds.columns)
        .agg(
            F.expr(
                "min(ts) FILTER (WHERE name = new_ds AND ts > last_old_alone) AS new_since"
            ),
            F.expr(
                "max(ts) FILTER (WHERE name = old_ds AND ts < first_new_alone) AS old_until"
            ),
        )
    )

    def get_ts(query_type: str, ts_column: str) -> Column:
        return F.max(F.when(F.col("query_type") == query_type, F.col(ts_column)))

    def wait_bounds(prefix: str, cached_type: str) -> tuple[Column, Column]:
        (other_type,) = set(RECORD_TYPES) - {cached_type}
        min_wait = F.try_subtract(
            get_ts(other_type, "old_until"), get_ts(cached_type, "new_since")
        )
        max_wait = F.try_subtract(
            get_ts(other_type, "first_new_alone"), get_ts(cached_type, "last_old_alone")
        )
        return min_wait.alias(f"{prefix}_min_s"), max_wait.alias(f"{prefix}_max_s")

    wait_times = bounds.groupBy(_DS_CHANGE_COLUMNS).agg(
        *wait_bounds("ds", "ds"), *wait_bounds("key", "dnskey")
    )
    verdict = (
        F.when(F.expr("ds_max_s < ttl_ds OR key_max_s < ttl_dnskey"), "too_short")
        .when(F.expr("ds_max_s IS NULL OR key_max_s IS NULL"), "unfinished")
        .when(F.expr("ds_min_s >= ttl_ds AND key_min_s >= ttl_dnskey"), "enough")
        .otherwise("unproven")
    )
    return wait_times.join(answers.settings, "zone_id").select(
        *wait_times.columns, verdict.alias("verdict")
    )
