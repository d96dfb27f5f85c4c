"""Compare the key sets of servers and resolvers over time, with each other, and with the parent zone.

``sightings_df`` is always a DataFrame of ``sightings``. It is aggregated to one row per bucket or answer before
any sort or collect, so array sizes depend on a zone's keys or servers, never on its number of vantage points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.functions.keys import key_name
from keyturn.operators.running import accumulate, in_periods, runs, without_repeats


def _collect_sorted_set(values: Column | str) -> Column:
    return F.sort_array(F.collect_set(values))


def compute_key_set_phases(sightings_df: DataFrame) -> DataFrame:
    """Group each server's consecutive observed buckets with the same key set into phases, with keys added or removed."""
    server_keys = ["zone_id", "query_type", "target"]
    phase_window = Window.partitionBy(server_keys).orderBy("first_bucket")
    prev_set = F.coalesce(F.lag("key_set").over(phase_window), "key_set")
    return (
        _select_distinct(sightings_df, *server_keys, "bucket", "key_class", "key_tag")
        .groupBy(*server_keys, F.col("bucket").alias("ts"))
        .agg(
            F.sort_array(
                F.collect_list(key_name(F.col("key_class"), F.col("key_tag")))
            ).alias("key_set")
        )
        .transform(runs, server_keys, "key_set")
        .withColumnsRenamed(
            {"first_ts": "first_bucket", "last_ts": "last_bucket", "polls": "buckets"}
        )
        .withColumn("phase", F.row_number().over(phase_window))
        .select(
            *server_keys, "phase", "first_bucket", "last_bucket", "buckets", "key_set"
        )
        .withColumns(
            {
                "added": F.array_except("key_set", prev_set),
                "removed": F.array_except(prev_set, "key_set"),
            }
        )
    )


def _select_distinct(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns).distinct()


def find_server_disagreements(sightings_df: DataFrame) -> DataFrame:
    """Find keys served by only some of the servers that responded in a bucket, and list the servers lacking them."""
    partition_columns = ["zone_id", "query_type", "bucket"]
    key_columns = ["key_class", "key_tag"]
    responding_servers = F.flatten(
        F.collect_list("servers").over(Window.partitionBy(partition_columns))
    )
    return (
        _select_distinct(sightings_df, *partition_columns, *key_columns, "target")
        .repartition(*partition_columns)
        .groupBy(*partition_columns, *key_columns)
        .agg(F.count("*").alias("serving"), F.collect_list("target").alias("servers"))
        .withColumn(
            "lacking", F.sort_array(F.array_except(responding_servers, "servers"))
        )
        .filter(F.array_size("lacking") > 0)
        .drop("servers")
    )


def check_ds_anchoring(sightings_df: DataFrame) -> DataFrame:
    """For each bucket and parent DS, check whether the zone's latest DNSKEY bucket has a key with the same tag."""
    is_ds = F.col("query_type") == "ds"
    # The event time is the last sighting for a DS, and the bucket start for a whole DNSKEY bucket.
    events = (
        sightings_df.groupBy("zone_id", "query_type", "bucket", "key_tag")
        .agg(F.max("ts").alias("last_ts"))
        .groupBy(
            "zone_id",
            "query_type",
            "bucket",
            F.when(is_ds, F.col("key_tag")).alias("ds_tag"),
        )
        .agg(F.max("last_ts").alias("last_ts"), F.collect_list("key_tag").alias("tags"))
    )
    event_ts = F.when(is_ds, F.col("last_ts")).otherwise(F.col("bucket"))
    is_anchored = F.bool_or("matched").over(Window.partitionBy("zone_id", "bucket"))
    return (
        events.withColumn("served", F.when(~is_ds, F.struct("bucket", "tags")))
        .transform(accumulate, "served", F.max, ["zone_id"], event_ts)
        .filter(is_ds)
        .select(
            *("zone_id", "bucket", F.col("ds_tag").alias("key_tag"), "last_ts"),
            F.col("served.bucket").alias("dnskey_bucket"),
            F.array_contains("served.tags", F.col("ds_tag")).alias("matched"),
        )
        .withColumn("anchored", is_anchored.eqNullSafe(True))
    )


def find_chain_breaks(sightings_df: DataFrame) -> DataFrame:
    """Find DNSKEY answers that share no key tag with the resolver's latest DS answer while it is still cached."""
    resolver_keys = ["zone_id", "target", "vp"]

    def collect_tags(record_type: str) -> Column:
        return _collect_sorted_set(
            F.when(F.col("query_type") == record_type, F.col("key_tag"))
        )

    ds_answer = F.when(F.array_size("ds_tags") > 0, F.struct("ts", "ds_tags"))
    cached_ds = F.last(ds_answer, ignorenulls=True).over(
        Window.partitionBy(*resolver_keys, "period").orderBy("ts")
    )
    return (
        sightings_df.groupBy(*resolver_keys, "ts", "ttl_ds")
        .agg(
            collect_tags("dnskey").alias("dnskey_tags"),
            collect_tags("ds").alias("ds_tags"),
        )
        .transform(in_periods, look_back=F.col("ttl_ds"))
        .withColumn("cached", cached_ds)
        .transform(without_repeats)
        .filter(
            (F.array_size("dnskey_tags") > 0)
            & (F.col("ts") - F.col("cached.ts") <= F.col("ttl_ds"))
        )
        .filter(~F.arrays_overlap("dnskey_tags", "cached.ds_tags"))
        .select(
            *resolver_keys,
            "ts",
            F.col("cached.ts").alias("ds_ts"),
            "dnskey_tags",
            "cached.ds_tags",
        )
    )
