"""Reconcile the signers' key inventory with the records observed in the DNS."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.functions.binary import from_base64
from keyturn.functions.dns_messages import DS
from keyturn.functions.keys import (
    DIGEST_TYPES,
    dnskey_rdata,
    ds_digest,
    key_role,
    key_tag,
)
from keyturn.joins import join_lookup
from keyturn.model import DNS_KEY
from keyturn.operators.responses import (
    extract_answer_records,
    prefilter_by_rr_type,
    explode_responses,
)

_DS_FIELDS = ["key_tag", "algorithm", "digest_type", "digest"]


def with_key_tags(zone_keys: DataFrame) -> DataFrame:
    """Add each key's ``role``, ``key_bytes``, ``record_data`` and ``key_tag``, with nulls for unusable input."""
    decoded_key = from_base64(F.regexp_replace("public_key", r"\s", ""))
    rdata = dnskey_rdata(
        F.col("flags"), F.col("protocol"), F.col("algorithm"), F.col("key")
    )
    return (
        zone_keys.withColumns(
            {"key": decoded_key, "key_class": F.col("flags").cast("string")}
        )
        .withColumns(
            {
                "role": key_role(F.col("key_class")),
                "key_bytes": F.length("key"),
                "record_data": rdata,
            }
        )
        .withColumn("key_tag", key_tag(F.col("record_data")))
        .drop("key")
    )


def _filter_usable_keys(tagged_keys: DataFrame) -> DataFrame:
    return tagged_keys.filter(F.col("record_data").isNotNull())


def find_tag_collisions(tagged_keys: DataFrame) -> DataFrame:
    """Find key tags shared by different keys in a zone, with the ids of all inventory rows that have them.

    Ids are collected only for tags known to collide, so a key that merely has many duplicate rows
    never produces a large array.
    """
    group_keys = ["zone_id", "key_tag"]
    collisions = (
        _filter_usable_keys(tagged_keys)
        .groupBy(group_keys)
        .agg(F.count_distinct("record_data").alias("distinct_keys"))
        .filter(F.col("distinct_keys") > 1)
    )
    grouped = join_lookup(tagged_keys, collisions, group_keys, ["key_id"]).groupBy(
        *group_keys, "distinct_keys"
    )
    return grouped.agg(F.sort_array(F.collect_list("key_id")).alias("key_ids"))


def reconcile_inventory(
    tagged_keys: DataFrame, dnskey_sightings: DataFrame
) -> DataFrame:
    """Classify each key as ``seen`` (in both sources), ``unseen`` (inventory only) or ``unknown`` (DNS only)."""
    inventory_keys = (
        _filter_usable_keys(tagged_keys)
        .groupBy(DNS_KEY)
        .agg(F.count("*").alias("inventory_rows"))
    )
    observed_keys = dnskey_sightings.groupBy(DNS_KEY).agg(
        F.count_distinct("vp").alias("vps"), F.max("ts").alias("last_seen")
    )
    status = F.when(F.col("vps").isNull(), "unseen").when(
        F.col("inventory_rows").isNull(), "unknown"
    )
    return (
        inventory_keys.join(observed_keys, DNS_KEY, "full")
        .select(
            *DNS_KEY,
            status.otherwise("seen").alias("status"),
            "inventory_rows",
            "vps",
            "last_seen",
        )
        .fillna(0, ["inventory_rows", "vps"])
    )


def extract_served_ds_records(results: DataFrame, registry: DataFrame) -> DataFrame:
    """Extract the distinct DS records from raw results whose ``owner`` is the measured zone's name."""
    answers = extract_answer_records(
        prefilter_by_rr_type(explode_responses(results), DS)
    ).filter(F.col("rr_type") == DS)
    per_measurement = answers.select("msm_id", "owner", *_DS_FIELDS).distinct()
    zone_records = join_lookup(
        per_measurement, registry, ["msm_id"], ["digest"]
    ).filter("owner = zone_name")
    return zone_records.select("zone_id", "owner", *_DS_FIELDS).distinct()


def verify_digests(ds_records: DataFrame, tagged_keys: DataFrame) -> DataFrame:
    """Compute a ``verdict`` for each row of ``extract_served_ds_records`` by hashing its candidate inventory keys."""
    join_keys = ["zone_id", "key_tag", "algorithm"]
    expected_digest = ds_digest(
        F.col("digest_type"), F.col("owner"), F.col("record_data")
    )
    verdict = (
        F.when(~F.col("digest_type").isin(*DIGEST_TYPES), "unsupported")
        .when(F.count("record_data") == 0, "no_key")
        .when(F.bool_or(expected_digest == F.col("digest")), "match")
        .otherwise("mismatch")
    )
    candidates = ds_records.join(
        tagged_keys.select(*join_keys, "record_data").distinct(), join_keys, "left"
    )
    return candidates.groupBy("zone_id", *_DS_FIELDS).agg(verdict.alias("verdict"))
