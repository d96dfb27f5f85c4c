"""Jobs that audit the signers' key inventory."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from keyturn.model import DELAY_GOALS
from keyturn.operators import inventory
from keyturn.workspace import WorkspaceOptions, Workspace


def key_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key tag and role of every key in the inventory."""
    keys_df = inventory.with_key_tags(Workspace(spark, data_dir).input("zone_keys"))
    return keys_df.select("key_id", "zone_id", "flags", "role", "key_bytes", "key_tag")


def key_tag_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct keys within a zone that share a key tag and are therefore indistinguishable in reports."""
    return inventory.find_tag_collisions(
        inventory.with_key_tags(Workspace(spark, data_dir).input("zone_keys"))
    )


def key_inventory_check(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Reconcile the inventory with observed DNSKEY records to find unknown and unpublished keys."""
    workspace = Workspace(spark, data_dir, work_dir)
    observed_keys_df = workspace.sighting_ends(*DELAY_GOALS, query_type="dnskey")
    return inventory.reconcile_inventory(
        inventory.with_key_tags(workspace.input("zone_keys")), observed_keys_df
    )


def ds_digest_check(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Verify that observed DS records match the zone's keys by digest, not just by key tag."""
    workspace = Workspace(spark, data_dir, **options)
    ds_records_df = inventory.extract_served_ds_records(
        workspace.raw_results(), workspace.registry()
    )
    return inventory.verify_digests(
        ds_records_df, inventory.with_key_tags(workspace.input("zone_keys"))
    )
