"""Tests for initializing input tables and importing zones from their config files and database exports."""

from __future__ import annotations

import csv
from pathlib import Path

from keyturn.onboarding import init_inputs
from keyturn.plans.commands import nameserver_addresses
from keyturn.plans.visibility import vps_per_key
from keyturn.sources.inputs import read_input
from keyturn.sources.schemas import INPUT_TABLE_SCHEMAS
from tests.support import MIDNIGHT_TS, assert_same_rows

# These settings, including the API key, are synthetic test data.
SETTINGS_TEMPLATE = """
[ROLLOVER]
zone = {name}
[TTLS]
TTL_DNSKEY: 600
# ttl_ds = 5
ttl_ds =
[CHILDREN]
ns1.test = 192.0.2.1,
    2001:db8::1

ns2.test = 192.0.2.1
[PLATFORM]
api_key = 100%-made-up
bill_to
"""


def export(zone_dir: Path, **tables: list[dict]) -> None:
    for name, rows in tables.items():
        with open(zone_dir / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([*rows[:1], *(row.values() for row in rows)])


def test_creates_missing_tables_empty_and_preserves_existing_tables(spark, tmp_path):
    spark.createDataFrame([(1, "a.")], "zone_id long, zone_name string").write.parquet(
        f"{tmp_path}/zones.parquet"
    )
    assert_same_rows(
        init_inputs(spark, str(tmp_path)),
        [(name, int(name == "zones")) for name in INPUT_TABLE_SCHEMAS],
    )
    assert vps_per_key(spark, str(tmp_path)).isEmpty()


def test_zone_import_preserves_settings_nameservers_rows_and_exclusions(
    spark, tmp_path
):
    source_dir = tmp_path / "old zones"
    data_dir = str(tmp_path / "data")
    for zone_id in (1, 2):
        zone_dir = source_dir / str(zone_id)
        zone_dir.mkdir(parents=True)
        (zone_dir / "config.ini").write_text(
            SETTINGS_TEMPLATE.format(name=f"z{zone_id}.")
        )
        measurement = {
            "msm_id": zone_id * 10,
            "monitoring_goal": "propdelay",
            "query_type": "ds",
            "target": 4,
        }
        export(
            zone_dir,
            measurements=[measurement | {"ts": 0, "running": True}],
            measurement_data=[
                measurement | {"ts": MIDNIGHT_TS, "vp": vp, "vals": '{"key_tag": 7}'}
                for vp in ("1_a", "9_a")
            ],
            excluded_vps=[{"vp": f"{zone_id}_a"}],
        )
    init_inputs(spark, data_dir, zone_folders=str(source_dir))

    assert_same_rows(
        read_input(spark, data_dir, "zones"),
        [(n, f"z{n}.", 600, None, None, None, None) for n in (1, 2)],
    )
    assert all(
        row.running for row in read_input(spark, data_dir, "measurements").collect()
    )
    nameservers_df = (
        nameserver_addresses(spark, data_dir)
        .filter("zone_id = 2")
        .select("address", "ns_name")
    )
    assert_same_rows(
        nameservers_df, [("192.0.2.1", "ns2.test"), ("2001:db8::1", "ns1.test")]
    )
    assert_same_rows(
        vps_per_key(spark, data_dir).select("zone_id", "target", "probes"),
        [(1, "4", 1), (2, "4", 2)],
    )


def test_empty_or_missing_exports_produce_empty_tables(spark, tmp_path):
    (zone_dir := tmp_path / "zones" / "1").mkdir(parents=True)
    (zone_dir / "config.ini").write_text(
        SETTINGS_TEMPLATE.format(name="a.").replace("\n", "\r\n")
    )
    export(zone_dir, excluded_vps=[])
    row_counts_df = init_inputs(
        spark, str(tmp_path / "data"), zone_folders=str(zone_dir.parent)
    ).filter("rows > 0")
    assert_same_rows(row_counts_df, [("zones", 1), ("nameservers", 2)])
    assert read_input(spark, str(tmp_path / "data"), "zones").first()[:4] == (
        1,
        "a.",
        600,
        None,
    )
