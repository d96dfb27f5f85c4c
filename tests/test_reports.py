"""Tests for report results on hand-computed cases, report options and output files."""

from __future__ import annotations

import json
from itertools import product
from pathlib import Path

import pytest

from keyturn.kept_counts import KeyCountsStore
from keyturn.plans import status, trust, visibility
from keyturn.plans.commands import edit_exclusions
from keyturn.scope import parse_date_range
from keyturn.workspace import Workspace
from tests.support import MIDNIGHT_TS, assert_same_rows, crash_at_write, write_tables

MEASUREMENTS = [
    (1, 1, "propdelay", "dnskey", "4", 0, True),
    (2, 1, "trustchain", "valid", "4", 0, True),
    (3, 1, "trustchain", "bogus", "4", 0, False),
]


def make_key_row(vp: str, key_tag: int, seconds: int = 0, flags: int = 256) -> tuple:
    return (
        1,
        "propdelay",
        "dnskey",
        "4",
        MIDNIGHT_TS + seconds,
        vp,
        json.dumps({"flags": flags, "key_tag": key_tag}),
    )


def make_trustchain_rows(
    vp: str, valid_codes: list[str], bogus_codes: list[str], seconds: int = 0
) -> list[tuple]:
    return [
        (
            msm_id,
            "trustchain",
            query_type,
            "4",
            MIDNIGHT_TS + seconds,
            vp,
            json.dumps({"return_code": code}),
        )
        for msm_id, query_type, codes in (
            (2, "valid", valid_codes),
            (3, "bogus", bogus_codes),
        )
        for code in codes
    ]


@pytest.fixture
def holding(tmp_path):
    def write_inputs(rows: list, ttl: int = 3600) -> str:
        return write_tables(
            tmp_path / "data",
            zones=[(1, "a.", ttl)],
            measurements=MEASUREMENTS,
            measurement_data=rows,
        )

    return write_inputs


def test_reports_normalize_by_responders_and_charts_by_max_key_count(spark, holding):
    revoked = make_key_row("e", 3, seconds=3600, flags=385)
    data_dir = holding(
        [
            *(make_key_row(vp, 1) for vp in "abc"),
            make_key_row("a", 1, seconds=60),
            make_key_row("c", 2),
            make_key_row("d", 2),
            revoked,
        ]
    )
    report_df = visibility.propagation_delay(spark, data_dir).select(
        "bucket", "key_tag", "probes", "responders", "share"
    )
    zero_count_rows = [(MIDNIGHT_TS + 3600, tag, 0, 0, None) for tag in (1, 2)]
    assert_same_rows(
        report_df,
        [(MIDNIGHT_TS, 1, 3, 4, 75.0), (MIDNIGHT_TS, 2, 2, 4, 50.0), *zero_count_rows],
    )
    series_df = visibility.propagation_series(spark, data_dir).select(
        "chart", "label", "share_of_max"
    )
    assert_same_rows(
        series_df,
        [("propdelay_ZSK", "IPv4: 1", 100.0), ("propdelay_ZSK", "IPv4: 2", 200 / 3)],
    )


def test_classifies_all_outcome_combinations_and_ignores_other_return_codes(
    spark, holding
):
    codes = {"-": [], "n": ["NOERROR"], "s": ["SERVFAIL"], "b": ["NOERROR", "SERVFAIL"]}
    rows = [
        row
        for a, b in product(codes, codes)
        for row in make_trustchain_rows(a + b, [*codes[a], "REFUSED"], codes[b])
    ]
    states = {
        row.vp: row.state
        for row in trust.vp_trust_states(spark, holding(rows)).collect()
    }
    consistent_states = {"ns": "secure", "nn": "insecure", "ss": "bogus"}
    assert states == {
        a + b: consistent_states.get(a + b, "inconsistent")
        for a, b in product(codes, codes)
    }


def test_time_range_is_inclusive_and_buckets_align_to_first_midnight_of_range(
    spark, holding
):
    day = 86400
    offsets = {"early": 0, "first": day + 5, "last": 2 * day, "late": 2 * day + 1}
    data_dir = holding(
        [make_key_row(vp, 1, seconds) for vp, seconds in offsets.items()], ttl=2 * day
    )
    report_df = visibility.propagation_delay(
        spark,
        data_dir,
        zone_id=1,
        record_type="dnskey",
        start_ts=MIDNIGHT_TS + day + 5,
        stop_ts=MIDNIGHT_TS + 2 * day,
    )
    assert_same_rows(report_df.select("bucket", "probes"), [(MIDNIGHT_TS + day, 2)])
    assert visibility.propagation_delay(spark, data_dir, zone_id=2).isEmpty()


def test_one_failing_bucket_excludes_vp_from_later_reports_but_not_from_store(
    spark, holding, work_dir
):
    secure = (["NOERROR"], ["SERVFAIL"])
    rows = [
        *make_trustchain_rows("steady", *secure),
        *make_trustchain_rows("shaky", *secure),
        *make_trustchain_rows("shaky", ["SERVFAIL"], ["SERVFAIL"], 7200),
    ]
    data_dir = holding([*rows, make_key_row("steady", 1), make_key_row("shaky", 1)])
    assert trust.ground_truth(
        spark, data_dir, stop_ts=MIDNIGHT_TS + 7199, work_dir=work_dir
    ).isEmpty()
    assert_same_rows(
        trust.ground_truth(spark, data_dir, work_dir=work_dir), [(1, "shaky", True)]
    )
    assert_same_rows(
        trust.ground_truth(spark, data_dir, work_dir=work_dir), [(1, "shaky", False)]
    )
    assert (
        visibility.vps_per_key(spark, data_dir, work_dir=work_dir).first().probes == 1
    )
    assert (
        trust.exclusion_review(spark, data_dir, work_dir=work_dir).first().state_rows
        == 2
    )


def leaves(tree: dict, *path):
    if "probes" in tree:
        return [(*path, tree["probes"], tree["share"])]
    return [
        leaf for name, subtree in tree.items() for leaf in leaves(subtree, *path, name)
    ]


def read_output_documents(work_dir: str, name: str) -> list[dict]:
    latest_batch = max(Path(work_dir, name).glob("block=0/batch=*"))
    return [
        json.loads(line)
        for file in latest_batch.glob("*.txt")
        for line in file.read_text("utf-8").split("\n")
        if line
    ]


def test_trust_status_covers_last_140_minutes_and_warns_on_insufficient_data(
    spark, holding, work_dir, caplog
):
    rows = [
        row
        for seconds in (7299, 7300)
        for row in make_trustchain_rows(
            f"at-{seconds}", ["NOERROR"], ["NOERROR"], seconds
        )
    ]
    report_df = status.trust_status(
        spark,
        holding(rows),
        zone_id=1,
        now=MIDNIGHT_TS + 7300 + 8400,
        work_dir=work_dir,
    )
    assert_same_rows(
        report_df.filter("probes > 0"),
        [(1, MIDNIGHT_TS + 7200, "4", "insecure", 1, 100.0)],
    )
    (record,) = read_output_documents(work_dir, "trust_json")
    assert_same_rows(
        leaves(record["doc"]),
        report_df.selectExpr("string(bucket)", "target", "state", "probes", "share"),
    )
    assert "too little trust-chain data" in caplog.text


@pytest.mark.parametrize(
    "arguments",
    [
        {"zone_id": 404},
        {"record_type": "DS"},
        {"record_type": "valid"},
        {"start_date": "2025-02-30 10:00"},
        {"stop_date": "2025-03-10"},
        {"start_date": "2025-03-10 10:01", "stop_date": "2025-03-10 10:00"},
    ],
)
def test_invalid_arguments_raise_before_any_write(spark, odd_dir, work_dir, arguments):
    with pytest.raises(ValueError):
        status.propagation_status(spark, odd_dir, work_dir=work_dir, **arguments)
    assert not Path(work_dir).exists()


def test_dates_are_utc_and_start_defaults_to_lookback_from_stop_date():
    assert parse_date_range(None, "2025-03-10 03:00", now=0) == (
        MIDNIGHT_TS + 2400,
        MIDNIGHT_TS + 10800,
    )


def test_refreshed_counts_match_full_recompute_after_crash_rerun_and_new_exclusions(
    spark, odd_dir, work_dir
):
    def assert_matches_recompute():
        expected_df = visibility.vps_per_key(spark, odd_dir, work_dir=work_dir)
        assert_same_rows(
            KeyCountsStore(Workspace(spark, odd_dir, work_dir)).table.read(),
            expected_df,
        )

    with crash_at_write(f"{work_dir}/key_counts", 2):
        visibility.refresh_visibility(spark, odd_dir, work_dir=work_dir)
    changes_df = visibility.refresh_visibility(spark, odd_dir, work_dir=work_dir)
    assert {row.change for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert visibility.refresh_visibility(spark, odd_dir, work_dir=work_dir).isEmpty()
    assert_matches_recompute()
    edit_exclusions(spark, odd_dir, work_dir=work_dir)
    visibility.refresh_visibility(spark, odd_dir, work_dir=work_dir)
    assert_matches_recompute()
