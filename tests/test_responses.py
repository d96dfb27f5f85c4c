"""Tests on raw responses that cannot be expressed as reference SQL."""

from __future__ import annotations

import hashlib
from random import Random
from keyturn.plans.traffic import response_anomalies
from tests.support import (
    MIDNIGHT_TS,
    QNAME_POINTER,
    assert_same_rows,
    encode_base64,
    encode_dns_message,
    encode_dns_record,
    write_tables,
)

DIGEST_ALGORITHMS = {1: hashlib.sha1, 2: hashlib.sha256, 4: hashlib.sha384}


def test_flags_injected_incidents_but_not_consistently_degraded_server(spark, tmp_path):
    rng = Random(5)
    baselines = {1: (0.01, 0.01, 20), 2: (0.3, 0.2, 400)}
    incidents = {
        (1, 3): (0.4, 0.01, 20),
        (1, 5): (0.01, 0.4, 20),
        (1, 8): (0.01, 0.01, 90),
    }
    results = []
    for msm_id in baselines:
        for hour in range(12):
            timeout_rate, error_rate, latency_ms = incidents.get(
                (msm_id, hour), baselines[msm_id]
            )
            for probe in range(80):
                message = encode_dns_message(
                    "a.", rcode=2 if rng.random() < error_rate else 0
                )
                response = {
                    "rt": latency_ms * rng.lognormvariate(0, 0.4),
                    "abuf": encode_base64(message),
                }
                result = None if rng.random() < timeout_rate else response
                results.append(
                    (
                        msm_id,
                        probe,
                        MIDNIGHT_TS + hour * 3600 + probe,
                        None,
                        "server",
                        None,
                        result,
                    )
                )
    data_dir = write_tables(
        tmp_path,
        zones=[(1, "a.")],
        measurements=[
            (1, 1, "pubdelay", "ds", "good", 0, True),
            (2, 1, "pubdelay", "ds", "poor", 0, True),
        ],
        raw_results=results,
    )
    anomalies_df = (
        response_anomalies(spark, data_dir)
        .filter("anomalous")
        .select("target", "hour_ts", "symptoms")
    )
    expected_symptoms = {3: "timeout", 5: "error", 8: "slowness"}
    assert_same_rows(
        anomalies_df,
        [
            ("good", MIDNIGHT_TS + hour * 3600, symptom)
            for hour, symptom in expected_symptoms.items()
        ],
    )


def test_counts_zones_with_key_changes_per_hour(spark, tmp_path):
    def make_dnskey_result(msm_id: int, minute: int, *keys: bytes) -> tuple:
        records = [
            encode_dns_record(QNAME_POINTER, 48, b"\1\0\3\15" + key) for key in keys
        ]
        return (
            msm_id,
            1,
            MIDNIGHT_TS + minute * 60,
            None,
            "ns",
            None,
            {"abuf": encode_base64(encode_dns_message("a.", records))},
        )

    keys_by_minute = {
        0: [b"old"],
        60: [b"old"],
        90: [b"old", b"new"],
        120: [b"new", b"old"],
        130: [],
        180: [b"new"],
    }
    data_dir = write_tables(
        tmp_path,
        zones=[(1, "a."), (2, "a.")],
        measurements=[
            (zone_id, zone_id, "pubdelay", "dnskey", "ns", 0, True)
            for zone_id in (1, 2)
        ],
        raw_results=[
            row
            for minute, keys in keys_by_minute.items()
            for row in (
                make_dnskey_result(1, minute, *keys),
                make_dnskey_result(2, minute, b"same"),
            )
        ],
    )
    hourly_rows = response_anomalies(spark, data_dir).orderBy("hour_ts").collect()
    assert [row.rolling_zones for row in hourly_rows] == [0, 1, 0, 1]


def test_server_without_history_uses_fleet_baseline_and_single_hour_is_not_scored(
    spark, tmp_path
):
    def make_hourly_results(msm_id: int, hour: int, answered: bool) -> list[tuple]:
        result = (
            {"rt": 20.0, "abuf": encode_base64(encode_dns_message("a."))}
            if answered
            else None
        )
        return [
            (msm_id, probe, MIDNIGHT_TS + hour * 3600, None, "ns", None, result)
            for probe in range(30)
        ]

    data_dir = write_tables(
        tmp_path,
        zones=[(1, "a."), (2, "b.")],
        measurements=[
            (1, 1, "pubdelay", "ds", "known", 0, True),
            (2, 2, "pubdelay", "ds", "new", 0, True),
        ],
        raw_results=[
            row for hour in range(3) for row in make_hourly_results(1, hour, True)
        ]
        + make_hourly_results(2, 0, False),
    )
    result_df = response_anomalies(spark, data_dir).select(
        "target", "baseline", "anomalous"
    )
    assert_same_rows(
        result_df, [("known", "server", False)] * 3 + [("new", "fleet", True)]
    )
    assert_same_rows(
        response_anomalies(spark, data_dir, zone_id=2).select("baseline", "anomalous"),
        [(None, None)],
    )
