"""Tests that jobs sharing a workspace use each other's output while each returns only its own rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from keyturn.plans import audits, commands, ingest, status, visibility
from keyturn.workspace import Workspace
from tests.support import (
    MIDNIGHT_TS,
    QNAME_POINTER,
    make_arrow_table,
    assert_same_rows,
    encode_base64,
    encode_dns_message,
    encode_dns_record,
    write_tables,
)


def answered(msm_id: int, probe_id: int, *records: bytes, rcode: int = 0) -> tuple:
    return (
        msm_id,
        probe_id,
        MIDNIGHT_TS + 600,
        None,
        "r",
        None,
        {"abuf": encode_base64(encode_dns_message("a.", records, rcode))},
    )


def test_rollover_monitoring_end_to_end(spark, tmp_path, work_dir):
    data_dir = write_tables(
        tmp_path / "data", zones=[(1, "a.", 3600, 3600, 300, "ok.a", "bad.a")]
    )
    workspace = Workspace(spark, data_dir, work_dir)

    def run_job(job, **options):
        return job(spark, data_dir, work_dir=work_dir, **options)

    def write_input(table: str, rows: list) -> None:
        pq.write_table(make_arrow_table(table, rows), f"{data_dir}/{table}.parquet")

    assert run_job(ingest.import_store).isEmpty()

    orders = [("trustchain", None), ("propdelay", "dnskey"), ("propdelay", "ds")]
    ids = [
        run_job(
            commands.order_documents, zone_id=1, goal=g, record_type=r, now=MIDNIGHT_TS
        ).first()[0]
        for g, r in orders
    ]
    accepted_orders = [
        (ids[0], 0, 10),
        (ids[0], 2, 11),
        (ids[1], 0, 20),
        (ids[2], 0, 30),
    ]
    write_input(
        "platform_replies",
        replies := [(*reply, True, MIDNIGHT_TS) for reply in accepted_orders],
    )
    assert run_job(commands.start_measurements).count() == 4

    # The key and digest are dummy test values.
    records = {
        20: encode_dns_record(QNAME_POINTER, 48, b"\1\1\3\15key"),
        30: encode_dns_record(QNAME_POINTER, 43, b"\0\7\15\2digest"),
    }
    results = [
        answered(msm_id, probe_id, record)
        for msm_id, record in records.items()
        for probe_id in (1, 2)
    ]
    results += [
        answered(10, 1),
        *(answered(*query, rcode=2) for query in ((11, 1), (10, 2), (11, 2))),
    ]
    write_input("raw_results", results)
    command_args = {"zone_id": 1, "now": MIDNIGHT_TS + 3600}
    trust_df = run_job(status.trust_after_ground_truth, **command_args)
    assert_same_rows(
        trust_df.filter("probes > 0").select("state", "share"), [("secure", 100.0)]
    )
    assert_same_rows(workspace.exclusions(), [(1, "2_r")])
    assert {row.msm_id for row in run_job(ingest.incremental_ingest).collect()} == {
        20,
        30,
    }

    for job_args in (
        {"record_type": "dnskey", **command_args},
        {"record_type": "ds", **command_args},
        {"record_type": "ds"},
    ):
        assert_same_rows(
            run_job(status.propagation_status, **job_args).select("probes"), [(1,)]
        )
    assert_same_rows(
        workspace.report("propagation_series", zone_id=1).select("role"),
        [("KSK",), ("DS",)],
    )
    for output_df in (
        workspace.report("propagation_status"),
        workspace.documents("propagation_json"),
    ):
        assert_same_rows(output_df.select("query_type"), [("dnskey",), ("ds",)])

    run_job(
        commands.stop_measurements, goal="propdelay", record_type="ds", **command_args
    )
    stop_result = workspace.published("stop_results").first()
    assert (stop_result.selected, stop_result.all_stopped) == (1, False)
    write_input(
        "platform_replies",
        [*replies, (stop_result.command_id, None, 30, True, MIDNIGHT_TS + 3601)],
    )
    assert_same_rows(
        run_job(commands.stop_measurements).filter("NOT running").select("msm_id"),
        [(30,)],
    )
    verdicts = run_job(audits.registry_audit, now=MIDNIGHT_TS + 9000).select(
        "msm_id", "verdict"
    )
    assert_same_rows(
        verdicts, [(10, "silent"), (11, "silent"), (20, "ok"), (30, "still_delivering")]
    )


def test_visibility_counts_update_when_input_grows(spark, tmp_path, work_dir):
    def refresh_with_vps(*vps: str) -> list:
        data_dir = write_tables(
            tmp_path / "data",
            zones=[(1, "a.")],
            measurements=[(1, 1, "propdelay", "ds", "4", 0, True)],
            measurement_data=[
                (1, "propdelay", "ds", "4", MIDNIGHT_TS, vp, '{"key_tag": 7}')
                for vp in vps
            ],
        )
        return visibility.refresh_visibility(
            spark, data_dir, work_dir=work_dir
        ).collect()

    assert refresh_with_vps("1_a") == []
    assert [
        (row.change, row.old_probes, row.probes)
        for row in refresh_with_vps("1_a", "2_a", "3_a")
    ] == [("update", 1, 3)]
