"""Tests for ingest job output, and for idempotency on a rerun or after a crash."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from keyturn.plans import ingest
from keyturn.sources.schemas import TYPED_ROW_SCHEMA
from keyturn.workspace import Workspace
from tests.support import (
    MIDNIGHT_TS,
    assert_same_rows,
    encode_base64,
    run_reference_sql,
    encode_dns_message,
    write_tables,
)


@pytest.fixture
def workspace(spark, odd_dir, work_dir) -> Workspace:
    return Workspace(spark, odd_dir, work_dir)


def run(job, workspace: Workspace, **options):
    return job(
        workspace.spark, workspace.data_dir, work_dir=workspace.work_dir, **options
    )


def read_stored_rows(workspace: Workspace):
    return workspace.store.table.read().select(TYPED_ROW_SCHEMA.names)


@pytest.mark.parametrize(
    "job", [ingest.ingest_results, ingest.ingest_result_files, ingest.import_store]
)
def test_ingest_is_idempotent(workspace, job):
    first_run_df = run(job, workspace)
    assert_same_rows(run(job, workspace), first_run_df)
    assert_same_rows(
        read_stored_rows(workspace), first_run_df.select(TYPED_ROW_SCHEMA.names)
    )
    assert list(
        Path(workspace.store.table.path).glob(
            "goal=trustchain/utc_date=2025-03-11/*/*.parquet"
        )
    )


def test_per_goal_import_matches_full_import_and_quarantines_malformed_rows(workspace):
    workspace.store.import_given("trustchain")
    assert_same_rows(
        run(ingest.load_observations, workspace),
        run_reference_sql("load_observations", workspace.data_dir),
    )
    assert_same_rows(
        run(ingest.import_store, workspace),
        run_reference_sql("import_store", workspace.data_dir),
    )
    malformed_df = workspace.store.unreadable_rows.read()
    assert malformed_df.exceptAll(workspace.input("measurement_data")).isEmpty()
    assert malformed_df.count() == sum(
        row[-2:] == (None, None)
        for row in run_reference_sql("parsed_rows", workspace.data_dir)
    )


def test_reimport_appends_only_new_rows(spark, tmp_path, work_dir):
    def import_key_tags(*payloads: str) -> list[int]:
        rows = [
            (1, "pubdelay", "ds", "ns", MIDNIGHT_TS, "1_ns", payload)
            for payload in payloads
        ]
        data_dir = write_tables(
            tmp_path / f"edition-{len(rows)}", measurement_data=rows
        )
        return sorted(
            row.key_tag
            for row in ingest.import_store(spark, data_dir, work_dir=work_dir).collect()
        )

    # The truncated payloads are synthetic test data.
    assert import_key_tags('{"key_tag": 1}', '{"key') == [1]
    assert import_key_tags(
        '{"key_tag": 1}', '{"key', '{"key_tag":1}', '{"key_tag": 2}', "{"
    ) == [1, 2]
    assert (
        Workspace(spark, "unused", work_dir).store.unreadable_rows.read().count() == 2
    )


def test_incremental_ingest_looks_back_five_minutes_and_backfill_recovers_older_rows(
    spark, tmp_path, work_dir
):
    def run_with_results(job, *offsets):
        data_dir = write_tables(
            tmp_path / f"offer-{len(offsets)}",
            zones=[(1, "a.")],
            measurements=[(1, 1, "trustchain", "valid", "4", MIDNIGHT_TS, True)],
            raw_results=[
                (
                    1,
                    7,
                    MIDNIGHT_TS + s,
                    None,
                    "r",
                    None,
                    {"abuf": encode_base64(encode_dns_message("a."))},
                )
                for s in offsets
            ],
        )
        return job(spark, data_dir, work_dir=work_dir).collect()

    assert {
        row.ts - MIDNIGHT_TS
        for row in run_with_results(ingest.incremental_ingest, -1, 0, 1000)
    } == {0, 1000}
    all_offsets = (-1, 0, 699, 700, 1000, 1001)
    assert {
        row.ts - MIDNIGHT_TS
        for row in run_with_results(ingest.incremental_ingest, *all_offsets)
    } == {700, 1001}
    assert run_with_results(ingest.backfill_store, *all_offsets) == [
        (1, 1, 4, 6, 2, 2, 6)
    ]
    assert run_with_results(ingest.backfill_store, *all_offsets) == [
        (1, 1, 6, 6, 0, 0, 6)
    ]


def test_scan_observations_filters_and_sorts_rows(workspace):
    start = MIDNIGHT_TS + 86400
    stop = MIDNIGHT_TS + 86400 + 7200
    filters = {
        "msm_ids": range(100, 300),
        "target": "6",
        "start_ts": start,
        "stop_ts": stop,
    }
    rows = run(ingest.scan_observations, workspace, **filters).collect()
    all_rows = run_reference_sql("scan_observations", workspace.data_dir)
    assert_same_rows(
        rows,
        [
            r
            for r in all_rows
            if r.msm_id < 300 and r.target == "6" and start <= r.ts <= stop
        ],
    )
    assert rows and rows == sorted(rows, key=lambda row: (row.msm_id, row.ts))
