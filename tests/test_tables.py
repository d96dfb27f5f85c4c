"""Test that tables stay consistent when writes are retried or interrupted."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from keyturn.sources import dated_tables
from keyturn.sources.dated_tables import DeduplicatedTable
from keyturn.sources.schemas import LONG, TEXT, build_schema
from keyturn.sources.scratch import materialize, scratch_block, get_checkpoint_dir
from keyturn.sources.tables import (
    ResultTable,
    SnapshotTable,
    AppendOnlyTable,
    partition_by_date,
)
from keyturn.workspace import Workspace
from tests.support import MIDNIGHT_TS, assert_same_rows, crash_at_write, corrupt_files

DAY_S = 86400
SCHEMA = build_schema(msm_id=LONG, ts=LONG, note=TEXT)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def test_replace_supersedes_old_snapshot_without_affecting_existing_readers(
    spark, work_dir, rows
):
    table = SnapshotTable(spark, work_dir, SCHEMA)
    assert table.read().collect() == []
    table.replace(rows((1, 0, "a"), (2, 0, "b")))
    old_snapshot_df = table.read()
    table.replace(rows((3, 0, "c")))
    assert_same_rows(table.read(), [(3, 0, "c")])
    assert_same_rows(old_snapshot_df, [(1, 0, "a"), (2, 0, "b")])


def test_replace_deletes_old_versions_from_current_run_only(spark, work_dir, rows):
    SnapshotTable(spark, work_dir, SCHEMA).replace(rows())
    table = SnapshotTable(spark, work_dir, SCHEMA)
    for version in (1, 2, 3, 4, 5):
        table.replace(rows(), version)
    assert sorted(table.batches()) == ["1", "4", "5"]


def test_append_is_idempotent_per_batch_id(spark, work_dir, rows):
    table = AppendOnlyTable(spark, work_dir, SCHEMA)
    table.append(rows((1, 0, "first")), 7)
    table.append(rows((2, 0, "other")))
    assert_same_rows(table.append(rows((1, 0, "again")), 7), [(1, 0, "first")])
    assert_same_rows(table.read(), [(1, 0, "first"), (2, 0, "other")])


def test_uncommitted_write_is_invisible_and_overwritten_on_retry(spark, work_dir, rows):
    table = AppendOnlyTable(spark, work_dir, SCHEMA)
    with crash_at_write(work_dir, 1):
        table.append(rows((1, 0, "half")), 1)
    assert table.read().collect() == []
    table.append(rows((1, 0, "whole")), 1)
    assert_same_rows(table.read(), [(1, 0, "whole")])


def test_replayed_batch_writes_only_missing_partitions(spark, work_dir, rows):
    table = DeduplicatedTable(spark, work_dir, SCHEMA, "note")
    batch_df = rows((1, 0, "a"), (2, 0, "a"), (1, DAY_S, "b"))
    with crash_at_write(work_dir, 1):
        table.add(batch_df, 1)
    committed_files = list(Path(work_dir).glob("utc_date=1970-01-02/batch=1/*.parquet"))
    assert_same_rows(table.read(), [(1, DAY_S, "b")])
    for replayed_df in (
        batch_df,
        batch_df.union(rows((3, DAY_S, "not in the first attempt"))),
    ):
        assert_same_rows(table.add(replayed_df, 1), batch_df)
    assert_same_rows(spark.read.parquet(work_dir).select(SCHEMA.names), batch_df)
    assert committed_files and all(file.exists() for file in committed_files)


def test_time_range_prunes_date_partitions(spark, work_dir, rows):
    table = DeduplicatedTable(spark, work_dir, SCHEMA, "note")
    notes_by_offset = {-1: "eve", 0: "start", 9: "stop", DAY_S: "after"}
    table.add(
        rows(
            *(
                (1, MIDNIGHT_TS + seconds, note)
                for seconds, note in notes_by_offset.items()
            )
        )
    )
    corrupt_files(Path(work_dir).glob("utc_date=2025-03-09/*/*.parquet"))
    assert {
        row.note
        for row in table.read(
            utc_date=table.dates(MIDNIGHT_TS, MIDNIGHT_TS + 9)
        ).collect()
    } == {"start", "stop"}
    new_df = rows((1, MIDNIGHT_TS, None), (2, MIDNIGHT_TS + 9, None))
    assert_same_rows(table.add(new_df.union(rows((1, MIDNIGHT_TS, "start")))), new_df)


@pytest.mark.parametrize(
    "named",
    [2000, 2, 1],
    ids=["all by digest", "stragglers by digest", "nearly all by time"],
)
def test_add_deduplicates_rows_with_null_safe_equality(
    spark, work_dir, rows, monkeypatch, named
):
    monkeypatch.setattr(dated_tables, "_NAMED_DIGESTS", named)
    table = DeduplicatedTable(spark, work_dir, SCHEMA, "note")
    initial_rows = [(1, 5, None), (2, 5, "a"), (1, 9, "a"), (1, 2**60, "a")]
    assert_same_rows(table.add(rows(*initial_rows, initial_rows[0])), initial_rows)
    assert_same_rows(
        table.add(rows(*initial_rows, (1, 5, ""), (1, 10, "a"))),
        [(1, 5, ""), (1, 10, "a")],
    )
    assert table.add(rows()).isEmpty() and table.read().count() == 6


def test_upsert_rewrites_only_affected_partitions_and_can_leave_one_empty(
    spark, work_dir, rows
):
    table = ResultTable(spark, work_dir, SCHEMA, **partition_by_date("ts"))
    initial_df = rows(
        (1, 0, "a"), (2, 0, "b"), (3, DAY_S, "gone"), (4, 2 * DAY_S, "other")
    )
    table.upsert(initial_df, initial_df.drop("note"))
    table.upsert(
        rows((1, 0, None), (5, 0, "new")),
        rows((1, 0, None), (5, 0, None), (3, DAY_S, None)).drop("note"),
    )
    assert_same_rows(
        table.read(),
        [(1, 0, None), (2, 0, "b"), (5, 0, "new"), (4, 2 * DAY_S, "other")],
    )
    assert table.versions() == {"1970-01-01": 2, "1970-01-02": 2, "1970-01-03": 1}


def test_update_replayed_after_crash_is_applied_exactly_once(spark, work_dir, rows):
    table = ResultTable(spark, work_dir, SCHEMA, **partition_by_date("ts"))
    dates = ["1970-01-01", "1970-01-02"]

    def increment_ids(batch_id: int) -> None:
        table.revise(
            dates,
            lambda df: df.selectExpr("msm_id + 1 AS msm_id", "ts", "note"),
            batch_id,
        )

    table.revise(dates, lambda _: rows((0, 0, None), (0, DAY_S, None)), 9)
    with crash_at_write(work_dir, 1):
        increment_ids(10)
    increment_ids(10)
    increment_ids(10)
    assert_same_rows(table.read(), [(1, 0, None), (1, DAY_S, None)])
    with pytest.raises(RuntimeError, match="checkpoint"):
        increment_ids(1)


def test_report_lookup_prunes_other_partitions(spark, work_dir, rows):
    workspace = Workspace(spark, "unused", work_dir)
    workspace.publish_report(
        "report",
        rows((-1, 0, "a"), (-1000, 0, "a"), (2**40, 0, "b")),
        ["msm_id", "ts"],
        "note",
    )
    (other_partition_file,) = Path(work_dir).glob("report/*/*/note=b/*.parquet")
    corrupt_files([other_partition_file])
    assert_same_rows(workspace.report("report", msm_id=-1), [(-1, 0, "a")])


def test_zone_report_overwrites_only_that_zone_even_when_empty(spark, work_dir, rows):
    workspace = Workspace(spark, "unused", work_dir)

    def publish(zone_id, *values):
        report_df = rows(*values).toDF("zone_id", "ts", "note")
        Workspace(spark, "unused", work_dir, zone_id).publish_report(
            "report", report_df, ["zone_id"]
        )

    publish(1)
    assert workspace.report("report").columns == ["zone_id", "ts", "note"]
    publish(None, (1, 0, "fleet"), (-2, 0, "fleet"), (3, 0, "fleet"))
    publish(-2, (-2, 0, "first"))
    publish(-2, (-2, 1, "second"))
    publish(3)
    assert_same_rows(workspace.report("report"), [(1, 0, "fleet"), (-2, 1, "second")])
    assert_same_rows(workspace.report("report", zone_id=-2), [(-2, 1, "second")])
    publish(None, (3, 0, "anew"))
    assert_same_rows(workspace.report("report"), [(3, 0, "anew")])


def test_scratch_files_are_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with scratch_block():
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.is_file() and file.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
