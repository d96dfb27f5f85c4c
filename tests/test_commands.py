"""Tests for how commands update a workspace's measurement registry and exclusions."""

from __future__ import annotations

import json

import pytest

from keyturn.plans import commands
from keyturn.workspace import Workspace
from tests.support import MIDNIGHT_TS, assert_same_rows, write_tables


@pytest.fixture
def workspace(spark, tmp_path, work_dir) -> Workspace:
    data_dir = write_tables(
        tmp_path / "data",
        zones=[(1, "a.", 1001, None, None, "ok.a", "bad.a"), (2, "b.")],
        nameservers=[
            (1, 2, "child", "ns.b", "2001:db8::1, 192.0.2.1"),
            (2, 2, "parent", "ns", "192.0.2.9"),
        ],
        measurements=[
            (10, 1, "propdelay", "ds", "4", 5, True),
            (11, 1, "propdelay", "ds", "6", 5, True),
        ],
        monitor_commands=[
            (1, 1, MIDNIGHT_TS, "trustchain", None, "start"),
            (
                2,
                2,
                MIDNIGHT_TS,
                "pubdelay",
                "dnskey",
                "start",
                "2025-03-10 00:00",
                "2025-03-10 01:00",
            ),
            (3, 1, MIDNIGHT_TS, "propdelay", "ds", "stop"),
            (4, 1, MIDNIGHT_TS, "trustchain", None, "stop"),
            (5, 1, MIDNIGHT_TS + 1, "trustchain", None, "start", "2025-03-10 00:00"),
        ],
        platform_replies=[
            *(
                (1, 0, 20, True, 7),
                (1, 1, 20, True, 7),
                (1, 2, 10, True, 7),
                (5, 0, 30, True, 7),
            ),
            *((3, None, 10, True, 8), (3, None, 11, False, 8), (4, None, 20, True, 8)),
        ],
        excluded_vps=[(1, "kept"), (1, "removed")],
        exclusion_edits=[(1, 1, "removed", "remove", 5), (2, 1, "new", "add", 5)],
    )
    return Workspace(spark, data_dir, work_dir)


def run(job, workspace: Workspace, **options):
    return job(
        workspace.spark, workspace.data_dir, work_dir=workspace.work_dir, **options
    )


def test_rejected_commands_are_quarantined_with_raw_values(workspace):
    run(commands.validate_commands, workspace)
    rejected_df = workspace.published("refused_commands").select(
        "command_id", "start_date", "verdict"
    )
    assert_same_rows(rejected_df, [(5, "2025-03-10 00:00", "past_start")])


def test_start_registers_each_measurement_id_once(workspace):
    registry_df = run(commands.start_measurements, workspace)
    assert_same_rows(
        registry_df.filter("added"),
        [(20, 1, "trustchain", "valid", "4", 7, True, True)],
    )
    rejected_df = workspace.published("rejected_offers").select(
        "msm_id", "pos", "rejection"
    )
    assert_same_rows(
        rejected_df, [(20, 1, "offered_twice"), (10, 2, "already_registered")]
    )
    assert run(commands.start_measurements, workspace).filter("added").isEmpty()
    assert_same_rows(workspace.measurements(), registry_df.drop("added"))


def test_stop_includes_newly_started_measurements_and_reports_per_command(workspace):
    run(commands.start_measurements, workspace)
    registry_df = run(commands.stop_measurements, workspace)
    assert_same_rows(
        registry_df.select("msm_id", "outcome"),
        [(10, "stopped"), (11, "failed"), (20, "stopped")],
    )
    assert_same_rows(
        workspace.published("stop_results"), [(3, 1, 2, 1, False), (4, 1, 1, 1, True)]
    )
    run(commands.stop_measurements, workspace)
    assert_same_rows(workspace.measurements(), registry_df.drop("outcome"))
    assert_same_rows(
        run(commands.select_measurements, workspace, running_only=True).select(
            "msm_id"
        ),
        [(11,)],
    )
    assert_same_rows(
        run(commands.select_measurements, workspace, record_type="dnskey").select(
            "msm_id"
        ),
        [(20,)],
    )


def test_edit_exclusions_is_idempotent(workspace):
    for _ in range(2):
        assert_same_rows(
            run(commands.edit_exclusions, workspace), [(1, "kept", None), (1, "new", 2)]
        )
    assert_same_rows(workspace.exclusions(), [(1, "kept"), (1, "new")])


def test_orders_list_queries_and_reuse_probes_of_oldest_measurement(workspace):
    rows = run(commands.order_documents, workspace, probes=7).collect()
    orders = {row.command_id: json.loads(row.doc) for row in rows}
    assert orders.keys() == {1, 2}
    assert (
        orders[1]["probes"] == {"requested": 7, "same_as_msm": 10}
        and orders[1]["start_ts"] == MIDNIGHT_TS + 60
    )
    assert [
        (query["query_name"], query["rr_type"], query["interval_s"])
        for query in orders[1]["queries"]
    ] == [
        (name, rr_type, 500) for name in ("ok.a", "bad.a") for rr_type in ("A", "AAAA")
    ]
    assert (
        orders[2]["probes"] == {"requested": 7, "area": "WW"}
        and orders[2]["stop_ts"] == MIDNIGHT_TS + 3600
    )
    assert [query["server"] for query in orders[2]["queries"]] == [
        "192.0.2.1",
        "2001:db8::1",
    ]


def test_order_from_arguments_sets_description_billing_and_all_probes(workspace):
    arguments = {
        "zone_id": 2,
        "goal": "propdelay",
        "record_type": "ds",
        "now": MIDNIGHT_TS,
    }
    (row,) = run(
        commands.order_documents, workspace, **arguments, all_probes=True, bill_to="noc"
    ).collect()
    order = json.loads(row.doc)
    assert (order["bill_to"], order["probes"]["requested"]) == ("noc", 10_000)
    assert [
        (query["query_class"], query["description"]) for query in order["queries"]
    ] == [("IN", f"b._propdelay_ds_{family}_{MIDNIGHT_TS + 60}") for family in "46"]


@pytest.mark.parametrize(
    "arguments, verdict",
    [
        ({"goal": "trustchain"}, "unknown_zone"),
        ({"zone_id": 1, "goal": "pubdelay"}, "bad_record"),
        (
            {"zone_id": 1, "goal": "trustchain", "start_date": "2025-03-10 00:00"},
            "past_start",
        ),
    ],
)
def test_rejected_command_is_not_logged(workspace, arguments, verdict):
    with pytest.raises(ValueError, match=verdict):
        run(commands.order_documents, workspace, **arguments)
    assert not workspace.command_table.batches()
