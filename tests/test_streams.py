"""Test that streaming jobs match the batch result regardless of arrival order or where they are interrupted."""

from __future__ import annotations

import json
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keyturn.catalog import discover_jobs
from keyturn.streaming.failures import (
    ExclusionProposals,
    stream_fresh_failures,
    stream_ground_truth,
)
from keyturn.streaming.feeds import StreamSource
from keyturn.streaming.ingest import (
    ObservationDeduplicator,
    stream_dedup,
    stream_result_files,
)
from keyturn.streaming.keys import stream_visibility
from keyturn.streaming.sessions import stream_probe_sessions
from keyturn.streaming.trust import StateSharesView, stream_early_alerts, stream_trust
from keyturn.workspace import Workspace
from tests.support import (
    MIDNIGHT_TS,
    make_arrow_table,
    assert_same_rows,
    crash_at_write,
    encode_base64,
    corrupt_files,
    run_reference_sql,
    encode_dns_message,
    write_tables,
)

JOBS = discover_jobs()
REGISTRY = [
    (1, 1, "trustchain", "valid", "4", 0, True),
    (2, 1, "trustchain", "bogus", "4", 0, True),
    (3, 2, "trustchain", "valid", "4", 0, True),
    (4, 1, "propdelay", "ds", "4", 0, True),
]

# Per stream: the last table written in a micro-batch, and the number of the write to it made by the second batch.
LAST_WRITES = {
    "stream_ingest": ("observations", 3),
    "stream_result_files": ("observations", 3),
    "stream_dedup": ("stream_dedup/observations", 2),
    "stream_visibility": ("stream_visibility/shares", 2),
    "stream_key_sightings": ("stream_key_sightings/rows", 2),
    "stream_current_keys": ("stream_current_keys/rows", 2),
    "stream_trust": ("stream_trust/shares", 2),
    "stream_early_alerts": ("stream_early_alerts/notices", 2),
    "stream_ground_truth": ("stream_ground_truth/bad_buckets", 2),
    "stream_fresh_failures": ("stream_fresh_failures/provisional", 2),
    "stream_probe_sessions": ("stream_probe_sessions/sessions", 2),
}


def split_tables_round_robin(data_dir: str, output_dir: Path, num_files: int) -> str:
    """Copy each table to `output_dir`, distributing its rows round-robin across `num_files` files."""
    for file in Path(data_dir).iterdir():
        rows = pq.read_table(file)
        (output_dir / file.name).mkdir(parents=True)
        for part in range(num_files):
            pq.write_table(
                rows[part::num_files], output_dir / file.name / f"part-{part}.parquet"
            )
    return str(output_dir)


@pytest.fixture(scope="module")
def shuffled_dir(odd_dir, tmp_path_factory) -> str:
    """Split each table in `odd_dir` into six files so that rows arrive out of event-time order."""
    return split_tables_round_robin(odd_dir, tmp_path_factory.mktemp("shuffled"), 6)


@pytest.fixture(scope="module")
def restarted(request, spark, pool, shuffled_dir, tmp_path_factory):
    def crash_and_restart(name: str, work_dir: str) -> list:
        table, write_number = LAST_WRITES[name]
        with crash_at_write(f"{work_dir}/{table}", write_number):
            JOBS[name](spark, shuffled_dir, work_dir=work_dir)
        return JOBS[name](spark, shuffled_dir, work_dir=work_dir).collect()

    job_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if "restarted" in item.fixturenames
    )
    return {
        name: pool.submit(crash_and_restart, name, str(tmp_path_factory.mktemp(name)))
        for name in job_names
    }


@pytest.fixture
def deliver(spark, tmp_path, work_dir):
    """Return a function that writes rows to the landing directory and runs a job on the available input.

    The test zone uses two-hour trust buckets.
    """
    data_dir = write_tables(
        tmp_path / "data", zones=[(1, "a."), (2, "b.")], measurements=REGISTRY
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(job, table: str, rows: list, **source_options):
        pq.write_table(
            make_arrow_table(table, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        return job(
            spark,
            data_dir,
            feed=StreamSource(landing_dir=str(landing_dir), **source_options),
            work_dir=work_dir,
        )

    return write_and_run


def make_trustchain_row(target: str, seconds: int, vp: str, return_code: str) -> tuple:
    msm_id = 1 if target == "valid" else 2
    return (
        msm_id,
        "trustchain",
        target,
        "4",
        MIDNIGHT_TS + seconds,
        vp,
        f'{{"return_code": "{return_code}"}}',
    )


def answer(target: str, seconds: int, probe_id: int, return_code: str) -> tuple:
    message = encode_dns_message(
        "a.", rcode={"NOERROR": 0, "SERVFAIL": 2, "REFUSED": 5}[return_code]
    )
    return (
        1 if target == "valid" else 2,
        probe_id,
        MIDNIGHT_TS + seconds,
        None,
        "r",
        None,
        {"abuf": encode_base64(message)},
    )


def make_key_row(seconds: int, vp: str, key_tag: int) -> tuple:
    return (
        4,
        "propdelay",
        "ds",
        "4",
        MIDNIGHT_TS + seconds,
        vp,
        f'{{"key_tag": {key_tag}}}',
    )


def test_late_answers_reclassify_vp_across_restarts_using_only_state_store(
    spark, deliver, work_dir
):
    def ingest_and_count(*rows) -> dict:
        shares = (
            deliver(stream_trust, "raw_results", rows)
            .filter(f"bucket = {MIDNIGHT_TS}")
            .collect()
        )
        assert len(shares) == 6
        return {row.state: (row.probes, row.share) for row in shares if row.probes}

    assert (
        ingest_and_count(
            answer("valid", 0, 1, "REFUSED"), answer("valid", 400 * 86400, 1, "NOERROR")
        )
        == {}
    )
    valid_answers = [answer("valid", 1, probe_id, "NOERROR") for probe_id in (1, 2)]
    assert ingest_and_count(*valid_answers, answer("bogus", 2, 1, "SERVFAIL")) == {
        "secure": (1, 100.0)
    }
    assert ingest_and_count(*valid_answers, answer("bogus", 3, 2, "NOERROR")) == {
        "secure": (1, 50.0),
        "insecure": (1, 50.0),
    }
    assert ingest_and_count(answer("valid", 4, 1, "SERVFAIL")) == {
        "insecure": (1, 100.0)
    }

    stream_dir = Path(work_dir, "stream_trust")
    assert {subdir.name for subdir in stream_dir.iterdir()} == {"checkpoint", "shares"}
    assert list(
        stream_dir.glob("checkpoint/state/0/*/4.changelog")
    ), "only RocksDB writes changelogs"
    assert "spark.sql.streaming.stateStore.providerClass" not in spark.conf.getAll


def test_repeated_vp_counts_toward_new_key_but_only_once_as_responder(
    deliver, work_dir
):
    def ingest_and_count(*rows) -> dict:
        return {
            row.key_tag: row[-3:]
            for row in deliver(stream_visibility, "measurement_data", rows).collect()
        }

    assert ingest_and_count(make_key_row(0, "a", 1), make_key_row(1, "a", 1)) == {
        1: (1, 1, 100.0)
    }
    assert ingest_and_count(make_key_row(2, "a", 1), make_key_row(2, "a", 2)) == {
        1: (1, 1, 100.0),
        2: (1, 1, 100.0),
    }
    assert ingest_and_count(make_key_row(3, "b", 2)) == {
        1: (1, 2, 50.0),
        2: (2, 2, 100.0),
    }
    files_before = set(Path(work_dir).rglob("*.parquet"))
    assert ingest_and_count(make_key_row(4, "b", 2)) == {
        1: (1, 2, 50.0),
        2: (2, 2, 100.0),
    }
    assert set(Path(work_dir).rglob("*.parquet")) == files_before and all(
        "shares" in file.parts for file in files_before
    )


def test_polls_from_same_vp_share_state_rows_and_each_count_once(
    spark, deliver, work_dir
):
    deliver(
        stream_visibility,
        "measurement_data",
        [make_key_row(hour * 3600, "a", 1) for hour in range(16)],
    )
    second_batch = [
        make_key_row(hour * 3600 + 1, *vp_and_tag)
        for hour in range(8, 24)
        for vp_and_tag in (("a", 1), ("a", 2), ("b", 2))
    ]
    shares_df = deliver(stream_visibility, "measurement_data", second_batch)
    expected = [(hour, 1, 1, 1) for hour in range(8)] + [
        (hour, tag, tag, 2) for hour in range(8, 24) for tag in (1, 2)
    ]
    assert_same_rows(
        shares_df.selectExpr(
            f"(bucket - {MIDNIGHT_TS}) DIV 3600", "key_tag", "probes", "responders"
        ),
        expected,
    )
    assert (
        spark.read.load(
            f"{work_dir}/stream_visibility/checkpoint", "statestore"
        ).count()
        == 4 + 3
    )


def test_horizon_drops_older_rows_and_is_not_advanced_by_outlier_timestamp(deliver):
    def count_probes_by_day(*rows) -> dict:
        shares = deliver(
            stream_visibility, "measurement_data", rows, horizon_days=2
        ).collect()
        return {(row.bucket - MIDNIGHT_TS) // 86400: row.probes for row in shares}

    assert count_probes_by_day(
        *(make_key_row(day * 86400, "a", 1) for day in (0, 1, 3, 10**6))
    ) == {0: 1, 1: 1, 3: 1}
    assert count_probes_by_day(
        *(make_key_row(day * 86400, vp, 1) for day in (0, 1) for vp in "ab")
    ) == {0: 1, 1: 2, 3: 1}


def test_state_store_exposes_per_vp_states(spark, deliver, work_dir):
    deliver(
        stream_trust,
        "raw_results",
        [*poll(0, failing=1, probes=2), answer("valid", 5, 2, "REFUSED")],
    )
    expected_states = {"0_r": "bogus", "1_r": "secure", "2_r": "inconsistent"}
    vp_states_df = StateSharesView(Workspace(spark, "unused", work_dir)).vps()
    assert_same_rows(
        vp_states_df,
        [(1, MIDNIGHT_TS, "4", vp, state) for vp, state in expected_states.items()],
    )


def test_recount_preserves_days_evicted_from_state_store(
    spark, deliver, tmp_path, work_dir
):
    rows = [make_key_row(day * 86400, vp, 1) for day in (0, 9) for vp in "ab"]
    deliver(stream_visibility, "measurement_data", rows, horizon_days=2)
    Workspace(spark, str(tmp_path / "data"), work_dir).exclude(
        spark.sql("SELECT 1L AS zone_id, 'b' AS vp")
    )
    shares = deliver(
        partial(stream_visibility, recount=True), "measurement_data", [], horizon_days=2
    ).collect()
    assert {(row.bucket - MIDNIGHT_TS) // 86400: row.probes for row in shares} == {
        0: 2,
        9: 1,
    }


def test_recount_is_empty_before_first_batch_and_rejects_poll_interval(
    spark, empty_dir, tmp_path
):
    assert stream_trust(
        spark, empty_dir, feed=StreamSource(landing_dir=str(tmp_path)), recount=True
    ).isEmpty()
    with pytest.raises(ValueError, match="poll_interval"):
        stream_trust(
            spark, empty_dir, feed=StreamSource(poll_interval="1 minute"), recount=True
        )


def test_exclusion_is_proposed_only_after_bucket_closes_and_late_row_can_retract_it(
    deliver,
):
    def get_proposed_vps(*rows):
        return {
            row.vp
            for row in deliver(stream_ground_truth, "measurement_data", rows).collect()
        }

    assert (
        get_proposed_vps(
            make_trustchain_row("valid", 10, "slow", "NOERROR"),
            make_trustchain_row("valid", 10, "broken", "SERVFAIL"),
        )
        == set()
    )
    assert get_proposed_vps(make_trustchain_row("valid", 7500, "other", "NOERROR")) == {
        "slow",
        "broken",
    }
    assert get_proposed_vps(make_trustchain_row("bogus", 20, "slow", "SERVFAIL")) == {
        "broken"
    }


@pytest.mark.parametrize("files", [1, 2, 4])
def test_proposals_are_written_once_regardless_of_input_file_count(
    spark, odd_dir, tmp_path, work_dir, files
):
    result_df = stream_ground_truth(
        spark,
        split_tables_round_robin(odd_dir, tmp_path / "data", files),
        work_dir=work_dir,
    )
    view = ExclusionProposals(Workspace(spark, odd_dir, work_dir))
    assert view.bad_buckets.version >= 3
    assert len(view.proposals.batches()) == 1
    assert_same_rows(result_df, run_reference_sql("stream_ground_truth", odd_dir))


def test_new_input_rows_update_proposal_after_crash(spark, tmp_path, work_dir):
    def get_proposals(*rows) -> list:
        data_dir = write_tables(
            tmp_path / "data",
            zones=[(1, "a.")],
            measurements=REGISTRY,
            measurement_data=rows,
        )
        return stream_ground_truth(
            spark, data_dir, feed=StreamSource(batches=2), work_dir=work_dir
        ).collect()

    valid_only_rows = [
        make_trustchain_row("valid", seconds, "slow", "NOERROR")
        for seconds in (0, 7200)
    ]
    with crash_at_write(f"{work_dir}/stream_ground_truth/unfinished", 1):
        get_proposals(*valid_only_rows)
    assert get_proposals(
        *valid_only_rows, make_trustchain_row("bogus", 1, "slow", "SERVFAIL")
    ) == [(1, "slow", MIDNIGHT_TS + 7200)]


def test_outlier_timestamp_does_not_close_buckets_in_other_zones(deliver):
    outlier_row = (
        3,
        "trustchain",
        "valid",
        "4",
        MIDNIGHT_TS + 10**8,
        "wild",
        '{"return_code": "NOERROR"}',
    )
    assert deliver(
        stream_ground_truth,
        "measurement_data",
        [make_trustchain_row("valid", 10, "slow", "NOERROR"), outlier_row],
    ).isEmpty()


def test_micro_batches_respect_byte_limit(spark, odd_dir, tmp_path, work_dir):
    data_dir = split_tables_round_robin(odd_dir, tmp_path / "data", 5)
    max_file_bytes = max(
        file.stat().st_size
        for file in Path(data_dir, "measurement_data.parquet").iterdir()
    )
    JOBS["stream_key_sightings"](
        spark,
        data_dir,
        feed=StreamSource(batches=1, batch_bytes=2 * max_file_bytes),
        work_dir=work_dir,
    )
    assert (
        len(
            list(
                Path(work_dir, "stream_key_sightings/checkpoint/commits").glob("[0-9]*")
            )
        )
        == 3
    )


def test_batch_with_late_and_recent_rows_touches_only_nearby_date_partitions(
    spark, pool, tmp_path
):
    data_dir = write_tables(tmp_path / "data", zones=[(1, "a.")], measurements=REGISTRY)

    def make_rows(table: str, seconds: int) -> list[tuple]:
        if table == "raw_results":
            return [answer("valid", seconds, seconds % 100, "NOERROR")]
        vp = f"{seconds % 100}_r"
        timed_codes = enumerate(("NOERROR", "SERVFAIL"), seconds)
        return [
            make_key_row(seconds, vp, 1),
            *(
                make_trustchain_row("valid", offset, vp, code)
                for offset, code in timed_codes
            ),
        ]

    def get_written_dates(name: str, table: str) -> set[str]:
        landing_dir = tmp_path / name / "landing"
        job_work_dir = tmp_path / name / "work"
        landing_dir.mkdir(parents=True)

        def ingest_file(filename: str, days, seconds: int) -> set[Path]:
            rows = [
                row for day in days for row in make_rows(table, day * 86400 + seconds)
            ]
            pq.write_table(make_arrow_table(table, rows), landing_dir / filename)
            JOBS[name](
                spark,
                data_dir,
                feed=StreamSource(landing_dir=str(landing_dir)),
                work_dir=str(job_work_dir),
            )
            return set(job_work_dir.glob("**/utc_date=*/batch=*/*.parquet"))

        history_files = ingest_file("history.parquet", range(30), 40_000)
        for file in history_files:
            if (
                "2025-03-13" <= file.parts[-3][-10:] <= "2025-04-06"
                and "sessions" not in file.parts
            ):
                corrupt_files([file])
        return {
            file.parts[-3][-10:]
            for file in ingest_file("news.parquet", (1, 29), 40_010) - history_files
        }

    raw_result_jobs = [
        "stream_ingest",
        "stream_dedup",
        "stream_trust",
        "stream_early_alerts",
        "stream_probe_sessions",
    ]
    source_by_job = dict.fromkeys(raw_result_jobs, "raw_results")
    source_by_job |= dict.fromkeys(
        ["stream_visibility", "stream_ground_truth", "stream_fresh_failures"],
        "measurement_data",
    )
    dates_by_job = dict(
        zip(
            source_by_job,
            pool.map(get_written_dates, source_by_job, source_by_job.values()),
            strict=True,
        )
    )
    assert dates_by_job == dict.fromkeys(source_by_job, {"2025-03-11", "2025-04-08"})


def test_late_successes_emit_fresh_failure_then_update_last_good_ts(deliver):
    def get_failures(*rows):
        result = deliver(stream_fresh_failures, "measurement_data", rows).collect()
        return [
            (row.ts - MIDNIGHT_TS, row.last_good_ts - MIDNIGHT_TS) for row in result
        ]

    assert (
        get_failures(
            make_trustchain_row("valid", 100, "a", "SERVFAIL"),
            make_trustchain_row("valid", 100, "a", "NOERROR"),
        )
        == []
    )
    assert get_failures(make_trustchain_row("valid", -3500, "a", "NOERROR")) == [
        (100, -3500)
    ]
    assert get_failures(make_trustchain_row("valid", 99, "a", "NOERROR")) == [(100, 99)]


def test_late_result_merges_two_sessions(deliver):
    assert (
        deliver(stream_probe_sessions, "raw_results", [(1, 7, 0), (1, 7, 3600)]).count()
        == 2
    )
    assert_same_rows(
        deliver(stream_probe_sessions, "raw_results", [(1, 7, 3600), (2, 7, 1)]),
        [(7, 0, 3600, 3)],
    )


def test_session_extended_past_midnight_recovers_from_crash_without_duplicates_or_reading_old_partitions(
    deliver, work_dir
):
    deliver(stream_probe_sessions, "raw_results", [(1, 7, 0), (1, 7, 2 * 86400 - 1)])
    (old_partition_file,) = Path(work_dir).glob(
        "*/sessions/utc_date=1970-01-01/*/*.parquet"
    )
    original_bytes = old_partition_file.read_bytes()
    corrupt_files([old_partition_file])
    with crash_at_write(f"{work_dir}/stream_probe_sessions/sessions", 1):
        deliver(stream_probe_sessions, "raw_results", [(1, 7, 2 * 86400)])
    sessions_df = deliver(stream_probe_sessions, "raw_results", [])
    old_partition_file.write_bytes(original_bytes)
    assert_same_rows(sessions_df, [(7, 0, 0, 1), (7, 2 * 86400 - 1, 2 * 86400, 2)])


def poll(
    seconds: int, failing: int, probes: int = 10, test_names: int = 2
) -> list[tuple]:
    return [
        (
            msm_id,
            probe_id,
            MIDNIGHT_TS + seconds,
            None,
            "r",
            None,
            {"abuf": encode_base64(encode_dns_message("a.", rcode=rcode))},
        )
        for probe_id in range(probes)
        for msm_id, rcode in [(1, 2 if probe_id < failing else 0), (2, 2)][:test_names]
    ]


@pytest.fixture
def events(deliver):
    def get_alert_events(rows: list[tuple]) -> list[tuple]:
        alerts = (
            deliver(stream_early_alerts, "raw_results", rows)
            .orderBy("as_of_ts")
            .collect()
        )
        return [
            (row.event, row.as_of_ts - MIDNIGHT_TS, row.bogus_share) for row in alerts
        ]

    return get_alert_events


def test_alert_is_raised_in_open_bucket_and_withdrawn_on_recovery(events):
    assert events(poll(0, failing=0) + poll(7200, failing=3)) == [
        ("raised", 9000, 30.0)
    ]
    assert events(poll(9000, failing=0)) == [
        ("raised", 9000, 30.0),
        ("withdrawn", 10800, 0.0),
    ]


def test_alert_is_raised_when_four_resolvers_fail_after_first_poll_in_bucket(events):
    healthy_rows = poll(0, failing=0, probes=4) + poll(7200, failing=0, probes=4)
    assert events(healthy_rows + poll(9000, failing=4, probes=4)) == [
        ("raised", 10800, 100.0)
    ]


def test_buckets_without_classified_vps_do_not_evict_baseline(events):
    unclassified_rows = [
        row
        for bucket in (1, 2, 3)
        for row in poll(bucket * 7200, failing=0, test_names=1)
    ]
    assert events(
        poll(0, failing=5) + unclassified_rows + poll(4 * 7200, failing=5)
    ) == [("started_high", 1800, 50.0)]


def test_alert_baseline_persists_across_gaps_and_includes_late_data(events):
    month_seconds = 30 * 86400
    initial_events = [("started_high", 1800, 20.0)]
    spike_events = [("raised", 2 * month_seconds + 1800, 30.0)]
    assert events(poll(0, failing=2) + poll(13 * 7200, failing=2)) == initial_events
    assert events(poll(month_seconds, failing=2)) == initial_events
    assert events(poll(2 * month_seconds, failing=3)) == initial_events + spike_events
    revised_events = [("raised", 1800, 20.0), ("raised", 13 * 7200 + 1800, 20.0)]
    assert events(poll(-month_seconds, failing=0)) == revised_events + spike_events


def test_late_results_are_stored_for_backfill(spark, deliver, work_dir):
    payload = {"abuf": encode_base64(encode_dns_message("a."))}
    rows = [
        (1, probe_id, 1000, arrival_ts, "r", None, payload)
        for probe_id, arrival_ts in ((1, 1300), (2, 1301), (3, None))
    ]
    assert {row.vp for row in deliver(stream_dedup, "raw_results", rows).collect()} == {
        "1_r",
        "3_r",
    }
    late_df = ObservationDeduplicator(
        Workspace(spark, "unused", work_dir)
    ).late_results.read()
    assert [(row.prb_id, row.result.abuf) for row in late_df.collect()] == [
        (2, payload["abuf"])
    ]


def test_result_files_are_ingested_incrementally_and_malformed_records_accumulate(
    spark, tmp_path, work_dir
):
    registry = [(1, 1, "trustchain", "valid", "4", 0, True)]
    data_dir = write_tables(tmp_path / "data", zones=[(1, "a.")], measurements=registry)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_file(filename: str, *timestamps: int) -> list[int]:
        response = {
            "dst_addr": "r",
            "result": {"abuf": encode_base64(encode_dns_message("a."))},
        }
        results = [
            {"msm_id": 1, "prb_id": 7, "timestamp": ts, **response} for ts in timestamps
        ]
        # The HTML error page is synthetic test data.
        (landing_dir / filename).write_text(
            f"{json.dumps(results)}\n<html>busy</html>\n"
        )
        ingested_df = stream_result_files(
            spark,
            data_dir,
            feed=StreamSource(landing_dir=str(landing_dir)),
            work_dir=work_dir,
        )
        return sorted(row.ts for row in ingested_df.collect())

    assert ingest_file("first.json", 10, 20) == [10, 20]
    assert ingest_file("second.json", 20, 5) == [5, 10, 20]
    malformed_rows = Workspace(spark, data_dir, work_dir).unusable_text.read().collect()
    assert sorted(Path(row.file).name for row in malformed_rows) == [
        "first.json",
        "second.json",
    ]
