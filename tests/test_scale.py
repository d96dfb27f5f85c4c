"""Tests that query plans scale to large inputs and that code paths specific to large inputs are correct."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from keyturn import joins
from keyturn.catalog import discover_jobs
from keyturn.definitions import list_definition_names
from keyturn.joins import broadcast_if_small, join_lookup, join_ranges
from keyturn.operators import fetching
from keyturn.operators.requests import compute_requested_states
from keyturn.operators.slices import RequestSlices
from keyturn.operators.trust_history import find_failure_episodes
from keyturn.plans.ingest import import_store, load_observations
from keyturn.plans.visibility import vps_per_key
from keyturn.sources.filesystem import HadoopPath, estimate_input_bytes
from keyturn.sources.scratch import materialize, materialize_bucketed, release
from keyturn.workspace import Workspace
from tests.support import (
    MIDNIGHT_TS,
    assert_same_rows,
    count_shuffled_rows,
    write_tables,
)

JOBS = discover_jobs()


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture(scope="module")
def no_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_filters_are_pushed_down_to_input_scan(spark, odd_dir):
    plan = get_query_plan(
        load_observations(
            spark, odd_dir, zone_id=1, goal="pubdelay", start_ts=MIDNIGHT_TS
        )
    )
    pushed = [
        line
        for line in plan.splitlines()
        if line.startswith("PushedFilters") and "(ts" in line
    ]
    expected = (
        "EqualTo(monitoring_goal,pubdelay)",
        f"GreaterThanOrEqual(ts,{MIDNIGHT_TS})",
        "In(msm_id",
    )
    assert pushed and all(
        condition in line for line in pushed for condition in expected
    )


def test_raw_results_scan_pushes_down_filters_and_prunes_message_column(spark, odd_dir):
    plan = get_query_plan(
        JOBS["approx_response_times"](spark, odd_dir, zone_id=1, start_ts=MIDNIGHT_TS)
    )
    (pushed,) = [
        line
        for line in plan.splitlines()
        if line.startswith("PushedFilters") and "(timestamp" in line
    ]
    assert (
        f"GreaterThanOrEqual(timestamp,{MIDNIGHT_TS})" in pushed
        and "In(msm_id" in pushed
    )
    assert "abuf" not in plan


def test_imported_store_prunes_partitions_and_skips_json_parsing(
    spark, odd_dir, work_dir
):
    import_store(spark, odd_dir, work_dir=work_dir)
    df = load_observations(
        spark, odd_dir, goal="pubdelay", start_ts=MIDNIGHT_TS + 86400, work_dir=work_dir
    )
    files = [
        file.partition("/observations/")[2]
        for file in df.inputFiles()
        if "/observations/" in file
    ]
    assert files and all(
        "goal=pubdelay/utc_date=2025-03-11" < file < "goal=pubdelay/z" for file in files
    )
    assert "from_json" not in get_query_plan(df)


def test_imported_store_returns_deduplicated_rows_without_shuffle(
    spark, odd_dir, work_dir
):
    workspace = Workspace(spark, odd_dir, work_dir)
    json_df = workspace.each_once(workspace.observations())
    workspace.store.import_given()
    table_df = workspace.each_once(workspace.observations())
    assert "hashpartitioning" not in get_query_plan(table_df)
    assert_same_rows(table_df, json_df)


def test_small_lookups_skip_salting_and_large_lookups_are_not_broadcast(
    spark, no_broadcast, odd_dir
):
    assert "salt" not in get_query_plan(vps_per_key(spark, odd_dir))
    plan = get_query_plan(vps_per_key(no_broadcast, odd_dir))
    assert "salt" in plan and "Broadcast" not in plan and "Cartesian" not in plan


def test_lookup_with_small_file_size_but_many_rows_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    large, small = (
        materialize(session.range(n).selectExpr("id DIV 200 AS a", "id % 2 AS b"))
        for n in (10**6, 4000)
    )
    assert (
        estimate_input_bytes(large) < 100_000
        and not broadcast_if_small(large)[1]
        and broadcast_if_small(small)[1]
    )


def test_bucketed_scratch_data_aggregates_without_shuffle_and_is_cleaned_up(spark):
    tables_before = spark.catalog.listTables()
    bucketed_df = materialize_bucketed(
        spark.range(1000).selectExpr("id DIV 100 AS key"), "key", 4
    )
    counts = bucketed_df.groupBy("key").count()
    files = bucketed_df.inputFiles()
    assert_same_rows(counts, [(key, 100) for key in range(10)])
    assert (
        "Exchange" not in get_query_plan(counts)
        and spark.catalog.listTables() == tables_before
    )
    release(bucketed_df)
    assert files and not any(HadoopPath(spark, file).exists() for file in files)


def test_skewed_join_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    facts = session.range(64_000).selectExpr(
        "id", "if(id < 32000, 0, id % 1000) AS key"
    )
    joined = join_lookup(facts, session.range(1000).toDF("key"), ["key"], ["id"])
    partition_sizes = [
        row[1] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) < 64_000 / 6


def test_adaptive_execution_splits_duplicate_row_skew_that_salting_cannot(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts = session.range(0, 400_000, numPartitions=4).selectExpr(
        "if(id < 20, id, 0) AS key", "'same' AS vp"
    )
    joined = join_lookup(facts, facts.groupBy("key").count(), ["key"], ["vp"])
    partition_sizes = [
        row[1] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 400_000 / 3


@pytest.mark.parametrize("session", ["spark", "no_broadcast"])
def test_range_join_matches_brute_force_for_any_range_length(request, session):
    spark = request.getfixturevalue(session)
    rng = Random(1)
    min_long = -(2**63)
    max_long = 2**63 - 1
    times = [
        min_long,
        max_long,
        0,
        -1,
        2**16,
        2**20 - 1,
        *(rng.randint(-(2**n), 2**n) for n in range(10, 62, 2)),
    ]
    facts = [(key, ts) for key in (1, 1, 2, None) for ts in (*times, None)]
    ranges = [
        (rng.choice([1, 3, None]), start, stop)
        for start in (*times, None)
        for stop in (*times, None)
    ]
    expected = [
        (key, ts, start, stop)
        for key, ts in facts
        for range_key, start, stop in ranges
        if key == range_key == 1 and ts is not None
        if (start is None or start <= ts) and (stop is None or ts <= stop)
    ]
    facts_df = spark.createDataFrame(facts, "key long, ts long")
    ranges_df = spark.createDataFrame(ranges, "key long, start long, stop long")
    assert_same_rows(
        join_ranges(facts_df, ranges_df, ["key"], "ts", F.col("start"), F.col("stop")),
        expected,
    )
    assert join_ranges(
        facts_df, ranges_df.limit(0), ["key"], "ts", F.col("start"), F.col("stop")
    ).isEmpty()


def test_range_join_limits_candidate_pairs_despite_open_ended_range(spark, monkeypatch):
    days = spark.range(3000).selectExpr("1 AS key", "id * 86400 AS day")
    ranges = spark.range(3000).selectExpr(
        "1 AS key", "id * 86400 AS start", "if(id = 0, NULL, start + 86400) AS stop"
    )
    candidate_dfs = []
    monkeypatch.setattr(
        joins,
        "join_lookup",
        lambda *args: candidate_dfs.append(join_lookup(*args)) or candidate_dfs[0],
    )
    match_count = join_ranges(
        days, ranges, ["key"], "day", F.col("start"), F.col("stop")
    ).count()
    assert (
        match_count == 3000 + 2 * 2998 + 1
        and candidate_dfs[0].count() < 2 * match_count
    )


@pytest.mark.parametrize("width", [7200, 50_000, 200_000])
def test_failure_episodes_merge_across_days_but_not_across_gaps(spark, width):
    history = Random(width).choices(["bogus", "secure", None], [12, 1, 1], k=300)
    rows = [
        (1, "4", "a", index * width, width, state)
        for index, state in enumerate(history)
        if state
    ]
    schema = (
        "zone_id long, target string, vp string, bucket long, width long, state string"
    )
    states = spark.createDataFrame(rows, schema)
    runs = (
        list(indices)
        for state, indices in groupby(range(300), history.__getitem__)
        if state == "bogus"
    )
    state_at = dict(enumerate(history)).get
    expected = [
        (
            1,
            "4",
            "a",
            r[0] * width,
            (r[-1] + 1) * width,
            len(r),
            state_at(r[0] - 1),
            state_at(r[-1] + 1),
        )
        for r in runs
    ]
    assert_same_rows(find_failure_episodes(states), expected)


def test_overlapping_commands_do_not_duplicate_observations(spark):
    key_exprs = ["1L AS zone_id", "'trustchain' AS analysis"]
    requests = spark.range(300).selectExpr(
        *key_exprs, "id AS command_id", "id * 7 AS from_ts", "id * 7 + 8400 AS to_ts"
    )
    observations = spark.range(-50, 12_000).selectExpr(
        *key_exprs, "7200L AS width", "id AS ts", "'1_a' AS vp"
    )
    sliced_df = RequestSlices(requests, observations).locate(observations)
    assert sorted(row.ts for row in sliced_df.collect()) == list(range(299 * 7 + 8401))


def test_shuffled_observation_count_is_independent_of_replayed_command_count(
    no_broadcast,
):
    key_exprs = ["1L AS zone_id", "'trustchain' AS analysis"]
    observations = no_broadcast.range(6000).selectExpr(
        *(
            *key_exprs,
            "7200L AS width",
            "2100 + id AS ts",
            "string(id % 1500) AS vp",
            "'4' AS target",
        ),
        *(
            "'valid' AS query_type",
            "'NOERROR' AS return_code",
            "id % 300 AS first_turn",
            "9999L AS last_turn",
        ),
    )

    def count_shuffled_observations(num_commands: int) -> int:
        requests = no_broadcast.range(num_commands).selectExpr(
            *key_exprs,
            "id AS command_id",
            "300 - id AS turn",
            "id * 7 AS from_ts",
            "id * 7 + 8400 AS to_ts",
        )
        states = compute_requested_states(
            RequestSlices(requests, observations, by_turn=True), observations
        )
        return count_shuffled_rows(states.groupBy("state").count(), "vp:")

    assert 0 < count_shuffled_observations(300) == count_shuffled_observations(1)


@pytest.mark.parametrize(
    "named", [5000, 0], ids=["straggler named", "too many to name"]
)
def test_fetch_skips_historical_rows_despite_stale_measurement(
    no_broadcast, tmp_path, monkeypatch, named
):
    rows = [
        (msm_id, 1, day * 86400, None, "r", None, {"abuf": "AAAA"})
        for day in range(100)
        for msm_id in (1, 2)
    ]
    results = Workspace(
        no_broadcast, write_tables(tmp_path, raw_results=rows[:6] + rows[7::2])
    ).input("raw_results")
    watermarks = no_broadcast.createDataFrame(
        [(1, 2 * 86400), (2, 98 * 86400)], "msm_id long, mark long"
    )
    monkeypatch.setattr(fetching, "_NAMED_STRAGGLERS", named)
    due_df = fetching.filter_due_results(
        results, watermarks.withColumn("fetch_from", F.col("mark") - 300), 99 * 86400
    )
    plan = get_query_plan(due_df)
    (pushed,) = [
        line
        for line in plan.splitlines()
        if line.startswith("PushedFilters") and "(timestamp" in line
    ]
    assert (
        f"GreaterThanOrEqual(timestamp,{(98 if named else 2) * 86400 - 300})" in pushed
    )
    assert count_shuffled_rows(due_df, "abuf") == due_df.count() == 3


def test_jobs_without_sql_accept_empty_tables(spark, pool, empty_dir):
    names = sorted(JOBS.keys() - list_definition_names())
    results = pool.map(lambda name: JOBS[name](spark, empty_dir).collect(), names)
    assert dict(zip(names, results, strict=True)) == {name: [] for name in names}
