"""Test that broadcast size and per-task memory stay bounded at any file compression ratio. All data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyturn import partitioning
from keyturn.catalog import discover_jobs
from keyturn.joins import join_lookup
from keyturn.operators import fetching, marks, replay, sketches, trust
from keyturn.operators.observations import (
    get_bucketed_observations,
    get_first_last_observations,
    get_usable_observations,
)
from keyturn.operators.responses import enrich_results
from keyturn.operators.slices import RequestSlices
from keyturn.sources.dated_tables import null_safe_anti_join
from keyturn.sources.filesystem import estimate_input_bytes
from keyturn.sources.observation_table import ObservationTable
from keyturn.sources.schemas import OBSERVATION_SCHEMA
from keyturn.sources.scratch import materialize
from keyturn.streaming.keys import KeySightingsView
from keyturn.workspace import Workspace
from tests.support import (
    assert_same_rows,
    get_executed_plan_nodes,
    count_broadcast_rows,
    count_shuffled_rows,
    run_reference_sql,
)

MEASUREMENT_TYPE_EXPRS = [
    "'trustchain' AS monitoring_goal",
    "'valid' AS query_type",
    "'4' AS target",
]
ANALYSIS_EXPRS = ["1L AS zone_id", "'trustchain' AS analysis"]
FIXED_PARTITION_JOBS = [
    "rollover_schedule",
    "publication_lag",
    "key_regressions",
    "vps_per_key",
    "scan_observations",
    "load_observations",
]


@pytest.fixture(scope="module")
def tight(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    return session


@pytest.fixture(scope="module")
def registry(tight):
    """Return measurements that fit the broadcast threshold on disk but far exceed it in memory."""
    time_exprs = [
        "7200L AS width",
        "-1L AS started",
        "400L AS mark",
        "100L AS fetch_from",
    ]
    zone_exprs = ["id DIV 10 AS zone_id", "'trustchain' AS analysis"]
    return materialize(
        tight.range(30_000).selectExpr(
            "id AS msm_id", *MEASUREMENT_TYPE_EXPRS, *zone_exprs, *time_exprs
        )
    )


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the size threshold so that a few kilobytes count as a large table and get 12 partitions."""
    monkeypatch.setattr(partitioning, "_FILE_BYTES_PER_TASK", 64)
    monkeypatch.setattr(partitioning, "_UNSORTED_PARTITIONS", 12)


def get_fixed_partition_counts(df) -> list[int]:
    """Execute ``df`` and return the partition count of each shuffle that AQE cannot coalesce."""
    shuffles = (
        node for node in get_executed_plan_nodes(df) if node.nodeName() == "Exchange"
    )
    return [
        node.numPartitions()
        for node in shuffles
        if node.shuffleOrigin().toString() == "REPARTITION_BY_NUM"
    ]


def count_rows_per_file(df) -> list[int]:
    return [row[1] for row in df.groupBy(F.input_file_name()).count().collect()]


def stored_rows(spark, n_rows: int, msm_id_expr: str = "id % 50"):
    payload_exprs = [
        f"int(NULL) AS {name}" for name in ("algorithm", "protocol", "flags", "key_tag")
    ]
    exprs = [
        f"{msm_id_expr} AS msm_id",
        *MEASUREMENT_TYPE_EXPRS,
        "id AS ts",
        "string(id % 7) AS vp",
        *payload_exprs,
        "'NOERROR' AS return_code",
    ]
    return spark.range(10**6).filter(f"id < {n_rows}").selectExpr(*exprs)


def test_merge_stats_do_not_broadcast_salted_rows(tight, registry):
    df = stored_rows(tight, 200, "3L")
    stats_df = fetching.compute_merge_stats(registry, df, df, df, 1000)
    assert count_broadcast_rows(stats_df, "salt") == 0
    assert_same_rows(
        [row for row in stats_df.collect() if row.total_rows],
        [(3, 0, 200, 200, 200, 100, 400)],
    )


def test_small_lookup_is_broadcast_without_salt_replication(tight, registry):
    joined_df = join_lookup(
        stored_rows(tight, 200), registry.filter("msm_id < 5000"), ["msm_id"], ["vp"]
    )
    assert count_broadcast_rows(joined_df, "fetch_from") == 5000


def test_anti_join_does_not_broadcast_highly_compressed_table(tight, registry):
    new_df = null_safe_anti_join(
        stored_rows(tight, 200, "id - 1"), registry, ["msm_id"]
    )
    assert count_broadcast_rows(new_df, "msm_id") == 0 and [
        row.msm_id for row in new_df.collect()
    ] == [-1]


def test_segments_of_many_commands_are_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "450k")
    requests_df = session.range(40_000).selectExpr(
        *ANALYSIS_EXPRS, "id AS command_id", "id AS from_ts", "id AS to_ts"
    )
    df = stored_rows(session, 41).selectExpr(
        *ANALYSIS_EXPRS, "7200L AS width", "ts * 1000 AS ts", "vp"
    )
    segmented_df = RequestSlices(requests_df, df).locate(df)
    assert count_broadcast_rows(segmented_df, "salt") == 0
    assert sorted(row.segment for row in segmented_df.collect()) == list(
        range(0, 40_000, 1000)
    )


def test_histories_are_partitioned_by_input_size(spark, small_tasks):
    requests_df = spark.range(1).selectExpr(
        *ANALYSIS_EXPRS, "id AS command_id", "0L AS from_ts", "99L AS to_ts"
    )
    df = stored_rows(spark, 200).selectExpr(
        *ANALYSIS_EXPRS, "7200L AS width", "target", "ts", "vp"
    )
    histories_df = (
        RequestSlices(requests_df, df)
        .histories(df, ["target"], F.lit(1))
        .select("vp", "step", F.size("history"))
    )
    assert get_fixed_partition_counts(histories_df) == [12]
    assert_same_rows(
        histories_df, [(str(vp), step, 1) for vp in range(7) for step in (-7200, 0)]
    )


def test_derive_fetches_does_not_broadcast_salted_rows(tight, registry):
    requests_df = stored_rows(tight, 2).selectExpr(
        *ANALYSIS_EXPRS, "ts AS turn", "ts * 1000 AS to_ts"
    )
    fetches_df = replay.derive_fetches(
        requests_df.withColumn("zone_id", F.col("turn")), registry
    )
    assert count_broadcast_rows(fetches_df, "salt") == 0
    assert_same_rows(fetches_df, [(msm_id, 1, 1000) for msm_id in range(10, 20)])


def test_file_marks_preaggregate_by_file_and_measurement_before_joining_large_registry(
    tight, registry, monkeypatch
):
    join_input_counts = []

    def spy_join_lookup(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return join_lookup(df, *args, **kwargs)

    monkeypatch.setattr(marks, "join_lookup", spy_join_lookup)
    stored_df = stored_rows(tight, 5000).withColumns(
        {"file": F.lit("a"), "inherited": F.lit(True)}
    )
    file_marks_df = marks.file_marks(
        stored_df, registry.withColumn("ts", F.lit(0).cast("long"))
    )
    assert_same_rows(
        file_marks_df.select("msm_id", "last_ts", "n_since"),
        [(n, 4950 + n, 100) for n in range(50)],
    )
    assert join_input_counts == [50]


def test_counts_rows_since_registration_before_within_or_after_file_without_shuffling_them(
    tight, registry
):
    df = stored_rows(tight, 3000, "id % 50 - 1")
    stored_df = df.withColumns(
        {"file": F.expr("string(ts DIV 1000)"), "inherited": F.lit(True)}
    )
    measurements_df = registry.withColumn("ts", F.col("msm_id") * 101)
    file_marks_df = marks.file_marks(stored_df, measurements_df)
    assert count_shuffled_rows(file_marks_df, ",ts:") == 0
    high_water_marks_df = marks.aggregate_high_water_marks(
        measurements_df,
        marks.get_marks_since_registration(file_marks_df, measurements_df),
    ).filter("msm_id < 49")
    expected_ts = {
        n: [ts for ts in range(n + 1, 3000, 50) if ts >= n * 101] for n in range(49)
    }
    assert_same_rows(
        high_water_marks_df,
        [
            (n, max(timestamps, default=None), len(timestamps))
            for n, timestamps in expected_ts.items()
        ],
    )


@pytest.mark.parametrize("name", FIXED_PARTITION_JOBS)
def test_job_repartitions_large_input_and_matches_reference(
    spark, odd_dir, small_tasks, name
):
    result_df = discover_jobs()[name](spark, odd_dir)
    assert 12 in get_fixed_partition_counts(result_df)
    assert_same_rows(result_df, run_reference_sql(name, odd_dir))


def test_large_single_day_batch_is_deduplicated_and_written_by_many_tasks(
    spark, work_dir, small_tasks
):
    table = ObservationTable(spark, work_dir)
    df = stored_rows(spark, 6000).to(OBSERVATION_SCHEMA)
    table.add(df.filter("ts < 1200"))
    rows_per_file = count_rows_per_file(table.add(df.union(df)))
    assert sum(rows_per_file) == 4800 and max(rows_per_file) < 4800 / 6
    assert_same_rows(table.read_bucketed().drop("salt"), df)


def test_batch_too_large_to_broadcast_finds_duplicates_without_shuffling_table(
    spark, work_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = ObservationTable(session, work_dir)
    df = stored_rows(session, 30_000).to(OBSERVATION_SCHEMA)
    table.add(df.filter("ts < 27000"))
    batch_df = df.filter("ts % 9 = 0")
    candidates_df = table.possible_copies(batch_df, table.date_folders())
    assert (
        count_shuffled_rows(candidates_df, "vp:") == 0
        and 3000 <= candidates_df.count() < 3500
    )
    assert_same_rows(table.add(batch_df), batch_df.filter("ts >= 27000"))


def test_daily_summary_deduplication_is_partitioned_by_input_size(
    spark, odd_dir, small_tasks
):
    workspace = Workspace(spark, odd_dir)
    summaries_df = sketches.build_daily_vp_sketches(
        workspace.each_once(workspace.observations())
    )
    assert get_fixed_partition_counts(summaries_df) == [12]
    assert sum(row.observations for row in summaries_df.collect()) == len(
        run_reference_sql("load_observations", odd_dir)
    )


def test_enrich_results_does_not_broadcast_large_registry(tight, registry):
    results_df = stored_rows(tight, 20, "id - 1").selectExpr(
        "msm_id", "ts AS timestamp", "7L AS prb_id"
    )
    enriched_df = enrich_results(results_df, registry, keep_unregistered=True).select(
        "msm_id", "zone_id"
    )
    assert count_broadcast_rows(enriched_df, "zone_id") == 0
    assert_same_rows(enriched_df, [(-1, None), *((n, n // 10) for n in range(19))])


def test_usable_observations_do_not_sort_or_broadcast_large_registry(tight, registry):
    excluded_df = tight.range(1).selectExpr("id AS zone_id", "'0' AS vp")
    usable_df = get_usable_observations(stored_rows(tight, 50), registry, excluded_df)
    assert count_broadcast_rows(usable_df, "fetch_from") == 0
    assert "Sort" not in [
        node.nodeName() for node in get_executed_plan_nodes(usable_df)
    ]
    assert sorted(row.ts for row in usable_df.collect()) == [
        ts for ts in range(50) if ts not in (0, 7)
    ]


def test_bucketing_observations_does_not_broadcast_salted_rows(tight, registry):
    excluded_df = tight.range(1).selectExpr("id AS zone_id", "'other' AS vp")
    counts_df = (
        get_bucketed_observations(stored_rows(tight, 7300), registry, excluded_df)
        .groupBy("bucket")
        .count()
    )
    assert count_broadcast_rows(counts_df, "salt") == 0
    assert_same_rows(counts_df, [(0, 7200), (7200, 100)])


def test_results_fan_out_to_many_commands_without_broadcasting_them(tight):
    requests_df = tight.range(5000).selectExpr(
        *ANALYSIS_EXPRS, "id AS command_id", "0L AS from_ts", "id AS to_ts"
    )
    summary_df = stored_rows(tight, 1).selectExpr(
        *ANALYSIS_EXPRS, "7200L AS width", "ts", "3L AS vps"
    )
    slices = RequestSlices(requests_df, summary_df)
    results_df = slices.hand_out(slices.assign(summary_df, "ts")).select(
        "command_id", "vps"
    )
    assert count_broadcast_rows(results_df, "slice_stop") == 0
    assert_same_rows(results_df, [(command_id, 3) for command_id in range(5000)])


def test_request_ranges_shuffle_each_observation_only_once(spark, odd_dir, small_tasks):
    result_df = discover_jobs()["request_ranges"](spark, odd_dir)
    assert (
        count_shuffled_rows(result_df, "vp:")
        <= Workspace(spark, odd_dir).observations().count()
    )
    assert_same_rows(result_df, run_reference_sql("request_ranges", odd_dir))


def test_partition_count_scales_with_input_size(spark, small_tasks, monkeypatch):
    monkeypatch.setattr(partitioning, "_MOST_FILE_BYTES_PER_TASK", 800)
    assert [
        partitioning.estimate_partition_count(spark.range(n_rows))
        for n_rows in (1000, 2000, 12_000)
    ] == [12, 20, 120]


def test_daily_summaries_sketch_each_vp_once_per_day(spark):
    summaries_df = sketches.build_daily_vp_sketches(
        stored_rows(spark, 5000).selectExpr("1L AS zone_id", "ts", "vp")
    )
    estimates_df = summaries_df.select(
        "observations", F.theta_sketch_estimate("sketch")
    )
    agg_nodes = (
        node
        for node in get_executed_plan_nodes(estimates_df)
        if node.nodeName() == "HashAggregate"
    )
    assert [node.metrics().apply("numOutputRows").value() for node in agg_nodes] == [
        7,
        7,
    ]
    assert_same_rows(estimates_df, [(5000, 7)])


def test_sparse_batch_has_few_duplicate_candidates_in_large_table(
    spark, work_dir, small_tasks
):
    table = ObservationTable(spark, work_dir)
    df = materialize(stored_rows(spark, 30_000).to(OBSERVATION_SCHEMA))
    table.add(df.filter("ts < 27000"))
    batch_df = df.filter("ts % 7 = 0")
    assert 3858 <= table.possible_copies(batch_df, table.date_folders()).count() < 4200
    assert_same_rows(table.add(batch_df), batch_df.filter("ts >= 27000"))


def test_key_sightings_sort_is_partitioned_by_input_size(spark, odd_dir, small_tasks):
    workspace = Workspace(spark, odd_dir)
    view = KeySightingsView(workspace)
    assert get_fixed_partition_counts(
        view.prepare(workspace.input("measurement_data"))
    ) == [12]
    assert_same_rows(view.run(), run_reference_sql("stream_key_sightings", odd_dir))


def test_trust_vp_classification_is_partitioned_by_input_size(
    spark, odd_dir, small_tasks
):
    report_df = trust.build_trust_report(
        trust.compute_totals_with_sufficiency_mask(
            Workspace(spark, odd_dir).bucketed("trustchain")
        )
    )
    assert get_fixed_partition_counts(report_df) == [12]
    assert_same_rows(report_df, run_reference_sql("trust_chain", odd_dir))


def test_publication_lag_per_second_shuffles_cannot_be_coalesced(
    spark, odd_dir, small_tasks
):
    result_df = discover_jobs()["publication_lag"](spark, odd_dir)
    shuffles = (
        node
        for node in get_executed_plan_nodes(result_df)
        if node.nodeName() == "Exchange"
    )
    per_day_partitions, *per_second_partitions = (
        node.numPartitions()
        for node in shuffles
        if "target" in node.schema().catalogString()
    )
    assert (per_day_partitions, per_second_partitions) == (8, [12, 12])
    assert_same_rows(result_df, run_reference_sql("publication_lag", odd_dir))


@pytest.mark.parametrize(("measurements", "shuffles"), [(4000, []), (30_000, [12])])
def test_first_last_observations_avoid_per_vp_hash_aggregation_in_scan_stage(
    tight, registry, small_tasks, measurements, shuffles
):
    excluded_df = tight.range(1).selectExpr("id AS zone_id", "'0' AS vp")
    first_last_df = get_first_last_observations(
        stored_rows(tight, 500, "3L"),
        registry.filter(f"msm_id < {measurements}"),
        excluded_df,
    )
    ts_range_df = first_last_df.agg(F.min("ts"), F.max("ts"))
    assert get_fixed_partition_counts(ts_range_df) == shuffles and bool(
        count_shuffled_rows(ts_range_df, "vp:")
    ) == bool(shuffles)
    assert_same_rows(ts_range_df, [(1, 499)])


def test_bucketed_table_classification_is_partitioned_by_input_size(
    spark, work_dir, small_tasks
):
    table = ObservationTable(spark, work_dir)
    table.add(stored_rows(spark, 700).to(OBSERVATION_SCHEMA))
    bucketed_df = table.read_bucketed()
    counts_df = trust.count_outcomes(
        bucketed_df.withColumn("bucket", F.col("ts") - F.col("ts") % 7200), []
    )
    assert get_fixed_partition_counts(counts_df) == [12]
    assert_same_rows(
        counts_df.select("vp", "valid_noerror"), [(str(vp), 100) for vp in range(7)]
    )

    table.add(stored_rows(spark, 1400).to(OBSERVATION_SCHEMA))
    assert (
        estimate_input_bytes(bucketed_df)
        < estimate_input_bytes(table.read_bucketed())
        == estimate_input_bytes(table.read())
    )
