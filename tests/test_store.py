"""Tests that the store minimizes scans and shuffles using bucketing, Bloom filters and per-file high-water marks."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyturn.functions import bloom
from keyturn.joins import join_lookup
from keyturn.model import MEASUREMENT_KEY
from keyturn.operators.observations import drop_excluded_vps
from keyturn.plans import ingest
from keyturn.plans.rollover import key_timeline
from keyturn.plans.visibility import vps_per_key
from keyturn.sources import dated_tables
from keyturn.sources.observation_table import NUM_BUCKETS_CONF, ObservationTable
from keyturn.sources.schemas import OBSERVATION_SCHEMA
from keyturn.workspace import Workspace
from tests.support import (
    MIDNIGHT_TS,
    make_arrow_table,
    assert_same_rows,
    crash_at_write,
    encode_base64,
    count_scanned_rows,
    count_shuffled_rows,
    corrupt_files,
    run_reference_sql,
    encode_dns_message,
    write_tables,
)

DAY_S = 86400
MEASUREMENT_SPEC = (1, "trustchain", "valid", "4")


@pytest.fixture
def no_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def observations(
    spark,
    num_rows: int,
    msm_id: str = "id % 50",
    ts: str = "id * 7919 % 86400",
    vp: str = "id",
):
    """Generate observations from SQL expressions over ``id``. By default, consecutive rows spread over a full day."""
    literals = [
        "'trustchain' AS monitoring_goal",
        "'valid' AS query_type",
        "'4' AS target",
        "'NOERROR' AS return_code",
    ]
    return (
        spark.range(num_rows)
        .selectExpr(f"{msm_id} msm_id", f"{ts} ts", f"string({vp}) vp", *literals)
        .to(OBSERVATION_SCHEMA)
    )


def test_registry_join_avoids_shuffling_store_and_spreads_skewed_measurement(
    no_broadcast, work_dir
):
    no_broadcast.conf.set(NUM_BUCKETS_CONF, "32")
    table = ObservationTable(no_broadcast, work_dir)
    df = observations(no_broadcast, 64_000, "id % 2 * id % 1000")
    for predicate in ("vp < '4'", "vp >= '4'"):
        table.add(df.filter(predicate))
    registry = df.select(MEASUREMENT_KEY).distinct().withColumn("zone_id", F.lit(1))
    joined = join_lookup(
        table.read_bucketed().drop("zone_id"), registry, MEASUREMENT_KEY, ["vp"]
    )
    assert count_shuffled_rows(joined, "vp:") == 0
    partition_sizes = [
        row[1] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) < 64_000 / 6


def test_analyses_of_imported_store_shuffle_only_exclusion_candidates(
    no_broadcast, odd_dir, work_dir
):
    workspace = Workspace(no_broadcast, odd_dir, work_dir)
    shuffled_before = count_shuffled_rows(workspace.observations(), "key_tag")
    workspace.store.import_given()
    assert (
        0
        < count_shuffled_rows(workspace.observations(), "key_tag")
        < shuffled_before / 5
    )
    for job in (vps_per_key, key_timeline):
        assert_same_rows(
            job(no_broadcast, odd_dir, work_dir=work_dir),
            run_reference_sql(job.__name__, odd_dir),
        )


@pytest.mark.parametrize(
    "most_words, passing", [(1 << 21, 3000), (4, 100_000)], ids=["roomy", "overfull"]
)
def test_exclusion_join_shuffles_only_bloom_filter_matches(
    no_broadcast, monkeypatch, most_words, passing
):
    monkeypatch.setattr(bloom, "_MOST_WORDS", most_words)
    df = no_broadcast.range(100_000).selectExpr(
        "id % 10 AS zone_id", "nullif(string(id DIV 10), '0') AS vp", "id"
    )
    exclusions = df.filter("id % 50 = 0").drop("id")
    filtered_df = drop_excluded_vps(df, exclusions.union(exclusions))
    assert 1999 <= count_shuffled_rows(filtered_df, ",id:") <= passing
    assert sorted(row.id for row in filtered_df.collect()) == [
        n for n in range(100_000) if n % 50 or not n
    ]


def test_deduplication_skips_row_groups_for_new_rows_and_detects_duplicates(
    spark, work_dir, monkeypatch
):
    monkeypatch.setitem(
        dated_tables.BLOOM_FILTER_OPTIONS, "parquet.block.row.count.limit", "1000"
    )
    table = ObservationTable(spark, work_dir)
    existing_df = observations(spark, 40_000)
    table.add(existing_df)
    new_df = observations(spark, 500, vp="-1 - id")
    assert (
        count_scanned_rows(
            table.possible_copies(new_df, table.date_folders()), "digest"
        )
        <= 2000
    )
    mixed_df = new_df.union(existing_df.filter("vp = '7'"))
    assert (
        0
        < count_scanned_rows(
            table.possible_copies(mixed_df, table.date_folders()), "digest"
        )
        <= 3000
    )
    assert_same_rows(table.add(mixed_df), new_df)


def test_few_late_rows_in_large_batch_do_not_trigger_full_day_scan(spark, work_dir):
    table = ObservationTable(spark, work_dir)
    for hour in range(4):
        table.add(observations(spark, 5000, ts=f"{hour * 3600} + id % 3600"))
    batch_df = observations(spark, 5000, ts="4 * 3600 + id % 60").union(
        observations(spark, 30, ts="id * 400", vp="-1")
    )
    assert (
        count_scanned_rows(
            table.possible_copies(batch_df, table.date_folders()), "digest"
        )
        == 0
    )
    assert_same_rows(
        table.add(batch_df.union(table.read().filter("vp = '7'"))), batch_df
    )


def test_store_sized_batch_is_deduplicated_without_collecting_it_to_driver(
    no_broadcast, work_dir, monkeypatch
):
    table = ObservationTable(no_broadcast, work_dir)
    df = observations(no_broadcast, 6 * 3600, ts="id")
    table.add(df.filter("ts < 4 * 3600"))
    batch_df = df.filter("msm_id < 25")
    original_collect = type(df).collect
    collected_rows = []
    filter_key_counts = []

    def spy_collect(self) -> list:
        collected_rows.extend(rows := original_collect(self))
        return rows

    def spy_might_contain(keys, hashed):
        filter_key_counts.append(keys.count())
        return bloom.might_contain(keys, hashed)

    with monkeypatch.context() as patch:
        patch.setattr(type(df), "collect", spy_collect)
        patch.setattr(dated_tables, "might_contain", spy_might_contain)
        candidates_df = table.possible_copies(batch_df, table.date_folders())
    # The first of the six hours falls within the oldest rows, which are looked up by digest.
    assert (len(collected_rows), filter_key_counts) == (1, [25 * 5])
    assert 7200 <= candidates_df.count() < 7600
    assert_same_rows(table.add(batch_df), batch_df.filter("ts >= 4 * 3600"))


@pytest.fixture
def growing(tmp_path):
    """Provide a function that writes a ``measurement_data`` file and returns its path and the data directory."""
    seed_dir = Path(
        write_tables(
            tmp_path / "lone",
            zones=[(1, "a.")],
            measurements=[(1, 1, *MEASUREMENT_SPEC[1:], 100, True)],
        )
    )
    data_dir = tmp_path / "data"
    (table_dir := data_dir / "measurement_data.parquet").mkdir(parents=True)
    for table_file in set(seed_dir.iterdir()) - {seed_dir / table_dir.name}:
        (data_dir / table_file.name).write_bytes(table_file.read_bytes())

    def write_file(name: str, *timestamps: int) -> tuple[Path, str]:
        rows = [
            (*MEASUREMENT_SPEC, ts, "7_r", '{"return_code": "NOERROR"}')
            for ts in timestamps
        ]
        pq.write_table(
            make_arrow_table("measurement_data", rows), table_dir / f"{name}.parquet"
        )
        return table_dir / f"{name}.parquet", str(data_dir)

    return write_file


def test_high_water_marks_and_imports_read_only_new_input_files(
    spark, growing, work_dir
):
    def run_ingest(data_dir: str) -> tuple:
        fetched = ingest.incremental_ingest(
            spark, data_dir, work_dir=work_dir
        ).collect()
        marks = ingest.high_water_marks(spark, data_dir, work_dir=work_dir).collect()
        return (
            [row.ts for row in fetched],
            marks,
            Workspace(spark, data_dir, work_dir).store.table.read().count(),
        )

    first_file, data_dir = growing("first part", 50, 100, 1000)
    assert run_ingest(data_dir) == ([], [(1, 1000, 2)], 3)
    corrupt_files([first_file])
    growing("second part", 2000)
    results = [
        (1, 7, ts, None, "r", None, {"abuf": encode_base64(encode_dns_message("a."))})
        for ts in (1699, 2000, 2001)
    ]
    pq.write_table(
        make_arrow_table("raw_results", results), f"{data_dir}/raw_results.parquet"
    )
    assert run_ingest(data_dir) == ([2001], [(1, 2001, 4)], 5)


def test_high_water_marks_update_when_file_is_rewritten_or_registration_time_changes(
    spark, growing, work_dir
):
    def compute_marks(registered_ts: int) -> list:
        registry = make_arrow_table(
            "measurements", [(1, 1, *MEASUREMENT_SPEC[1:], registered_ts, True)]
        )
        pq.write_table(registry, f"{data_dir}/measurements.parquet")
        return ingest.high_water_marks(spark, data_dir, work_dir=work_dir).collect()

    later_file, data_dir = growing("later", 500, 600)
    growing("earlier", 100, 200, 300, 900)
    assert compute_marks(100) == [(1, 900, 6)]
    corrupt_files([later_file])
    assert compute_marks(250) == [(1, 900, 4)]
    growing("earlier", 100, 300)
    assert compute_marks(250) == [(1, 600, 3)]


def test_ingest_retry_backfills_earlier_days_after_partial_write(
    spark, tmp_path, work_dir
):
    timestamps = [MIDNIGHT_TS, MIDNIGHT_TS + DAY_S, MIDNIGHT_TS + 2 * DAY_S]
    data_dir = write_tables(
        tmp_path / "data",
        zones=[(1, "a.")],
        measurements=[(1, 1, *MEASUREMENT_SPEC[1:], 0, True)],
        raw_results=[
            (
                1,
                7,
                ts,
                None,
                "r",
                None,
                {"abuf": encode_base64(encode_dns_message("a."))},
            )
            for ts in timestamps
        ],
    )
    store = Workspace(spark, data_dir, work_dir).store
    with crash_at_write(store.table.path, 2):
        ingest.incremental_ingest(spark, data_dir, work_dir=work_dir)
    assert [row.ts for row in store.fetched().collect()] == timestamps[-1:]
    ingest.incremental_ingest(spark, data_dir, work_dir=work_dir)
    assert sorted(row.ts for row in store.fetched().collect()) == timestamps
