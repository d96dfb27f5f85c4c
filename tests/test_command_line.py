from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from keyturn.__main__ import build_parser, main
from keyturn.catalog import discover_jobs
from keyturn.session import build_session
from tests.support import MIDNIGHT_TS, assert_same_rows, run_reference_sql


def test_every_job_is_listed_in_help_and_readme():
    usage = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [
        name
        for name in discover_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []


def test_passes_options_to_job_and_writes_output(spark, odd_dir, tmp_path):
    output = str(tmp_path / "report")
    main(["trust_chain", "--data-dir", odd_dir, "--zone-id", "2", "--output", output])
    assert_same_rows(
        spark.read.parquet(output),
        [row for row in run_reference_sql("trust_chain", odd_dir) if row.zone_id == 2],
    )


def test_streaming_job_uses_batches_option(spark, sample_dir, work_dir, capsys):
    main(
        [
            "stream_key_sightings",
            "--data-dir",
            sample_dir,
            "--batches",
            "2",
            "--work-dir",
            work_dir,
        ]
    )
    assert "first_vp" in capsys.readouterr().out
    assert (
        len(
            list(
                Path(work_dir, "stream_key_sightings/checkpoint/commits").glob("[0-9]*")
            )
        )
        == 2
    )


def test_status_command_defaults_to_last_140_minutes(
    spark, odd_dir, tmp_path, monkeypatch
):
    now = MIDNIGHT_TS + 86400 + 14_400
    output = str(tmp_path / "report")
    monkeypatch.setattr("keyturn.__main__.time", SimpleNamespace(time=lambda: now))
    main(
        [
            "propagation_status",
            "--data-dir",
            odd_dir,
            "--zone-id",
            "1",
            "--output",
            output,
        ]
    )
    buckets = [row.bucket for row in spark.read.parquet(output).collect()]
    assert buckets and now - 8400 - 1800 < min(buckets) and max(buckets) <= now


def test_invalid_argument_exits_with_error_message(spark, odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["trust_status", "--data-dir", odd_dir, "--start-date", "yesterday"])
    assert "yyyy-MM-dd HH:mm" in capsys.readouterr().err


def test_explicit_spark_config_overrides_default(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    default = spark.conf.get(config_key)
    try:
        spark.conf.set(config_key, "77m")
        assert build_session().conf.get(config_key) == "77m"
    finally:
        spark.conf.unset(config_key)
    assert build_session().conf.get(config_key) == default
