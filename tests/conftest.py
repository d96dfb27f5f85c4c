from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from keyturn.session import build_session
from tests.odd_world import generate_edge_case_tables
from tests.support import crashes_enabled, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "8g",
        # Disable the optimizing JIT compiler: on small tables, no code runs long enough to benefit.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    with crashes_enabled():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def pool(spark):
    """Thread pool for running independent jobs concurrently, since query planning dominates on small tables."""
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def work_dir(tmp_path) -> str:
    return str(tmp_path / "work")
