"""Materialize intermediate results to shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from keyturn.session import is_local
from keyturn.sources.filesystem import HadoopPath

_scoped_paths: ContextVar[list[HadoopPath] | None] = ContextVar(
    "made_in_block", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, HadoopPath] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyturn-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/keyturn/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet once and read it back, using ``spark`` if given or else its own session.

    This truncates the lineage of a reused result and gives the optimizer accurate size statistics, so later
    joins broadcast it exactly when it is small. The files are deleted by ``release``, at the end of the
    enclosing ``scratch_block``, or otherwise when the application exits.
    """
    if df in _materialized_paths:
        return df
    spark = spark or df.sparkSession
    path = make_scratch_path(spark, "scratch")
    df.write.parquet(path)
    return _register_materialized(spark.read.schema(df.schema).parquet(path), path)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like ``materialize``, but bucket the result so that grouping or joining by ``key`` needs no shuffle.

    The write does not shuffle either, but each task writes one file per bucket it has rows for. Use this when each
    input partition holds only a few keys.
    """
    spark = df.sparkSession
    table_name = f"keyturn_{uuid.uuid4().hex}"
    path = make_scratch_path(spark, "scratch")
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    df.write.bucketBy(min(num_buckets, max_buckets), key).saveAsTable(
        table_name, "parquet", path=HadoopPath(spark, path).qualified()
    )
    materialized_df = spark.table(table_name)
    # Bucketing metadata can only come from the catalog. Once the plan is resolved, the entry is no longer needed.
    spark.sql(f"DROP TABLE {table_name}")
    return _register_materialized(materialized_df, path)


def _register_materialized(df: DataFrame, path: str) -> DataFrame:
    folder = HadoopPath(df.sparkSession, path)
    folder.delete_on_exit()
    if (cleanup_paths := _scoped_paths.get()) is not None:
        cleanup_paths.append(folder)
    _materialized_paths[df] = folder
    return df


def release(*dfs: DataFrame) -> None:
    """Delete the files that ``materialize`` wrote for these DataFrames. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_paths.pop(df, None):
            folder.delete()


def materialize_and_release(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize ``df``, then release ``previous_df``, the result of the previous iteration."""
    materialized_df = materialize(df)
    release(previous_df)
    return materialized_df


@contextmanager
def scratch_block() -> Iterator[None]:
    """Delete everything materialized inside the block on exit, so long-running streams do not accumulate files."""
    cleanup_paths: list[HadoopPath] = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for folder in cleanup_paths:
            folder.delete()
