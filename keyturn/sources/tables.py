"""Hive-style Parquet tables with idempotent writes keyed by batch, so retrying after a crash adds no duplicates.

Each write has its own directories, ``<partition>=<value>/batch=<label>``, each committed by an atomic rename.
A retry keeps the directories that the first attempt committed and writes the rest. There is no transaction log:
reading or writing a partition touches only that partition. A table supports one writer at a time.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyturn.functions.times import bucket_start, utc_date
from keyturn.sources.filesystem import HadoopPath
from keyturn.sources.schemas import TEXT, build_schema

log = logging.getLogger(__name__)

# Number of consecutive IDs per partition. One partition per ID would create millions of small files.
IDS_PER_BLOCK = 1000


def partition_by_date(time_col: str) -> dict[str, Column]:
    """Return a partition spec for the UTC date of an epoch-seconds column."""
    return {"utc_date": utc_date(F.col(time_col))}


def partition_by_id_block(id_col: str) -> dict[str, Column]:
    """Return a partition spec that groups an ID column into blocks of ``IDS_PER_BLOCK``."""
    return {"block": bucket_start(F.col(id_col), IDS_PER_BLOCK)}


def partition_glob(values: Collection[str] | None) -> str:
    """Return a glob pattern matching the given partition values, or all values if ``None``."""
    return "*" if values is None else f"{{{','.join(values)}}}"


class TableDirectory:
    """A table's root directory, with helpers to list and read its subdirectories."""

    file_format = "parquet"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        **partitions: Column,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partitions = partitions
        self._own_versions: dict[str, list[str]] = defaultdict(list)

    def exists(self) -> bool:
        return self._at("").exists()

    def folders(self, pattern: str) -> list[str]:
        """List the subdirectories that match a glob pattern."""
        return self._at("").matches(pattern)

    def scan(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given subdirectories, appending the partition columns and ``batch`` as strings."""
        schema = schema or self.schema
        schema = schema and build_schema(
            schema, **dict.fromkeys([*self.partitions, "batch"], TEXT)
        )
        if folders:
            paths = [f"{self.path}/{folder}" for folder in folders]
            return self.spark.read.load(
                paths, self.file_format, schema, basePath=self.path
            )
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def rows_in(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        return self.scan(folders, schema).drop(*self.partitions, "batch")

    def _at(self, folder: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{folder}")

    def _wrote_version(self, folder: str) -> None:
        """Record a new partition version and delete older ones written by this instance.

        The latest two are retained because readers may still be using them.
        """
        version_folders = self._own_versions[folder.rpartition("batch=")[0]]
        version_folders.append(folder)
        if len(version_folders) > 2:
            self._at(version_folders.pop(0)).delete()


class AppendOnlyTable(TableDirectory):
    """An unpartitioned table appended to one batch at a time. If no schema is given, it is inferred from the files."""

    def batches(self) -> list[str]:
        return [folder.removeprefix("batch=") for folder in self.folders("batch=*")]

    def read(self) -> DataFrame:
        return self.rows_in(self.folders("batch=*"))

    def append(self, df: DataFrame, label: str | int | None = None) -> DataFrame:
        """Append ``df`` unless a batch with this label already exists, and return the stored batch."""
        folder = self.folder_of(df, label).removeprefix(f"{self.path}/")
        return self.rows_in([folder], df.schema)

    def folder_of(self, df: DataFrame, label: str | int | None = None) -> str:
        """Like ``append``, but return the path of the batch."""
        folder = self._at(f"batch={label or uuid.uuid4().hex}")
        if not folder.exists():
            staging_dir = self._at(f"_draft-{uuid.uuid4().hex}")
            self._save(df, staging_dir.text)
            staging_dir.rename(folder)
            log.info("wrote %s", folder.text)
        return folder.text

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)


class SnapshotTable(AppendOnlyTable):
    """A table that is fully replaced on each write. The highest-numbered batch is the current snapshot."""

    @property
    def version(self) -> int:
        """The current batch number, or 0 if the table has never been written."""
        return max(map(int, self.batches()), default=0)

    def read(self) -> DataFrame:
        return self.rows_in(self.folders(f"batch={self.version}"))

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as ``version`` (by default the next one) unless it exists, and return the stored snapshot."""
        current_version = self.version
        stored_df = self.append(df, version := version or current_version + 1)
        if version > current_version:
            self._wrote_version(f"batch={version}")
        return stored_df


class PartitionedTable(TableDirectory):
    """A table written with dynamic partition overwrite, which stages each directory and then renames it."""

    def values_of(self, df: DataFrame) -> dict[str, set[str]]:
        """Return the distinct values of each partition column in ``df``."""
        partition_rows = self._placed(df).select(*self.partitions).distinct().collect()
        return {name: {row[name] for row in partition_rows} for name in self.partitions}

    def folder_name(self) -> Column:
        """Return an expression for the subdirectory of each row returned by ``scan``."""
        return F.concat_ws(
            "/",
            *(
                F.concat(F.lit(f"{name}="), name)
                for name in (*self.partitions, "batch")
            ),
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: expr.cast("string") for name, expr in self.partitions.items()}
        )

    def _write(
        self, df: DataFrame, label: str | int, committed_folders: Collection[str] = ()
    ) -> None:
        """Write a batch, skipping rows that belong to ``committed_folders``."""
        batch_df = self._placed(df).withColumn("batch", F.lit(str(label)))
        self._save(
            self._arrange(
                batch_df.filter(~self.folder_name().isin(list(committed_folders)))
            )
        )
        log.info("wrote batch %s of %s", label, self.path)

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces small partitions and splits those too large for a single task.
        return df.hint("rebalance", *self.partitions)

    def _save(self, df: DataFrame) -> None:
        self._writer(df).parquet(self.path)

    def _writer(self, df: DataFrame, *extra_partition_cols: str) -> DataFrameWriter:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        return writer.partitionBy(*self.partitions, "batch", *extra_partition_cols)


class ResultTable(PartitionedTable):
    """A copy-on-write table with one partition column. Each numbered batch fully rewrites the partitions it touches.

    A partition's highest batch is its current content, so reads need no merge. Overwriting in place could lose a
    partition in a crash, and would double-count a replayed batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None,
        **partitions: Column,
    ) -> None:
        super().__init__(spark, path, schema, **partitions)
        (self.partition,) = partitions

    def parts_of(self, df: DataFrame) -> set[str]:
        return self.values_of(df)[self.partition]

    def parts_from(self, min_value: str) -> list[str]:
        """List the existing partition values that are at least ``min_value``, compared as strings."""
        return [
            value
            for folder in self.folders(f"{self.partition}=*")
            if (value := folder.partition("=")[2]) >= min_value
        ]

    def versions(
        self, partition_values: Collection[str] | None = None, up_to: float = math.inf
    ) -> dict[str, int]:
        """Return the latest batch ID, at most ``up_to``, for each given partition (by default all of them)."""
        partition_batches = (
            folder.split("/batch=")
            for folder in self.folders(
                f"{self.partition}={partition_glob(partition_values)}/batch=*"
            )
        )
        return dict(
            sorted(
                (spec.partition("=")[2], int(batch_id))
                for spec, batch_id in partition_batches
                if int(batch_id) <= up_to
            )
        )

    @property
    def version(self) -> int:
        return max(self.versions().values(), default=0)

    def read(
        self, partition_values: Collection[str] | None = None, up_to: float = math.inf
    ) -> DataFrame:
        return self.rows_in(
            [
                self._folder(*version)
                for version in self.versions(partition_values, up_to).items()
            ]
        )

    def revise(
        self,
        partition_values: Collection[str] | None,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the given partitions, or the whole table if ``None``, by applying ``transform`` to their rows.

        Output rows outside those partitions are dropped, and partitions already written by ``batch_id`` are skipped.
        ``batch_id`` defaults to the next version.
        """
        batch_id, current_versions = batch_id or self.version + 1, self.versions(
            partition_values
        )
        if max(current_versions.values(), default=0) > batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of batch {batch_id}; keep a stream's tables with its checkpoint"
            )
        committed_folders = [
            self._folder(value, batch_id)
            for value, version in current_versions.items()
            if version == batch_id
        ]
        pending_partitions = [
            value
            for value in (
                current_versions if partition_values is None else partition_values
            )
            if current_versions.get(value, 0) < batch_id
        ]
        if pending_partitions or partition_values is None:
            partition_filter = (
                F.lit(True)
                if partition_values is None
                else self.partitions[self.partition]
                .cast("string")
                .isin(pending_partitions)
            )
            self._write(
                transform(self.read(pending_partitions))
                .select(self.schema.names)
                .filter(partition_filter),
                batch_id,
                committed_folders,
            )
        for value in pending_partitions:
            # Spark does not create a directory for a partition that has become empty.
            self._at(self._folder(value, batch_id)).make_folder()
            self._wrote_version(self._folder(value, batch_id))

    def upsert(
        self, df: DataFrame, keys_df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace the rows that match ``keys_df`` on all of its columns with the rows of ``df``."""

        def merge(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(keys_df, keys_df.columns, "left_anti").unionByName(
                df.select(existing_df.columns)
            )

        self.revise(self.parts_of(keys_df), merge, batch_id)

    def _folder(self, partition_value: str, batch_id: int) -> str:
        return f"{self.partition}={partition_value}/batch={batch_id}"
