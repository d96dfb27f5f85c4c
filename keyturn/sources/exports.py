"""Outputs for downstream consumers: sorted exports, reports and JSON documents."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyturn.joins import join_lookup
from keyturn.sources.tables import IDS_PER_BLOCK, ResultTable, partition_by_id_block


def with_group_row_numbers(
    df: DataFrame, group_col: str, sort_cols: Sequence[str]
) -> DataFrame:
    """Add ``seq``, a 1-based row number per group, to Parquet data sorted by ``group_col`` and ``sort_cols``.

    A window partitioned by group would sort the largest group in a single task. The files are already sorted, so
    a row's number is derived from its index within its file plus the group's row count in all preceding files.
    """
    indexed_df = df.select("*", "_metadata.file_name", "_metadata.row_index")
    sizes_df = indexed_df.groupBy(group_col, "file_name").agg(
        F.min("row_index").alias("first_index"), F.count("*").alias("size")
    )
    # Order files by their first row, since computing the minimum row per group would sort all rows again.
    first_rows_df = indexed_df.filter("row_index = 0").select(
        "file_name", F.struct(group_col, *sort_cols).alias("first_row")
    )
    segments_df = join_lookup(sizes_df, first_rows_df, ["file_name"], [group_col])
    running_total = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("first_row")
    )
    offsets_df = segments_df.select(
        group_col,
        "file_name",
        (running_total - F.col("size") - F.col("first_index")).alias("shift"),
    )
    return join_lookup(
        indexed_df, offsets_df, [group_col, "file_name"], ["row_index"]
    ).select(*df.columns, (F.col("row_index") + F.col("shift") + 1).alias("seq"))


class ReportTable(ResultTable):
    """A table of per-zone or per-command reports, each of which can be read and overwritten independently.

    The first of ``sort_cols`` is the ID of the report's owner (a zone or command). Data is partitioned by blocks of
    those IDs and sorted by ``sort_cols``, so reading one report scans a single partition and skips most of its data.
    ``extra_partition_cols`` lists additional low-cardinality columns to partition by.
    """

    BLOCK_PARTS = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sort_cols: Sequence[str],
        extra_partition_cols: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, None, **partition_by_id_block(sort_cols[0]))
        self.owner = sort_cols[0]
        self.order = list(sort_cols)
        self.split_by = list(extra_partition_cols)
        # Store the schema separately, since an empty report has no data file to infer it from.
        self._schema_file = self._at("_schema.json")

    def publish(
        self, df: DataFrame, owner_id: int | None = None, record_type: str | None = None
    ) -> DataFrame:
        """Overwrite reports with ``df``. If ``owner_id`` or ``record_type`` is set, only matching rows are replaced."""
        self._declare(df)
        overwrite_filter = (
            F.lit(True) if record_type is None else F.col("query_type") == record_type
        )
        overwrite_filter &= (
            F.lit(True) if owner_id is None else F.col(self.owner) == owner_id
        )
        self.revise(
            self._block_of(owner_id),
            lambda existing_df: df.unionByName(existing_df.filter(~overwrite_filter)),
        )
        return self.reports(owner_id).filter(overwrite_filter)

    def extend(self, df: DataFrame) -> None:
        """Upsert by owner ID, replacing the reports of every owner present in ``df``."""
        self._declare(df)
        self.upsert(df, df.select(self.owner).distinct())

    def reports(self, owner_id: int | None = None) -> DataFrame:
        """Read all current reports, or only those of one zone or command."""
        if not self._schema_file.exists():
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        self.schema = self.schema or StructType.fromJson(
            json.loads(self._schema_file.read_text())
        )
        df = self.read(self._block_of(owner_id)).select(self.schema.names)
        return df if owner_id is None else df.filter(F.col(self.owner) == owner_id)

    def _declare(self, df: DataFrame) -> None:
        self.schema = df.schema
        if not self._schema_file.exists():
            self._schema_file.write_text(df.schema.json())

    @staticmethod
    def _block_of(owner_id: int | None) -> Collection[str] | None:
        return None if owner_id is None else [str(owner_id - owner_id % IDS_PER_BLOCK)]

    def _arrange(self, df: DataFrame) -> DataFrame:
        salted_df = df.withColumn(
            "part", F.pmod(F.hash(*self.order), F.lit(self.BLOCK_PARTS))
        )
        rebalanced_df = salted_df.hint("rebalance", "block", "part").drop("part")
        return rebalanced_df.sortWithinPartitions(
            "block", "batch", *self.split_by, *self.order
        )

    def _save(self, df: DataFrame) -> None:
        self._writer(df, *self.split_by).parquet(self.path)


class DocumentTable(ReportTable):
    """A report table stored as JSON Lines.

    The ``doc`` column contains serialized JSON and is embedded verbatim. The other columns are written
    alongside it as top-level metadata fields: ``{"zone_id":1,"bucket":0,"doc":{...}}``.
    """

    file_format = "json"

    def _save(self, df: DataFrame) -> None:
        metadata_json = F.to_json(
            F.struct(*(name for name in self.schema.names if name != "doc"))
        )
        json_line = F.concat(
            F.left(metadata_json, F.length(metadata_json) - 1),
            F.lit(',"doc":'),
            "doc",
            F.lit("}"),
        )
        self._writer(df.select("block", "batch", json_line)).text(self.path)
