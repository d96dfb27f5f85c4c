"""Typed observations, bucketed by the registry join key so that the join does not shuffle them."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.joins import NUM_SALTS, with_stored_salt
from keyturn.model import GOALS, MEASUREMENT_KEY
from keyturn.partitioning import repartition_by_range, estimate_partition_count
from keyturn.sources.dated_tables import BLOOM_FILTER_OPTIONS, DeduplicatedTable
from keyturn.sources.filesystem import estimate_input_bytes
from keyturn.sources.schemas import (
    INT,
    OBSERVATION_SCHEMA,
    TYPED_ROW_SCHEMA,
    build_schema,
)

# Session config for the bucket count of a new table. The default is derived from the size of the first write.
NUM_BUCKETS_CONF = "spark.keyturn.store.buckets"

_STORED_SCHEMA = build_schema(OBSERVATION_SCHEMA, salt=INT, digest=INT)
_BUCKET_KEY = [*MEASUREMENT_KEY, "salt"]
_PARTITIONS_PER_STATEMENT = 500


def _bucket_count_for_size(size_bytes: int) -> int:
    """Scale the bucket count with the square root of the data size, balancing task size against small files."""
    return max(2, math.isqrt(size_bytes >> 22))


class ObservationTable(DeduplicatedTable):
    """Deduplicated observations, partitioned by ``goal``, date and batch.

    Unknown goals can be arbitrary strings, so they share a single partition value.

    Rows are bucketed by measurement and a ``salt`` derived from the VP, which spreads a skewed measurement over many
    buckets. Spark only reads bucketing metadata from its catalog, so the directory is registered as an external table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        goal_partition = F.expr(
            f"if(monitoring_goal IN {GOALS}, monitoring_goal, 'other')"
        )
        super().__init__(
            spark,
            path,
            OBSERVATION_SCHEMA,
            "vp",
            TYPED_ROW_SCHEMA.names,
            goal=goal_partition,
        )

    def read_bucketed(self, **partition_filters: Sequence[str]) -> DataFrame:
        """Like ``read``, but include the ``salt`` that lets ``join_lookup`` join to measurements without a shuffle.

        Fall back to a plain read if the table has far too few buckets for its size, since a shuffle is then cheaper
        than the lost parallelism.
        """
        df = self.read(**partition_filters)
        folders = self.batch_folders(**partition_filters)
        if not folders or 4 * self._buckets() < _bucket_count_for_size(
            estimate_input_bytes(df)
        ):
            return df
        table_name = self._in_catalog(
            uuid.uuid5(uuid.NAMESPACE_URL, f"{self.path}#{self._buckets()}")
        )
        partition_specs = [
            "PARTITION ({}')".format(folder.replace("=", "='").replace("/", "', "))
            for folder in folders
        ]
        for offset in range(0, len(partition_specs), _PARTITIONS_PER_STATEMENT):
            specs_sql = " ".join(
                partition_specs[offset : offset + _PARTITIONS_PER_STATEMENT]
            )
            self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {specs_sql}")
        # The catalog has no size statistics until ANALYZE runs, and later shuffles derive partition counts from them.
        self.spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS NOSCAN")
        table_df = self.spark.table(table_name)
        # Filter on the current batches so that partitions registered later do not change the result.
        for column, values in (
            partition_filters
            | {"batch": {folder.rpartition("=")[2] for folder in folders}}
        ).items():
            table_df = table_df.filter(f"{column} IN ({', '.join(map(repr, values))})")
        return with_stored_salt(
            table_df.select(*OBSERVATION_SCHEMA.names, "salt"), self._salts()
        )

    def _buckets(self) -> int:
        return int(self._at("_buckets").read_text())

    def _salts(self) -> int:
        return max(NUM_SALTS, self._buckets() // NUM_SALTS)

    def _in_catalog(self, table_id: uuid.UUID) -> str:
        table_name = f"keyturn_{table_id.hex}"
        options = BLOOM_FILTER_OPTIONS | {"partitionOverwriteMode": "dynamic"}
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({_STORED_SCHEMA.toDDL()}, goal string, utc_date string, batch string)
            USING parquet OPTIONS ({", ".join(f"{key!r} {value!r}" for key, value in options.items())})
            PARTITIONED BY (goal, utc_date, batch)
            CLUSTERED BY ({", ".join(_BUCKET_KEY)}) SORTED BY ({", ".join(self.order)}) INTO {self._buckets()} BUCKETS
            LOCATION {self._at("").qualified()!r}
        """)
        return table_name

    def _write(
        self, df: DataFrame, label: str | int, committed_folders: Sequence[str] = ()
    ) -> None:
        if not (buckets_file := self._at("_buckets")).exists():
            num_buckets = self.spark.conf.get(
                NUM_BUCKETS_CONF, None
            ) or _bucket_count_for_size(estimate_input_bytes(df, unknown=0))
            buckets_file.write_text(str(int(num_buckets)))
        super()._write(df, label, committed_folders)

    def _arrange(self, df: DataFrame) -> DataFrame:
        salted_df = df.withColumn(
            "salt", F.pmod(F.xxhash64("vp"), F.lit(self._salts())).cast("int")
        )
        bucketed_df = salted_df.withColumn(
            "file", F.pmod(F.hash(*_BUCKET_KEY), F.lit(self._buckets()))
        )
        shuffle_keys = [*self.partitions, "file"]
        # Range-partition large batches to split oversized buckets, at the cost of one extra file per task.
        shuffled_df = (
            repartition_by_range(bucketed_df, *shuffle_keys, "msm_id", "ts")
            if estimate_partition_count(bucketed_df)
            else bucketed_df.repartition(*shuffle_keys)
        )
        # Duplicate rows land in the same file, so deduplication reuses the shuffle that lays out the files.
        return shuffled_df.dropDuplicates(
            [*shuffle_keys, "batch", "salt", *self.identity]
        ).withColumn("digest", self._digest)

    def _save(self, df: DataFrame) -> None:
        # Write through a temporary catalog table with no partitions, so Spark does not list the existing ones first.
        table_name = self._in_catalog(uuid.uuid4())
        try:
            df.select(
                *_STORED_SCHEMA.names, *self.partitions, "batch"
            ).write.insertInto(table_name, overwrite=True)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
