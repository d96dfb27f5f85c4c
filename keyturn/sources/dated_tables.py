"""Append-only, date-partitioned tables, and helpers to deduplicate incoming rows against them."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyturn.functions.bloom import might_contain
from keyturn.functions.times import format_utc_date, start_of_day
from keyturn.joins import broadcast_if_small, fits_broadcast
from keyturn.model import HOUR_S
from keyturn.partitioning import estimate_partition_count
from keyturn.sources.schemas import INT, build_schema
from keyturn.sources.scratch import materialize, scratch_block
from keyturn.sources.tables import PartitionedTable, partition_glob, partition_by_date

# Maximum number of digests per Bloom filter lookup. This caps the scan predicate's size and never affects results.
_NAMED_DIGESTS = 2000
# With that many digests, the false positive rate per row group is about 2%.
BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#digest": "true",
    "parquet.bloom.filter.fpp#digest": "0.00001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#digest": "11",
    "parquet.bloom.filter.max.bytes": str(4 << 20),
    "parquet.block.row.count.limit": "1000000",
    "parquet.enable.dictionary#digest": "false",
}
# A batch is dense if the ratio of stored rows to incoming rows is at most this value.
_DENSE_RATIO = 4


def near(stored_df: DataFrame, incoming_df: DataFrame, time: str = "ts") -> DataFrame:
    """Return a superset of the stored rows that match an incoming row on measurement and time.

    Stored rows are filtered without being shuffled, using the min and max incoming time per measurement and day.
    A Bloom filter of the incoming times is used instead if those ranges are too large to broadcast, or if the table
    is large: a few scattered rows can span most of it, and the caller would shuffle all of that to compare them.

    The Bloom filter takes two bytes per incoming row, and is built in a single process and sent to every task.
    Dense batches therefore use a smaller filter at hourly granularity: even if every stored row passes, the
    result is only a few times the size of the batch.
    """
    if (
        not fits_broadcast(incoming_df)
        and stored_df.count() <= _DENSE_RATIO * incoming_df.count()
    ):
        hour_key = [F.col("msm_id").cast("long"), F.expr(f"{time} DIV {HOUR_S}")]
        return stored_df.filter(
            might_contain(
                incoming_df.select(hour_key).toDF("msm_id", "hour").distinct(),
                F.xxhash64(*hour_key),
            )
        )
    if not estimate_partition_count(stored_df):
        day = start_of_day(F.col(time))
        grouped_by_day = incoming_df.groupBy("msm_id", day.alias("day"))
        ranges_df, is_broadcast = broadcast_if_small(
            grouped_by_day.agg(
                F.min(time).alias("span_start"), F.max(time).alias("span_stop")
            )
        )
        if is_broadcast:
            joined_df = stored_df.withColumn("day", day).join(
                ranges_df, ["msm_id", "day"]
            )
            return joined_df.filter(f"{time} BETWEEN span_start AND span_stop").select(
                stored_df.columns
            )
    timestamp_key = [F.col(name).cast("long") for name in ("msm_id", time)]
    return stored_df.filter(
        might_contain(incoming_df.select(timestamp_key), F.xxhash64(*timestamp_key))
    )


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``existing_df`` on ``columns``, treating nulls as equal."""
    join_condition = F.expr(
        " AND ".join(f"offered.{name} <=> held.{name}" for name in columns)
    )
    existing_df = (
        existing_df if fits_broadcast(existing_df) else existing_df.hint("merge")
    )
    return df.alias("offered").join(
        existing_df.alias("held"), join_condition, "left_anti"
    )


class DeduplicatedTable(PartitionedTable):
    """A table of measurement rows, deduplicated on the ``identity`` columns (all columns by default).

    Data is partitioned by any ``outer`` columns, then by the UTC date of ``time``, then by batch. Each row stores a
    ``digest`` hash of its measurement, time and ``observer``, and each row group has a Bloom filter on that column.
    Incoming rows are compared on the full deduplication key, but only against row groups that may contain their digests.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        observer: str,
        identity: Sequence[str] = (),
        time: str = "ts",
        **outer: Column,
    ) -> None:
        super().__init__(spark, path, schema, **outer, **partition_by_date(time))
        self.time = time
        self.identity = list(identity or schema.names)
        self.order = ["msm_id", time, observer]
        self._digest = F.hash(*self.order).alias("digest")

    def batch_folders(
        self, label: str = "*", **partition_values: Collection[str]
    ) -> list[str]:
        """List the batch directories matching the glob pattern ``label`` in the given partitions."""
        return self.folders(f"{self._pattern(partition_values)}/batch={label}")

    def date_folders(self, **partition_values: Collection[str]) -> list[str]:
        return self.folders(self._pattern(partition_values))

    def dates(self, start: int | None, stop: int | None) -> list[str]:
        """List the dates with data between the timestamps ``start`` and ``stop``. ``None`` leaves that end unbounded."""
        min_date = "0001-01-01" if start is None else format_utc_date(start)
        max_date = "9999-12-31" if stop is None else format_utc_date(stop)
        stored_dates = {folder.rpartition("=")[2] for folder in self.date_folders()}
        return sorted(date for date in stored_dates if min_date <= date <= max_date)

    def read(self, **partition_values: Collection[str]) -> DataFrame:
        """Read all rows, or only the given partitions. Other partitions are pruned before file listing."""
        return self.rows_in(self.date_folders(**partition_values))

    def touched_by(self, df: DataFrame) -> dict[str, set[str]]:
        """Return the partition values in ``df``. Skips the scan if the table does not exist, as there is nothing to prune."""
        return self.values_of(df) if self.exists() else {}

    def add(self, df: DataFrame, label: str | int | None = None) -> DataFrame:
        """Append the rows that are not already stored, and return them. ``df`` is evaluated more than once.

        Retrying with the ``label`` of an earlier attempt completes that batch and returns all of its rows.
        """
        label = str(label or uuid.uuid4().hex)
        affected_partitions = self.touched_by(df)
        with scratch_block():
            if folders := self.date_folders(**affected_partitions):
                df = null_safe_anti_join(
                    df, self.possible_copies(df, folders), self.identity
                )
                # Materialize so the write is sized by the new rows only, not by both sides of the anti join.
                df = materialize(df) if estimate_partition_count(df) else df
            if all(affected_partitions.values()):
                self._write(
                    df.select(self.schema.names),
                    label,
                    self.batch_folders(label, **affected_partitions),
                )
        return self.rows_in(self.batch_folders(label, **affected_partitions))

    def possible_copies(self, df: DataFrame, folders: Sequence[str]) -> DataFrame:
        """Return candidate duplicates: a superset of the rows in ``folders`` that match a row in ``df``.

        Most of a live batch is newer than nearly all stored data, so a lower time bound prunes most row groups.
        Late-arriving rows would hold that bound back, so the oldest rows are looked up by digest instead.
        Small batches are looked up entirely by digest.
        """
        stored_df = self.rows_in(folders, build_schema(self.schema, digest=INT))
        time_col = F.col(self.time)
        oldest_df = (
            df.select(time_col, self._digest).orderBy(time_col).limit(_NAMED_DIGESTS)
        )
        # Aggregate on the executors, since ``take`` would fetch up to the limit from every task.
        ((row_count, min_ts, max_ts, digests),) = oldest_df.agg(
            F.count("*"), F.min(time_col), F.max(time_col), F.collect_set("digest")
        ).collect()
        if not row_count:
            return stored_df.limit(0)
        digest_matches_df = stored_df.filter(time_col.between(min_ts, max_ts)).filter(
            f"digest IN ({', '.join(map(str, sorted(digests)))})"
        )
        if row_count < _NAMED_DIGESTS:
            return digest_matches_df
        # Use two scans: Parquet only prunes a row group for an OR predicate if one index type rules out both sides.
        return digest_matches_df.union(
            near(
                stored_df.filter(time_col >= max_ts),
                df.filter(time_col >= max_ts),
                self.time,
            )
        )

    def _pattern(self, partition_values: Mapping[str, Collection[str]]) -> str:
        return "/".join(
            f"{name}={partition_glob(partition_values.get(name))}"
            for name in self.partitions
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        deduplicated_df = super()._arrange(
            df.dropDuplicates([*self.partitions, "batch", *self.identity])
        )
        return deduplicated_df.sortWithinPartitions(
            *self.partitions, "batch", *self.order
        ).withColumn("digest", self._digest)

    def _save(self, df: DataFrame) -> None:
        self._writer(df).options(**BLOOM_FILTER_OPTIONS).parquet(self.path)
