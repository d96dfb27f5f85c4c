"""Stream sources and the base classes shared by all streaming jobs."""

from __future__ import annotations

import json
import math
import time
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyturn.operators.observations import drop_excluded_vps, get_usable_observations
from keyturn.operators.payloads import parse_payloads_per_row
from keyturn.partitioning import partition_count_for_size
from keyturn.sources.filesystem import HadoopPath, get_input_files
from keyturn.sources.inputs import get_input_fingerprint, input_path
from keyturn.sources.result_files import read_lines
from keyturn.sources.schemas import INPUT_TABLE_SCHEMAS
from keyturn.sources.scratch import materialize, scratch_block
from keyturn.sources.tables import ResultTable, SnapshotTable, AppendOnlyTable
from keyturn.streaming.state import rocksdb_state
from keyturn.workspace import Workspace


class _SplitTable(AppendOnlyTable):
    """A copy of a table, split into about ``num_files`` files without a shuffle."""

    def __init__(self, spark: SparkSession, path: str, num_files: int) -> None:
        super().__init__(spark, path)
        self.count = num_files

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / self.count)
        ).parquet(path)


@dataclass(frozen=True)
class StreamSource:
    """A streaming job's input. Rows are read in storage order, in micro-batches of up to about ``batch_bytes``.

    By default the input table is replayed in roughly ``batches`` or more micro-batches, and then the stream ends.
    With ``landing_dir``, files arriving in that directory are read instead: downloaded text for ``result_lines``
    (one JSON array per file with ``multi_line``), and Parquet for other tables. The job returns once it has caught
    up or, given a ``poll_interval`` such as ``1 minute``, keeps polling for new files at that interval indefinitely.

    Late rows are accepted by default, so jobs that count per bucket or poll have unbounded state. ``horizon_days``
    bounds it, at the cost of dropping rows whose bucket started more than that many days before the latest one.
    """

    batches: int = 3
    batch_bytes: int = 64 << 30
    landing_dir: str | None = None
    multi_line: bool = False
    poll_interval: str | None = None
    horizon_days: int | None = None

    def __post_init__(self) -> None:
        if min(self.batches, self.batch_bytes) < 1:
            raise ValueError("a feed needs at least one batch, of at least one byte")
        if self.multi_line and not self.landing_dir:
            raise ValueError("multi_line is for a landing folder")

    def open(self, workspace: Workspace, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the schema of the input table ``table_name``."""
        # By default Spark skips files that are over a week older than the latest file it has seen.
        reader = workspace.spark.readStream.option("maxFileAge", "36500d")
        source_dir = self.landing_dir
        if source_dir is None:
            source_dir = self._replayable(workspace, table_name)
            num_files, size_bytes = HadoopPath(workspace.spark, source_dir).extent()
            copies_dir = workspace.path(f"feeds/{table_name}")
            # Without this, Spark refuses to resume from a batch that it read from an earlier copy of the table.
            reader = reader.option(
                "recursiveFileLookup", HadoopPath(workspace.spark, copies_dir).exists()
            )
        if self.landing_dir or size_bytes > self.batches * self.batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        else:
            reader = reader.option(
                "maxFilesPerTrigger", max(1, num_files // self.batches)
            )
        if self.landing_dir and table_name == "result_lines":
            return read_lines(reader, source_dir, self.multi_line)
        return reader.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(source_dir)

    def tasks_per_batch(self, workspace: Workspace, table_name: str) -> int | None:
        """Return ``partition_count_for_size`` for one micro-batch.

        The volume of a landing directory is not known in advance, so it uses ``spark.sql.shuffle.partitions``.
        """
        spark = workspace.spark
        if self.landing_dir:
            return int(spark.conf.get("spark.sql.shuffle.partitions"))
        _, size_bytes = HadoopPath(
            spark, input_path(workspace.data_dir, table_name)
        ).extent()
        return partition_count_for_size(spark, min(size_bytes, self.batch_bytes))

    def pause(self, spark: SparkSession) -> None:
        """Sleep for one ``poll_interval``."""
        epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(
            self.poll_interval
        ).cast("interval")
        time.sleep(
            spark.range(1).select(F.unix_millis(epoch_plus_interval)).first()[0] / 1000
        )

    def _replayable(self, workspace: Workspace, table_name: str) -> str:
        """Return the directory to replay the table from.

        Spark batches whole files, so a table with too few files is copied into smaller ones, preserving row order.
        """
        spark = workspace.spark
        input_dir = input_path(workspace.data_dir, table_name)
        num_files, size_bytes = HadoopPath(spark, input_dir).extent()
        num_batches = max(self.batches, math.ceil(size_bytes / self.batch_bytes))
        if num_files > num_batches:
            return input_dir
        path = workspace.path(
            f"feeds/{table_name}/{get_input_fingerprint(spark, workspace.data_dir, table_name)}"
        )
        split_table = _SplitTable(
            spark, path, num_batches * spark.sparkContext.defaultParallelism
        )
        copy_dir = split_table.folder_of(workspace.input(table_name), "split")
        ordered_files = get_input_files(
            spark.read.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(copy_dir)
        )
        # Spark processes files in order of modification time, oldest first.
        base_mtime_ms = int(time.time() - len(ordered_files)) * 1000
        for index, file in enumerate(ordered_files):
            HadoopPath(spark, file).set_modified(base_mtime_ms + index * 1000)
        return copy_dir


REPLAY_SOURCE = StreamSource()


class StreamingView(ABC):
    """A materialized view, updated from a stream of one input table and stored in the workspace directory ``name``."""

    name: str
    source: str
    output_mode = "append"

    def __init__(
        self, workspace: Workspace, feed: StreamSource = REPLAY_SOURCE
    ) -> None:
        self.workspace = workspace
        self.spark = workspace.spark
        self.feed = feed

    def path(self, subpath: str) -> str:
        return self.workspace.path(f"{self.name}/{subpath}")

    def results(
        self, table_name: str, schema: StructType, partition_spec: dict[str, Column]
    ) -> ResultTable:
        return ResultTable(self.spark, self.path(table_name), schema, **partition_spec)

    def snapshot(self, table_name: str, schema: StructType) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(table_name), schema)

    def once(self, df: DataFrame) -> DataFrame:
        """Materialize a micro-batch, which advances its state, and return it in the job's own AQE-enabled session."""
        return materialize(df, self.spark)

    def label(self, batch_number: int) -> str:
        """Return a batch's label for tables that other jobs also write to. A new checkpoint yields new labels."""
        query_id = json.loads(
            HadoopPath(self.spark, self.path("checkpoint/metadata")).read_text()
        )["id"]
        return f"{self.name}-{query_id[:8]}-{batch_number}"

    def observations(
        self, stream_df: DataFrame, *goals: str, query_type: str | None = None
    ) -> DataFrame:
        """Return the usable observations for ``goals`` from a stream with the ``measurement_data`` schema."""
        in_scope = self.workspace.scope(
            *goals, query_type=query_type
        ).covers_observation()
        parsed_df = self.parse(stream_df.filter(in_scope)).filter("readable")
        return get_usable_observations(
            parsed_df, self.workspace.registry(*goals), self.workspace.exclusions()
        )

    def parse(self, stored_df: DataFrame) -> DataFrame:
        """Parse the payloads for ``observations``."""
        return parse_payloads_per_row(stored_df)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each micro-batch of the output is passed to ``merge``."""
        return stream_df

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_number: int) -> None:
        """Merge a micro-batch into the tables. Batch numbers start at 1; a batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the view."""

    def settle(self, ended: bool) -> None:
        """Run any work deferred until all available rows are merged. ``ended`` means that no more will arrive."""
        return None

    def run(self) -> DataFrame:
        """Process the feed, resuming from the checkpoint if there is one, and return the view."""
        feed = self.feed
        while True:
            with scratch_block():
                self._catch_up()
                self.settle(ended=not (feed.landing_dir or feed.poll_interval))
            if not feed.poll_interval:
                return self.result()
            feed.pause(self.spark)

    def _catch_up(self) -> None:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_block():
                self.merge(batch_df, batch_id + 1)

        writer = (
            self.prepare(self.feed.open(self.workspace, self.source))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(availableNow=True)
            .foreachBatch(process_batch)
        )
        with rocksdb_state(self.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


class VpCountView(StreamingView):
    """A view whose ``shares`` table counts VPs per bucket, updated incrementally from changes in its state store.

    The state store tracks individual VPs, so it can also list the VPs behind a count and recompute all counts.
    """

    shares: ResultTable
    # ID of the stateful operator that ``vps_in`` reads. Spark numbers operators from last to first.
    state_operator = 0

    @abstractmethod
    def vps_in(self, state_df: DataFrame) -> DataFrame:
        """Convert state store rows into the rows to count, each with a ``zone_id``, ``bucket`` and ``vp``."""

    @abstractmethod
    def count(self, vps_df: DataFrame) -> DataFrame:
        """Aggregate the output of ``vps_in`` into shares."""

    def result(self) -> DataFrame:
        return self.shares.read()

    def vps(self) -> DataFrame:
        """Return the counted VPs as of the last committed batch, using one task per state store partition."""
        return self.vps_in(
            self.spark.read.load(
                self.path("checkpoint"), "statestore", operatorId=self.state_operator
            )
        )

    def recounted(self) -> DataFrame:
        """Recompute the shares from the state store, omitting VPs that were excluded after they were counted.

        Reads no input and updates no tables. Days that the horizon has evicted from the store are returned unchanged.
        """
        if not HadoopPath(self.spark, self.path("checkpoint/commits")).matches(
            "[0-9]*"
        ):
            return self.result()
        vps_df = materialize(self.vps())
        evicted_partitions = self.shares.versions().keys() - self.shares.parts_of(
            vps_df
        )
        included_vps_df = drop_excluded_vps(vps_df, self.workspace.exclusions())
        return self.shares.read(evicted_partitions).unionByName(
            self.count(included_vps_df)
        )

    def run(self, recount: bool = False) -> DataFrame:
        if recount and self.feed.poll_interval:
            raise ValueError(
                "a recount is returned once the stream has caught up, so it cannot have a poll_interval"
            )
        shares_df = super().run()
        return self.recounted() if recount else shares_df
