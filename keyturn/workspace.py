"""Access to job inputs, outputs and persisted state."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.functions.times import in_range
from keyturn.joins import fits_broadcast
from keyturn.model import GOALS, PUBLICATION, TRUST_CHAIN
from keyturn.operators.commands import validate_commands, measurement_orders
from keyturn.operators.exclusions import EXCLUSION_KEY
from keyturn.operators.observations import (
    get_bucketed_observations,
    sightings,
    get_first_last_observations,
    get_usable_observations,
)
from keyturn.operators.registry import address_book, get_registered_measurements
from keyturn.operators.signed_answers import SignedAnswers
from keyturn.operators.timelines import compute_published_lifetimes
from keyturn.operators.trust import compute_vp_states
from keyturn.partitioning import repartition_for_grouping
from keyturn.scope import Scope, measurement_id_filter
from keyturn.sources.dated_tables import DeduplicatedTable
from keyturn.sources.exports import DocumentTable, ReportTable
from keyturn.sources.inputs import (
    get_input_fingerprint,
    repartition_if_small,
    read_input,
)
from keyturn.sources.schemas import (
    INPUT_TABLE_SCHEMAS,
    PAYLOAD_SCHEMA,
    REJECTED_RESPONSE_SCHEMA,
    CORRUPT_RECORD_SCHEMA,
)
from keyturn.sources.scratch import materialize, make_scratch_path
from keyturn.sources.tables import SnapshotTable, AppendOnlyTable
from keyturn.store import ObservationStore

# Push a measurement ID filter down to scans when a zone has at most this many measurements.
_MAX_FILTER_IDS = 1000


class WorkspaceOptions(TypedDict, total=False):
    """Options that analysis-only jobs forward to their ``Workspace``."""

    work_dir: str | None
    zone_id: int | None
    start_ts: int | None
    stop_ts: int | None


class Workspace:
    """The input tables in ``data_dir``, overlaid with the tables jobs have written to ``work_dir``.

    Input is read-only. A job that modifies the registry, the exclusions or the store writes to a copy
    in ``work_dir``, and later jobs with the same ``work_dir`` read that copy. If ``work_dir`` is omitted, a new
    directory under ``spark.checkpoint.dir`` is used, so the job starts with no prior state.

    ``zone_id`` and the inclusive range ``start_ts`` to ``stop_ts`` filter the observations and raw results
    visible to the job. When ``zone_id`` is set, the job overwrites only that zone's reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        zone_id: int | None = None,
        start_ts: int | None = None,
        stop_ts: int | None = None,
    ) -> None:
        self.spark, self.data_dir = spark, str(data_dir)
        self.selected = Scope(zone_id=zone_id, start_ts=start_ts, stop_ts=stop_ts)
        self.work_dir = str(work_dir or make_scratch_path(spark, "work"))
        self.store = ObservationStore(spark, self.data_dir, self.work_dir)
        self.registry_table = SnapshotTable(
            spark, self.path("measurements"), INPUT_TABLE_SCHEMAS["measurements"]
        )
        self.command_table = AppendOnlyTable(
            spark,
            self.path("monitor_commands"),
            INPUT_TABLE_SCHEMAS["monitor_commands"],
        )
        self.exclusion_table = SnapshotTable(
            spark, self.path("excluded_vps"), INPUT_TABLE_SCHEMAS["excluded_vps"]
        )
        self.rejected_responses = DeduplicatedTable(
            spark, self.path("rejected_responses"), REJECTED_RESPONSE_SCHEMA, "prb_id"
        )
        self.unusable_text = AppendOnlyTable(
            spark, self.path("unusable_text"), CORRUPT_RECORD_SCHEMA
        )

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    # Output

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the output table ``name`` with ``df`` and return the written rows."""
        return SnapshotTable(self.spark, self.path(name)).replace(df)

    def publish_report(
        self,
        name: str,
        df: DataFrame,
        sort_cols: Sequence[str],
        *split_by: str,
        record_type: str | None = None,
    ) -> DataFrame:
        """Write a report table that can be read per zone or per command; see ``ReportTable``.

        If ``record_type`` is given, existing reports for the other record type are preserved.
        """
        table = ReportTable(self.spark, self.path(name), sort_cols, split_by)
        return table.publish(df, self.selected.zone_id, record_type)

    def publish_documents(
        self, name: str, documents_df: DataFrame, record_type: str | None = None
    ) -> DataFrame:
        """Like ``publish_report``, but write JSON text sorted by the columns before ``doc``; see ``DocumentTable``."""
        table = DocumentTable(self.spark, self.path(name), documents_df.columns[:-1])
        return table.publish(documents_df, self.selected.zone_id, record_type)

    def published(self, name: str) -> DataFrame:
        """Read the output table ``name`` written by ``publish``."""
        return SnapshotTable(self.spark, self.path(name)).read()

    def report(self, name: str, **key_filter: int) -> DataFrame:
        """Read a table written by ``publish_report``, optionally filtered by ``zone_id=`` or ``command_id=``."""
        return ReportTable(
            self.spark, self.path(name), list(key_filter) or ["zone_id"]
        ).reports(*key_filter.values())

    def documents(self, name: str, **key_filter: int) -> DataFrame:
        """Read a table written by ``publish_documents``, with the same filters as ``report``."""
        return DocumentTable(
            self.spark, self.path(name), list(key_filter) or ["zone_id"]
        ).reports(*key_filter.values())

    # Input, registry and exclusions

    def input(self, name: str) -> DataFrame:
        """Read an input table, ignoring any changes in ``work_dir``."""
        return read_input(self.spark, self.data_dir, name)

    def edition(self) -> str:
        """Return a fingerprint of everything, except fetches, that determines which observations analyses see."""
        input_names = ("measurement_data", "measurements", "zones", "excluded_vps")
        fingerprints = [
            get_input_fingerprint(self.spark, self.data_dir, name)
            for name in input_names
        ]
        return "-".join(
            map(
                str,
                [
                    *fingerprints,
                    self.registry_table.version,
                    self.exclusion_table.version,
                ],
            )
        )

    def zones(self) -> DataFrame:
        """Return the selected zone, or all zones if none is selected."""
        return self._of_zone("zones")

    def _of_zone(self, name: str) -> DataFrame:
        df = self.input(name)
        zone_id = self.selected.zone_id
        return df if zone_id is None else df.filter(F.col("zone_id") == zone_id)

    def raw_results(self) -> DataFrame:
        """Return raw results in the selected time range. Other zones' rows may remain until the registry join."""
        time_filter = in_range(
            F.col("timestamp"), self.selected.start_ts, self.selected.stop_ts
        )
        return self.input("raw_results").filter(
            time_filter & measurement_id_filter(self.measurement_ids)
        )

    def results_to_decode(self) -> DataFrame:
        """Return ``raw_results``, repartitioned if needed so that decoding uses all cores."""
        return repartition_if_small(self.raw_results())

    def signed_answers(self) -> SignedAnswers:
        """Return the archived answers for the selected zones and time range."""
        time_filter = in_range(
            F.col("ts"), self.selected.start_ts, self.selected.stop_ts
        )
        return SignedAnswers(
            self._of_zone("signed_answers").filter(time_filter),
            self.zones(),
            self.exclusions(),
        )

    def address_book(self) -> DataFrame:
        return address_book(self.input("nameservers"))

    def commands(self) -> DataFrame:
        """Validate the union of the input and workspace command logs; see ``validate_commands``."""
        input_df = self.input("monitor_commands")
        commands_df = (
            input_df.union(self.command_table.read())
            if self.command_table.exists()
            else input_df
        )
        return validate_commands(commands_df, self.input("zones"))

    def log_command(
        self,
        zone_id: int | None,
        verb: str,
        now: int | None,
        **command_args: str | None,
    ) -> int:
        """Append a command to the log and return its ID. Raises ``ValueError`` if it fails validation.

        IDs count down from -1 to avoid collisions with the input log. If ``now`` is ``None``, the current time is used.
        """
        command_id = -len(self.command_table.batches()) - 1
        schema = self.command_table.schema
        issued_ts = int(time.time()) if now is None else now
        values = {
            "command_id": command_id,
            "zone_id": zone_id,
            "issued_ts": issued_ts,
            "verb": verb,
        }
        columns = (
            F.lit((values | command_args).get(field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
        command_df = self.spark.range(1).select(*columns)
        if (
            verdict := validate_commands(command_df, self.input("zones"))
            .first()
            .verdict
        ) != "ok":
            raise ValueError(f"the command is refused: {verdict}")
        self.command_table.append(command_df)
        return command_id

    def measurement_orders(self) -> DataFrame:
        return measurement_orders(
            self.commands(), self.input("zones"), self.input("nameservers")
        )

    def measurements(self) -> DataFrame:
        return (
            self.registry_table.read()
            if self.registry_table.version
            else self.input("measurements")
        )

    def registry(self, *goals: str) -> DataFrame:
        """Return the selected zones' measurements with their settings, optionally filtered by ``goals``."""
        registry_df = get_registered_measurements(self.measurements(), self.zones())
        return (
            registry_df.filter(F.col("monitoring_goal").isin(*goals))
            if goals
            else registry_df
        )

    @cached_property
    def measurement_ids(self) -> list[int] | None:
        """The selected zone's measurement IDs for filter pushdown; ``None`` if too many or no zone is selected."""
        if self.selected.zone_id is None:
            return None
        ids = [
            row.msm_id
            for row in self.registry().select("msm_id").take(_MAX_FILTER_IDS + 1)
        ]
        return ids if len(ids) <= _MAX_FILTER_IDS else None

    def exclusions(self) -> DataFrame:
        return (
            self.exclusion_table.read()
            if self.exclusion_table.version
            else self.input("excluded_vps")
        )

    def exclude(self, vps_df: DataFrame) -> DataFrame:
        """Merge VPs into the exclusion table and return only the newly added ones."""
        combined_df = (
            self.exclusions()
            .withColumn("new", F.lit(False))
            .union(vps_df.select(*EXCLUSION_KEY, F.lit(True)))
        )
        merged_df = (
            combined_df.dropna(subset="vp")
            .groupBy(EXCLUSION_KEY)
            .agg(F.min("new").alias("new"))
        )
        return (
            self.exclusion_table.replace(merged_df).filter("new").select(EXCLUSION_KEY)
        )

    # Analysis inputs. Omitting ``goals`` or ``query_type`` selects all goals or query types.

    def scope(self, *goals: str, query_type: str | None = None) -> Scope:
        return replace(self.selected, goals=goals or GOALS, query_type=query_type)

    def observations(self, *goals: str, query_type: str | None = None) -> DataFrame:
        """Return the stored rows that are usable for analysis; see ``get_usable_observations``."""
        return get_usable_observations(*self._ingredients(goals, query_type))

    def bucketed(self, *goals: str, query_type: str | None = None) -> DataFrame:
        """Return ``observations`` with each row assigned to its time bucket."""
        return get_bucketed_observations(*self._ingredients(goals, query_type))

    def each_once(self, observations_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the zone, identity columns and ``extra_cols`` and deduplicate, for analyses that count rows.

        Duplicates only occur among rows still stored as JSON, where the same record can be serialized differently,
        so an imported store needs no shuffle. Otherwise, large inputs are repartitioned by zone and VP so that
        per-VP counts avoid a second shuffle.
        """
        df = observations_df.select(
            "zone_id", "msm_id", "ts", "vp", *PAYLOAD_SCHEMA.names, *extra_cols
        )
        return (
            df
            if self.store.is_imported()
            else repartition_for_grouping(df, "zone_id", "vp").distinct()
        )

    def sightings(self, *goals: str, bucketed: bool = False) -> DataFrame:
        """Return observations for the given delay goals that contain a key of the queried record type."""
        return sightings(
            self.bucketed(*goals) if bucketed else self.observations(*goals)
        )

    def sighting_ends(self, *goals: str, query_type: str | None = None) -> DataFrame:
        """Return at least the first and last sighting per VP and key; see ``get_first_last_observations``."""
        return sightings(
            get_first_last_observations(*self._ingredients(goals, query_type))
        )

    def published_keys(self) -> DataFrame:
        """Compute and materialize each key's lifetime at the name servers; see ``compute_key_lifetimes``."""
        return materialize(compute_published_lifetimes(self.sighting_ends(PUBLICATION)))

    def trust_states(self) -> DataFrame:
        """Return the state of each VP in each time bucket, with the bucket's ``width``."""
        return compute_vp_states(self.bucketed(TRUST_CHAIN), ["zone_id", "width"])

    def _ingredients(
        self, goals: Sequence[str], query_type: str | None
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the selected stored rows, registry and exclusions used to build observations."""
        scope = self.scope(*goals, query_type=query_type)
        registry_df = self.registry(*goals)
        typed_df = self.store.typed_rows(
            scope, self.measurement_ids, bucketed=not fits_broadcast(registry_df)
        )
        return typed_df, registry_df, self.exclusions()
