"""Replay a command log with the same effects as running its commands sequentially.

Running them one by one would take a few Spark jobs per command. Instead, each command gets a sequence number
(``turn``), and each change records the sequence number that caused it: ``started`` and ``stopped`` for
measurements, ``fetched`` for observations and ``excluded`` for VPs. Comparing sequence numbers gives each command
its point-in-time state, so the whole log takes a fixed number of joins regardless of the commands per zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.joins import join_lookup
from keyturn.model import ANALYSIS_KEY, DAY_S
from keyturn.operators.commands import (
    REGISTRY_COLUMNS,
    validate_registry_candidates,
    build_registry_candidates,
    get_stop_confirmations,
    with_analysis,
)
from keyturn.operators.exclusions import EXCLUSION_KEY
from keyturn.operators.fetching import is_behind
from keyturn.operators.observations import get_usable_observations
from keyturn.operators.requests import (
    compute_requested_states,
    build_trust_reports,
    build_visibility_reports,
)
from keyturn.operators.running import accumulate
from keyturn.operators.slices import RequestSlices
from keyturn.operators.trust import is_unreliable
from keyturn.sources.schemas import LONG, TEXT, build_schema
from keyturn.sources.scratch import materialize

# Sentinel sequence numbers for state that predates the first command and for changes that never happen.
BEFORE, NEVER = -1, 2**63 - 1

# Observation columns needed by the reports, plus the sequence numbers of the measurement start and the fetch.
_REPLAY_OBSERVATION_COLUMNS = [
    *(*ANALYSIS_KEY, "width", "query_type", "target", "ts", "vp"),
    *("key_class", "key_tag", "return_code", "started", "fetched"),
]

JOURNAL_SCHEMA = build_schema(
    build_schema(
        command_id=LONG, zone_id=LONG, issued_ts=LONG, verdict=TEXT, task=TEXT
    ),
    build_schema(
        started=LONG, stopped=LONG, fetched=LONG, excluded=LONG, report_rows=LONG
    ),
)


def with_sequence_numbers(commands: DataFrame) -> DataFrame:
    """Add ``turn``, a sequence number in issue order. Materialize the result, as the values are non-deterministic."""
    return commands.orderBy("issued_ts", "command_id").withColumn(
        "turn", F.monotonically_increasing_id()
    )


def build_registry_history(
    measurements: DataFrame,
    command_log: DataFrame,
    orders: DataFrame,
    replies: DataFrame,
) -> DataFrame:
    """Return the registry after replay, with each measurement's ``started`` and ``stopped`` sequence numbers."""
    candidates = build_registry_candidates(orders, replies).join(
        command_log.select("command_id", "turn"), "command_id"
    )
    accepted = validate_registry_candidates(
        candidates, measurements, precedence="turn"
    ).filter(F.col("rejection").isNull())
    all_measurements = materialize(
        measurements.withColumn("started", F.lit(BEFORE).cast("long")).unionByName(
            accepted.select(*REGISTRY_COLUMNS, F.col("turn").alias("started"))
        )
    )
    stops = (
        with_analysis(all_measurements.filter("running"))
        .join(get_stop_confirmations(command_log, replies), [*ANALYSIS_KEY, "msm_id"])
        .filter(F.col("turn") > F.col("started"))
        .groupBy("msm_id")
        .agg(F.min("turn").alias("stopped"))
    )
    still_running = F.col("running") & F.col("stopped").isNull()
    return all_measurements.join(stops, "msm_id", "left").withColumn(
        "running", still_running
    )


def derive_fetches(requests: DataFrame, measurement_starts: DataFrame) -> DataFrame:
    """Pair each measurement with the ``turn`` and ``to_ts`` of every command for which it is registered and behind."""
    candidates = join_lookup(
        requests.select(*ANALYSIS_KEY, "turn", "to_ts"),
        measurement_starts,
        ANALYSIS_KEY,
        ["turn"],
    )
    fetches = candidates.filter(
        (F.col("turn") > F.col("started")) & is_behind(F.col("to_ts"))
    )
    return fetches.select("msm_id", "turn", "to_ts")


def with_fetch_sequence_number(
    observations: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Add ``fetched``. Fetch ranges are contiguous, so this is the first ``turn`` whose ``to_ts`` is at or after ``ts``."""
    observations = materialize(observations)
    timestamps = observations.select(
        "msm_id", "ts", F.lit(True).alias("observed")
    ).distinct()
    range_ends = fetches.withColumnsRenamed({"to_ts": "ts", "turn": "fetched"})
    first_fetches = (
        timestamps.unionByName(range_ends, allowMissingColumns=True)
        .transform(accumulate, "fetched", F.min, ["msm_id"], -F.col("ts"))
        .filter("observed")
    )
    return join_lookup(
        observations, first_fetches.drop("observed"), ["msm_id", "ts"], ["vp"], salts=2
    )


def get_requested_observations(
    requests: DataFrame,
    typed_rows: DataFrame,
    registry: DataFrame,
    exclusions: DataFrame,
) -> DataFrame:
    """Return the usable observations between the earliest start and the latest end of their analysis' requests."""
    time_bounds = requests.groupBy(ANALYSIS_KEY).agg(
        F.min("from_ts").alias("earliest"), F.max("to_ts").alias("latest")
    )
    observations = get_usable_observations(
        typed_rows, registry.join(time_bounds, ANALYSIS_KEY), exclusions
    )
    return observations.filter("ts BETWEEN earliest AND latest").select(
        _REPLAY_OBSERVATION_COLUMNS
    )


def with_validity_range(
    observations: DataFrame, exclusion_history: DataFrame | None
) -> DataFrame:
    """Add ``first_turn`` and ``last_turn``, the range in which an observation is stored, registered and accepted."""
    visible = observations.withColumn("first_turn", F.greatest("started", "fetched"))
    if exclusion_history is None:
        return visible.withColumn("last_turn", F.lit(NEVER))
    with_exclusions = join_lookup(
        visible, exclusion_history, EXCLUSION_KEY, ["ts"], "left"
    )
    return with_exclusions.withColumn("last_turn", F.coalesce("excluded", F.lit(NEVER)))


def build_exclusion_history(
    ground_truth_requests: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the VPs that ground-truth commands find unreliable, each with its ``excluded`` sequence number.

    If a zone's bucket width does not divide a day, excluding a VP can shift the bucket origin of a later command
    and change its result. Exclusions are iterated to a fixed point for those zones only. Each iteration finalizes
    at least one more command per zone, and the first nearly always finalizes all of them.
    """

    def find_exclusions(
        rows: DataFrame, known_exclusions: DataFrame | None
    ) -> DataFrame:
        visible = with_validity_range(rows, known_exclusions)
        states = compute_requested_states(
            RequestSlices(ground_truth_requests, visible, by_turn=True), visible
        )
        return materialize(
            states.filter(is_unreliable())
            .groupBy(EXCLUSION_KEY)
            .agg(F.min("asked_turn").alias("excluded"))
        )

    unaligned_rows = observations.filter(f"{DAY_S} % width != 0")
    initial = find_exclusions(observations, None)
    unaligned_zones = materialize(unaligned_rows.select("zone_id").distinct())
    previous = initial.limit(0)
    current = initial.join(unaligned_zones, "zone_id", "left_semi")
    while not previous.subtract(current).union(current.subtract(previous)).isEmpty():
        previous = current
        current = find_exclusions(unaligned_rows, current)
    return initial.join(unaligned_zones, "zone_id", "left_anti").union(current)


def visibility_reports(requests: DataFrame, visible: DataFrame) -> DataFrame:
    """Build each command's publication or propagation report from the ``with_validity_range`` rows visible to it."""
    return build_visibility_reports(
        RequestSlices(requests, visible, by_turn=True), visible
    )


def trust_reports(requests: DataFrame, visible: DataFrame) -> DataFrame:
    """Build each command's trust-chain report from the ``with_validity_range`` rows visible to it."""
    return build_trust_reports(RequestSlices(requests, visible, by_turn=True), visible)


def build_journal_entries(
    command_log: DataFrame,
    registry: DataFrame,
    fetched_rows: DataFrame,
    exclusion_history: DataFrame,
    report_rows: DataFrame,
) -> DataFrame:
    """Build one ``JOURNAL_SCHEMA`` row per command, with counts of the changes recorded under its sequence number."""
    changes_by_column = {
        "started": registry,
        "stopped": registry,
        "fetched": fetched_rows,
        "excluded": exclusion_history,
    }
    entries = command_log.join(
        report_rows.groupBy("command_id").agg(F.count("*").alias("report_rows")),
        "command_id",
        "left",
    )
    for column, changes in changes_by_column.items():
        counts = changes.groupBy(F.col(column).alias("turn")).agg(
            F.count("*").alias(column)
        )
        entries = entries.join(counts, "turn", "left")
    return entries.fillna(0, [*changes_by_column, "report_rows"]).select(
        JOURNAL_SCHEMA.names
    )
