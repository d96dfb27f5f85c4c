"""Evaluate many commands in one batch, each over its own time range. See ``slices`` for terminology.

Distinct VP counts are not additive across segments. Each VP's observations are therefore first aggregated into a
short history, VPs with identical histories are counted together, and only those counts are joined to the slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.functions.times import explode_min_max, start_of_day
from keyturn.model import ANALYSIS_KEY, DAY_S
from keyturn.operators.slices import RequestSlices
from keyturn.operators.trust import (
    OUTCOMES,
    classify,
    compute_family_totals,
    is_outcome,
    build_trust_report,
)
from keyturn.operators.visibility import CELL_KEY, build_visibility_report

COMMAND_REPORT_KEY = ["command_id"]

_ANALYSIS_COLUMNS = [*ANALYSIS_KEY, "width"]


def _count_vps_per_history(histories: DataFrame) -> DataFrame:
    return histories.groupBy(histories.drop("vp").columns).agg(
        F.count("*").alias("vps")
    )


def build_visibility_reports(
    slices: RequestSlices, observations: DataFrame
) -> DataFrame:
    """Build each command's publication or propagation report."""
    cell_key = [*slices.key, *CELL_KEY]
    counts = (
        slices.views(
            _count_vps_per_history(
                slices.histories(
                    observations, ["target", "key_class"], F.col("key_tag")
                )
            )
        )
        .select(*cell_key, "vps", F.posexplode("seen").alias("place", "key_tag"))
        .groupBy(*cell_key, "key_tag")
        .agg(
            F.sum("vps").alias("probes"),
            F.expr("sum(if(place = 0, vps, 0)) AS responders"),
        )
        .withColumn(
            "responders", F.sum("responders").over(Window.partitionBy(cell_key))
        )
    )
    return build_visibility_report(slices.hand_out(counts), COMMAND_REPORT_KEY)


def _build_trust_histories(slices: RequestSlices, observations: DataFrame) -> DataFrame:
    """Build VP histories, encoding each response as its index in ``OUTCOMES``, or -1 if it is inconclusive."""
    outcome_indices = (
        F.when(is_outcome(name), index) for index, name in enumerate(OUTCOMES)
    )
    return slices.histories(
        observations, ["target"], F.coalesce(*outcome_indices, F.lit(-1))
    )


def _classify_slice_states(slices: RequestSlices, histories: DataFrame) -> DataFrame:
    outcome_flags = {
        name: F.array_contains("seen", index).cast("int")
        for index, name in enumerate(OUTCOMES)
    }
    return classify(slices.views(histories).withColumns(outcome_flags))


def compute_requested_states(
    slices: RequestSlices, observations: DataFrame
) -> DataFrame:
    """Compute each VP's state for every slice and IP family in which it responded."""
    return _classify_slice_states(slices, _build_trust_histories(slices, observations))


def build_trust_reports(slices: RequestSlices, observations: DataFrame) -> DataFrame:
    """Build each command's trust-chain report."""
    states = _classify_slice_states(
        slices, _count_vps_per_history(_build_trust_histories(slices, observations))
    )
    return build_trust_report(
        slices.hand_out(compute_family_totals(states, slices.key, weight="vps")),
        COMMAND_REPORT_KEY,
    )


def _is_first_in_slice(prev_segment_col: str) -> Column:
    return F.col(prev_segment_col).isNull() | (
        F.col(prev_segment_col) < F.col("slice_start")
    )


def _count_new_vps(prev_segment_col: str) -> Column:
    """Sum ``vps`` over the rows whose segment is those VPs' first in the slice."""
    return F.sum(
        F.when(_is_first_in_slice(prev_segment_col), F.col("vps")).otherwise(0)
    )


def with_request_counts(
    requests: DataFrame,
    registry: DataFrame,
    observations: DataFrame,
    timestamps: DataFrame,
) -> DataFrame:
    """Add each command's counts of ``selected`` measurements and of the ``observations`` and ``vps`` it covers.

    ``timestamps`` determines which days are considered. It must include the ``msm_id`` and ``ts`` of those observations.
    """
    daily_bounds = timestamps.groupBy("msm_id", start_of_day(F.col("ts"))).agg(
        explode_min_max("ts")
    )
    day_width = F.lit(DAY_S).cast("long")
    # Force a sort-merge join: Spark would broadcast the registry based on file size, regardless of row count.
    slices = RequestSlices(
        requests,
        daily_bounds.join(registry.hint("merge"), "msm_id").withColumn(
            "width", day_width
        ),
    )
    segment_counts = (
        slices.locate(observations.withColumn("width", day_width))
        .groupBy(*_ANALYSIS_COLUMNS, "vp", "segment")
        .agg(F.count("*").alias("observations"))
        .withColumn(
            "before",
            F.lag("segment").over(
                Window.partitionBy(*_ANALYSIS_COLUMNS, "vp").orderBy("segment")
            ),
        )
        .groupBy(*_ANALYSIS_COLUMNS, "segment", "before")
        .agg(F.sum("observations").alias("observations"), F.count("*").alias("vps"))
    )
    # A range has one slice per day, so a VP counts as new only if it has no earlier observation in the whole range.
    slice_counts = (
        slices.assign(segment_counts, "segment")
        .withColumn(
            "before",
            F.when(_is_first_in_slice("before"), F.col("before")).otherwise(
                F.col("slice_start")
            ),
        )
        .groupBy(*slices.key, "bucket", "before")
        .agg(F.sum("observations").alias("observations"), F.sum("vps").alias("vps"))
    )
    command_counts = (
        slices.hand_out(slice_counts)
        .join(
            requests.select("command_id", F.col("from_ts").alias("slice_start")),
            "command_id",
        )
        .groupBy("command_id")
        .agg(
            F.sum("observations").alias("observations"),
            _count_new_vps("before").alias("vps"),
        )
    )
    measurement_counts = registry.groupBy(ANALYSIS_KEY).agg(
        F.count("*").alias("selected")
    )
    return (
        requests.join(measurement_counts, ANALYSIS_KEY, "left")
        .join(command_counts, "command_id", "left")
        .fillna(0, ["selected", "observations", "vps"])
    )
