"""Split the time ranges of many commands into shared slices.

A range join of commands to observations would duplicate a zone's rows once per command. Instead:

- A *slice* is one bucket of a command's range, clipped to the range bounds. Commands share all their
  unclipped slices, so results are computed once per distinct slice and then joined back to the commands.
- Slice boundaries split time into *segments*. Each observation falls in exactly one segment, and a slice
  contains a segment either entirely or not at all.
- *Steps* are bucket-width time bins, whose boundaries also split segments. A slice spans at most its starting
  step and the next, so all its data can be looked up by the starting step and no sort spans multiple steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.functions.times import bucket_start, start_of_day
from keyturn.joins import join_lookup, join_ranges
from keyturn.model import ANALYSIS_KEY, HOUR_S
from keyturn.partitioning import repartition_for_grouping
from keyturn.sources.scratch import materialize

# Bin segments by hour so each row is compared with few of them, but use at most 24 bins per bucket.
_SEGMENT_BIN_SIZE_SQL = f"greatest({HOUR_S}, ceil(width / 24))"

# The latest turn, up to and including the command's own, at which a slice's rows were added or hidden.
_LAST_CHANGE_SQL = "max(CASE WHEN last_turn < turn THEN last_turn + 1 WHEN first_turn <= turn THEN first_turn END) AS turn"


class RequestSlices:
    """Time slices of ``requests_df``, limited to the days that have rows in ``observations_df``.

    With ``by_turn``, each command only sees the observations whose ``first_turn`` to ``last_turn`` range includes
    its ``turn``. Each slice is then versioned by the turn at which its rows last changed, so commands still
    share it unless a fetch or an exclusion occurred between them.
    """

    def __init__(
        self, requests_df: DataFrame, observations_df: DataFrame, by_turn: bool = False
    ) -> None:
        turn_cols, validity_cols = (
            (["turn"], ["first_turn", "last_turn"]) if by_turn else ([], [])
        )
        self.key = [*ANALYSIS_KEY, *turn_cols, "slice_start", "slice_stop"]
        self._stamps = validity_cols
        is_visible = (
            F.col("turn").between(*map(F.col, validity_cols))
            if by_turn
            else F.lit(True)
        )
        start, stop, width, bucket = map(F.col, ("from_ts", "to_ts", "width", "bucket"))
        daily_bounds_df = observations_df.groupBy(
            *ANALYSIS_KEY,
            *validity_cols,
            "width",
            start_of_day(F.col("ts")).alias("day"),
        ).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        overlap_start = F.greatest(start, "first_ts")
        overlap_stop = F.least(stop, "last_ts")
        bucket_bounds = (
            bucket_start(bound, width, F.col("origin"))
            for bound in (overlap_start, overlap_stop)
        )
        origin = F.min(F.when(is_visible, F.col("day"))).over(
            Window.partitionBy("command_id")
        )
        slices_df = (
            join_ranges(
                daily_bounds_df,
                requests_df,
                ANALYSIS_KEY,
                "day",
                start_of_day(start),
                stop,
                reduced=True,
            )
            .filter(overlap_start <= overlap_stop)
            # A range that overlaps a day's time bounds either contains one of its rows or lies within that day.
            .withColumn("origin", origin)
            .withColumn("bucket", F.explode(F.sequence(*bucket_bounds, width)))
            .withColumn("slice_start", F.greatest(bucket, start))
            .withColumn("slice_stop", F.least(bucket + width - 1, stop))
        )
        slice_cols = [
            "command_id",
            *ANALYSIS_KEY,
            "slice_start",
            "slice_stop",
            "bucket",
            "width",
        ]
        turn_aggs = (F.expr(_LAST_CHANGE_SQL), F.min("turn").alias("asked_turn"))
        distinct_slices_df = (
            slices_df.groupBy(slice_cols).agg(*turn_aggs)
            if by_turn
            else slices_df.select(slice_cols).distinct()
        )
        self._of_commands = materialize(distinct_slices_df)

    def locate(self, observations_df: DataFrame) -> DataFrame:
        """Return each observation that falls in any slice exactly once, with the start time of its ``segment``."""
        segment, width = F.col("segment"), F.col("width")
        step_window = Window.partitionBy(*ANALYSIS_KEY, "step").orderBy(segment)
        start_sql = "greatest(slice_start, step)"
        stop_sql = "least(slice_stop, step + width - 1)"
        boundaries_df = _explode_to_bins(
            self._of_commands, "slice_start", "slice_stop", width
        ).selectExpr(
            *ANALYSIS_KEY,
            "width",
            "step",
            f"stack(2, {start_sql}, {stop_sql}, {stop_sql} + 1, NULL) AS (segment, reach)",
        )
        segments_df = (
            boundaries_df.groupBy(*ANALYSIS_KEY, "width", "step", "segment")
            .agg(F.max("reach").alias("reach"))
            .withColumns(
                {
                    "segment_stop": F.lead(segment).over(step_window) - 1,
                    "reach": F.max("reach").over(step_window),
                }
            )
            .filter("reach >= segment")
        )
        bin_size = F.expr(_SEGMENT_BIN_SIZE_SQL)
        binned_segments_df = materialize(
            _explode_to_bins(segments_df, "segment", "segment_stop", bin_size).drop(
                "width", "reach"
            )
        )
        return _binned_range_join(
            observations_df, "ts", binned_segments_df, bin_size
        ).filter("ts BETWEEN segment AND segment_stop")

    def histories(
        self, observations_df: DataFrame, series_cols: Sequence[str], value: Column
    ) -> DataFrame:
        """Collect a ``history`` of ``value`` by segment per series, VP and ``step``, covering that step and the next.

        This is the only shuffle of the observations, and it is the same regardless of the number of commands.
        """
        width = F.col("width")
        step = bucket_start(F.col("segment"), width)
        entry = F.struct("segment", *self._stamps[:1], value.alias("seen"))
        return (
            repartition_for_grouping(
                self.locate(observations_df), *ANALYSIS_KEY, *series_cols, "vp"
            )
            .withColumn("step", F.explode(F.array(step - width, step)))
            .groupBy(*ANALYSIS_KEY, "step", *series_cols, *self._stamps[1:], "vp")
            .agg(F.sort_array(F.collect_set(entry)).alias("history"))
        )

    def views(self, histories_df: DataFrame) -> DataFrame:
        """Join each history to the distinct slices it overlaps, adding the set of values ``seen`` in each slice.

        Each row holds all of a VP's data for a slice, so rows can be aggregated in the task that produces them.
        With ``by_turn``, ``asked_turn`` is the turn of the first command that requested the slice.
        """

        def is_in_slice(entry: Column) -> Column:
            in_time_range = entry.segment.between(
                F.col("slice_start"), F.col("slice_stop")
            )
            return (
                in_time_range
                & F.col("turn").between(entry.first_turn, F.col("last_turn"))
                if self._stamps
                else in_time_range
            )

        step = bucket_start(F.col("slice_start"), F.col("width")).alias("step")
        first_request_turn = F.min("asked_turn" if self._stamps else F.lit(0)).alias(
            "asked_turn"
        )
        slices_df = self._of_commands.groupBy(*self.key, "bucket", step).agg(
            first_request_turn
        )
        candidates_df = join_lookup(
            histories_df, slices_df, [*ANALYSIS_KEY, "step"], histories_df.columns
        )
        # Wrap the set in a generator so the optimizer does not inline and recompute it at every use.
        slice_values = F.explode(
            F.array(F.array_distinct(F.filter("history", is_in_slice).seen))
        )
        return (
            candidates_df.withColumn("seen", slice_values)
            .filter(F.size("seen") > 0)
            .drop("history", "step")
        )

    def assign(self, summary_df: DataFrame, time_col: str) -> DataFrame:
        """Join each summary row to the distinct slices containing its ``time_col``, adding their ``key`` and ``bucket``."""
        bin_size = F.col("width")
        binned_slices_df = _explode_to_bins(
            self._of_commands.drop("command_id").distinct(),
            "slice_start",
            "slice_stop",
            bin_size,
        )
        candidates_df = _binned_range_join(
            summary_df, time_col, binned_slices_df.drop("width"), bin_size, reduced=True
        )
        return candidates_df.filter(f"{time_col} BETWEEN slice_start AND slice_stop")

    def hand_out(self, slice_results_df: DataFrame) -> DataFrame:
        """Join per-slice results back to their commands to get results per ``command_id``."""
        command_slices_df = self._of_commands.drop("width")
        result_cols = [
            name for name in slice_results_df.columns if name not in self.key
        ]
        command_results_df = join_lookup(
            slice_results_df,
            command_slices_df,
            [*self.key, "bucket"],
            result_cols,
            salts=2,
            reduced=True,
        )
        return command_results_df.select("command_id", *result_cols)


def _explode_to_bins(
    intervals_df: DataFrame, start_col: str, stop_col: str, bin_size: Column
) -> DataFrame:
    """Explode each interval into one row per overlapping bin (``step``) of ``bin_size`` seconds."""
    bin_starts = F.sequence(
        bucket_start(F.col(start_col), bin_size),
        bucket_start(F.col(stop_col), bin_size),
        bin_size,
    )
    return intervals_df.withColumn("step", F.explode(bin_starts))


def _binned_range_join(
    df: DataFrame,
    time_col: str,
    intervals_df: DataFrame,
    bin_size: Column,
    reduced: bool = False,
) -> DataFrame:
    """Join rows to intervals on analysis key and time bin, turning a range join into an equi-join."""
    binned_df = df.withColumn("step", bucket_start(F.col(time_col), bin_size))
    salt_cols = ["vp" if "vp" in df.columns else time_col]
    return join_lookup(
        binned_df, intervals_df, [*ANALYSIS_KEY, "step"], salt_cols, reduced=reduced
    ).drop("step")
