"""Time-ordered window operations that avoid sorting a key's full history in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.functions.grouping import prepend_hash_key
from keyturn.functions.times import bucket_start, start_of_day
from keyturn.model import DAY_S
from keyturn.sources.scratch import materialize


def accumulate(
    rows: DataFrame,
    value: str,
    aggregate: Callable[[str], Column],
    keys: Sequence[str],
    seconds: Column,
) -> DataFrame:
    """Replace ``value`` with its running sum, minimum or maximum per key, up to and including ``seconds``.

    The window is partitioned by day. Each partition is seeded with a carry-over row that aggregates all prior days.
    """
    timestamped_df = (
        materialize(rows)
        .withColumn("at", seconds)
        .withColumn("day", start_of_day(F.col("at")))
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        timestamped_df.groupBy(*keys, "day")
        .agg(aggregate(value).alias(value))
        .withColumns(
            {
                value: aggregate(value).over(prior_days_window),
                "at": F.col("day"),
                "carried": F.lit(True),
            }
        )
    )
    return (
        timestamped_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn(
            value, aggregate(value).over(Window.partitionBy(*keys, "day").orderBy("at"))
        )
        .filter(F.col("carried").isNull())
        .select(rows.columns)
    )


def in_periods(rows: DataFrame, look_back: Column) -> DataFrame:
    """Add a ``period`` partition column for windows that only depend on the last ``look_back`` seconds.

    Rows within ``look_back`` of the end of their period are duplicated into the next one. Use ``without_repeats``
    to drop the duplicates.
    """
    ts = F.col("ts")
    period_length = F.greatest(look_back, F.lit(DAY_S))
    periods = F.sequence(
        bucket_start(ts, period_length),
        bucket_start(ts + look_back, period_length),
        period_length,
    )
    return rows.withColumn("period", F.explode(periods))


def without_repeats(rows: DataFrame) -> DataFrame:
    """Drop the duplicate rows and the ``period`` column added by ``in_periods``."""
    return rows.filter("ts >= period").drop("period")


def changes(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the rows whose non-null ``value`` differs from the key's preceding value, added as ``previous``.

    Rows equal to both neighbours are first dropped within each day, so the per-key window only sorts run boundaries.
    """
    daily_window = Window.partitionBy(*prepend_hash_key(*keys, "day")).orderBy("ts")
    equals_neighbours = (F.lag(value).over(daily_window) == F.col(value)) & (
        F.lead(value).over(daily_window) == F.col(value)
    )
    return (
        rows.withColumn("day", start_of_day(F.col("ts")))
        .withColumn("steady", equals_neighbours)
        .filter("steady IS NOT TRUE")
        .withColumn(
            "previous", F.lag(value).over(Window.partitionBy(*keys).orderBy("ts"))
        )
        .filter(F.col("previous") != F.col(value))
        .drop("day", "steady")
    )


def runs(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    **extremes: Callable[[str], Column],
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value`` into runs with ``first_ts``, ``last_ts`` and ``polls``.

    This gaps-and-islands grouping is done per day first, so the per-key window only sorts daily runs. ``extremes``
    maps additional columns to their aggregate function (minimum or maximum).
    """
    aggregations = {"first_ts": F.min, "last_ts": F.max, "polls": F.sum, **extremes}

    def merge_adjacent_runs(runs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        time_window = Window.partitionBy(*group_cols).orderBy("first_ts")
        return (
            runs_df.withColumn(
                "begins", ~F.lag(value).over(time_window).eqNullSafe(F.col(value))
            )
            .withColumn("run", F.count_if("begins").over(time_window))
            .groupBy(*group_cols, "run", value)
            .agg(
                *(
                    aggregate(name).alias(name)
                    for name, aggregate in aggregations.items()
                )
            )
            .drop("run")
        )

    ts = F.col("ts")
    single_row_runs_df = rows.withColumns(
        {"day": start_of_day(ts), "first_ts": ts, "last_ts": ts, "polls": F.lit(1)}
    )
    return merge_adjacent_runs(
        merge_adjacent_runs(single_row_runs_df, [*keys, "day"]), keys
    )
