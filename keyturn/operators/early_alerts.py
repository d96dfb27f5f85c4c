"""Early alerts for a rising bogus share, based on ``compute_family_totals`` for each bucket as of each ``poll``.

A bucket is *classified* if any VP has a state after its final poll. Only classified buckets count toward a baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.functions.times import start_of_day
from keyturn.operators.trust import POLLS_PER_BUCKET
from keyturn.operators.trust_history import (
    ALERT_THRESHOLD_POINTS,
    BASELINE_BUCKETS,
    compare_to_baseline,
)

_FAMILY_KEY = ["zone_id", "target"]
FAMILY_DAY_KEY = [*_FAMILY_KEY, "day"]


def _is_final_classified_poll() -> Column:
    return (F.col("poll") == POLLS_PER_BUCKET) & (F.col("total") > 0)


def filter_by_days(df: DataFrame, days: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep rows whose bucket starts on one of the ``days`` for their zone and family; ``left_anti`` keeps the rest."""
    return (
        df.withColumn("day", start_of_day(F.col("bucket")))
        .join(days, FAMILY_DAY_KEY, how)
        .select(df.columns)
    )


def get_evaluable_days(totals: DataFrame) -> DataFrame:
    """Return the days with a non-empty poll per zone and family, with their count of ``classified`` buckets."""
    evaluable_polls = totals.filter("total > 0").withColumn(
        "day", start_of_day(F.col("bucket"))
    )
    return evaluable_polls.groupBy(FAMILY_DAY_KEY).agg(
        F.count_if(_is_final_classified_poll()).alias("classified")
    )


def get_affected_and_lookback_days(
    days: DataFrame, changed_days: DataFrame
) -> DataFrame:
    """Return the days ``affected`` by ``changed_days``, plus the lookback days needed for their baselines.

    ``days`` is the output of ``get_evaluable_days``. A day depends on an earlier one if fewer than
    ``BASELINE_BUCKETS`` classified buckets lie between them.
    """
    day_window = Window.partitionBy(_FAMILY_KEY).orderBy("day")
    forward_window = day_window.rowsBetween(0, Window.unboundedFollowing)
    running_total = F.sum("classified").over(day_window)
    gap_since_change = F.col("before") - F.max(
        F.when(F.col("touched"), F.col("through"))
    ).over(day_window)
    gap_to_affected = F.min(F.when(F.col("affected"), F.col("before"))).over(
        forward_window
    ) - F.col("through")
    return (
        days.join(
            changed_days.withColumn("touched", F.lit(True)), FAMILY_DAY_KEY, "full"
        )
        .fillna(0, "classified")
        .withColumns(
            {"through": running_total, "before": running_total - F.col("classified")}
        )
        .withColumn("affected", gap_since_change < BASELINE_BUCKETS)
        .withColumn("needed", gap_to_affected < BASELINE_BUCKETS)
        .filter("needed")
        .select(*FAMILY_DAY_KEY, "affected")
    )


def notices(totals: DataFrame) -> DataFrame:
    """Return the polls at which a bucket's alert state changed, with the ``event`` and bogus and baseline shares."""
    preceding = (
        Window.partitionBy(_FAMILY_KEY)
        .orderBy("bucket", "poll")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    indexed = totals.withColumn(
        "place", F.count_if(_is_final_classified_poll()).over(preceding)
    )
    baselines = (
        indexed.filter(_is_final_classified_poll())
        .withColumn(
            "place",
            F.explode(
                F.sequence(F.col("place") + 1, F.col("place") + BASELINE_BUCKETS)
            ),
        )
        .groupBy(*_FAMILY_KEY, "place")
        .agg(F.sum("bogus").alias("was_bogus"), F.sum("total").alias("was_total"))
    )
    meets_threshold = F.col("bogus") * 100 >= F.col("total") * ALERT_THRESHOLD_POINTS
    was_alarming = F.lag("alarming", 1, False).over(
        Window.partitionBy(*_FAMILY_KEY, "bucket").orderBy("poll")
    )
    event = (
        F.when(~F.col("alarming"), "withdrawn")
        .when(F.isnull("was_total"), "started_high")
        .otherwise("raised")
    )
    return (
        compare_to_baseline(indexed.join(baselines, [*_FAMILY_KEY, "place"], "left"))
        .withColumn(
            "alarming", (F.col("total") > 0) & F.coalesce("jumped", meets_threshold)
        )
        .withColumn("turned", F.col("alarming") != was_alarming)
        .filter("turned")
        .select(
            *("zone_id", "bucket", "target", "poll"),
            (
                F.col("bucket")
                + F.ceil(F.col("poll") * F.col("width") / POLLS_PER_BUCKET)
            ).alias("as_of_ts"),
            event.alias("event"),
            *("total", "bogus_share", "baseline_share"),
        )
    )
