"""High-water marks per measurement, derived from per-file statistics that are computed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.functions.bloom import might_contain
from keyturn.joins import fits_broadcast, join_lookup
from keyturn.model import MEASUREMENT_KEY
from keyturn.sources.schemas import BOOL, LONG, TEXT, build_schema
from keyturn.sources.scratch import materialize

# ``inherited`` flags files that came with the input. ``n_since`` counts the rows at or after ``counted_from``.
FILE_MARKS_SCHEMA = build_schema(
    build_schema(
        file=TEXT,
        inherited=BOOL,
        msm_id=LONG,
        monitoring_goal=TEXT,
        query_type=TEXT,
        target=TEXT,
    ),
    **dict.fromkeys(["counted_from", "first_ts", "last_ts", "n_rows", "n_since"], LONG),
)
# Grouping key for the rows of one measurement in one file.
_FILE_MEASUREMENT_KEY = ["file", "inherited", *MEASUREMENT_KEY]


def _get_registration_times(measurements: DataFrame) -> DataFrame:
    return measurements.select(*MEASUREMENT_KEY, F.col("ts").alias("registered_ts"))


def file_marks(stored_rows: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compute ``FILE_MARKS_SCHEMA`` statistics per ``file`` and measurement, with ``n_since`` counted from registration."""
    registrations = _get_registration_times(measurements)
    since_count = F.expr("count_if(ts >= registered_ts) AS n_since")
    base_aggs = (
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_rows"),
    )
    if fits_broadcast(measurements):
        rows = join_lookup(stored_rows, registrations, MEASUREMENT_KEY, ["ts"], "left")
        return rows.groupBy(
            *_FILE_MEASUREMENT_KEY, F.col("registered_ts").alias("counted_from")
        ).agg(*base_aggs, since_count)

    # The join may shuffle, so pre-aggregate per file and measurement. Rescan only groups that span their registration time.
    aggregated = stored_rows.groupBy(_FILE_MEASUREMENT_KEY).agg(
        *base_aggs, F.count("ts").alias("n_timed")
    )
    file_stats = materialize(
        join_lookup(
            aggregated, registrations, MEASUREMENT_KEY, ["file"], "left", salts=1
        )
    )
    spanning_groups = file_stats.filter(
        "first_ts < registered_ts AND registered_ts <= last_ts"
    )
    marks = file_stats.withColumn(
        "n_since", F.expr("if(first_ts >= registered_ts, n_timed, 0)")
    )
    if not spanning_groups.isEmpty():
        cutoffs = spanning_groups.select(registrations.columns).distinct()
        rows = stored_rows.filter(
            might_contain(cutoffs.select("msm_id"), F.xxhash64("msm_id"))
        )
        join_key = [*_FILE_MEASUREMENT_KEY, "registered_ts"]
        recounts = (
            join_lookup(rows, cutoffs, MEASUREMENT_KEY, ["ts"])
            .groupBy(join_key)
            .agg(since_count.alias("n_counted"))
        )
        marks = marks.join(recounts.hint("merge"), join_key, "left").withColumn(
            "n_since", F.coalesce("n_counted", "n_since")
        )
    return marks.withColumnRenamed("registered_ts", "counted_from").select(
        FILE_MARKS_SCHEMA.names
    )


def get_marks_since_registration(
    marks: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Return the high-water ``mark`` and ``stored_rows`` count per file and measurement with rows since registration.

    The count is null if the registration time now falls within the file's time range and differs from ``counted_from``.
    """
    row_count = F.expr(
        "CASE WHEN first_ts >= registered_ts THEN n_rows WHEN counted_from = registered_ts THEN n_since END"
    )
    return (
        join_lookup(
            marks, _get_registration_times(measurements), MEASUREMENT_KEY, ["file"]
        )
        .filter("last_ts >= registered_ts")
        .groupBy("file", "msm_id")
        .agg(F.max("last_ts").alias("mark"), F.max(row_count).alias("stored_rows"))
    )


def aggregate_high_water_marks(
    measurements: DataFrame, per_file_marks: DataFrame
) -> DataFrame:
    """Aggregate the output of ``get_marks_since_registration`` across files, for every measurement."""
    totals = per_file_marks.groupBy("msm_id").agg(
        F.max("mark").alias("mark"), F.sum("stored_rows").alias("stored_rows")
    )
    return (
        measurements.select("msm_id")
        .join(totals, "msm_id", "left")
        .fillna(0, "stored_rows")
    )
