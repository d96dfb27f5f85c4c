"""Server and resolver metrics from raw responses: TTLs, message sizes, response times and arrival lag.

``enriched_results`` is always the output of ``enrich_results``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.functions.dns_messages import DNSKEY, DS
from keyturn.functions.times import bucket_start, utc_date
from keyturn.model import HOUR_S, OVERLAP_S, UDP_PAYLOAD_BYTES
from keyturn.operators.responses import (
    RESPONSE_KEY,
    extract_answer_records,
    is_zone_key,
    extract_response_field,
    explode_responses,
    enrich_results,
    with_decoded_messages,
)
from keyturn.sources.scratch import materialize

TARGET_HOUR_KEY = ["zone_id", "monitoring_goal", "target", "hour_ts"]

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1000


def _explode_hourly_responses(enriched_results: DataFrame) -> DataFrame:
    return explode_responses(enriched_results).withColumn(
        "hour_ts", bucket_start(F.col("ts"), HOUR_S)
    )


def _has_valid_response_time() -> Column:
    """Check that ``rt`` is non-negative and finite. Spark orders NaN above infinity, so NaN is excluded too."""
    return (F.col("rt") >= 0) & (F.col("rt") < float("inf"))


def _approx_quantiles(
    column: Column | str, probabilities: Mapping[str, float]
) -> list[Column]:
    estimates = F.percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def count_ttl_violations(enriched_results: DataFrame) -> DataFrame:
    """Count propagation responses whose TTL exceeds the configured TTL, per zone, record type and resolver."""
    resolver_key = ["zone_id", "query_type", "dst_addr"]
    queried_type = F.when(F.col("query_type") == "dnskey", DNSKEY).when(
        F.col("query_type") == "ds", DS
    )
    return (
        extract_answer_records(
            explode_responses(enriched_results).filter(F.col("dst_addr").isNotNull())
        )
        .filter(
            (F.col("rr_type") == queried_type) & (F.col("owner") == F.col("zone_name"))
        )
        .groupBy("zone_id", "query_type", "width", *RESPONSE_KEY)
        .agg(F.max("ttl").alias("ttl"))
        .groupBy(resolver_key)
        .agg(
            F.count("*").alias("readings"),
            F.max("ttl").alias("max_ttl"),
            F.max("width").cast("int").alias("configured_ttl"),
            F.count_if(F.col("ttl") > F.col("width")).alias("stretched"),
        )
    )


def compute_hourly_sizes(enriched_results: DataFrame) -> DataFrame:
    """Compute size statistics and oversized/truncated counts of distinct well-formed messages per target and hour."""
    size = F.col("message.size_bytes")
    distinct_responses = (
        _explode_hourly_responses(enriched_results)
        .select(*TARGET_HOUR_KEY, *RESPONSE_KEY, "abuf")
        .dropna(subset="abuf")
        .distinct()
    )
    return (
        with_decoded_messages(distinct_responses)
        .filter(F.col("message").isNotNull())
        .groupBy(TARGET_HOUR_KEY)
        .agg(
            F.count("*").alias("responses"),
            F.avg(size).alias("mean_bytes"),
            F.max(size).alias("max_bytes"),
            F.count_if(size > UDP_PAYLOAD_BYTES).alias("oversized"),
            F.count_if("message.truncated").alias("truncated"),
        )
    )


def compute_hourly_response_times(results: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of valid response times per target and hour."""
    quantiles = _approx_quantiles("rt", {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99})
    timed_responses = enrich_results(
        extract_response_field(results, "result.rt").filter(_has_valid_response_time()),
        registry,
    )
    hourly_responses = timed_responses.withColumn(
        "hour_ts", bucket_start(F.col("timestamp"), HOUR_S)
    )
    return hourly_responses.groupBy(TARGET_HOUR_KEY).agg(
        F.count("*").alias("n"), *quantiles
    )


def compute_daily_arrival_lags(enriched_results: DataFrame) -> DataFrame:
    """Compute approximate arrival lag quantiles and count lags above ``OVERLAP_S``, per monitoring goal and day."""
    lag = F.col("stored_timestamp") - F.col("timestamp")
    return (
        enriched_results.filter(lag.isNotNull())
        .groupBy("monitoring_goal", utc_date(F.col("timestamp")).alias("utc_day"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(lag > OVERLAP_S).alias("late"),
            *_approx_quantiles(lag, {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}),
        )
        .withColumn("utc_day", F.col("utc_day").cast("string"))
    )


def compute_hourly_server_stats(enriched_results: DataFrame) -> DataFrame:
    """Compute distinct responses, timeouts, errors and median response time per name server and hour, across zones.

    ``rolling_zones`` counts the zones whose keys changed at that server in that hour.
    """
    rrset_key = ["zone_id", "query_type", "target"]
    raw_responses = _explode_hourly_responses(enriched_results).select(
        *rrset_key, "zone_name", "hour_ts", *RESPONSE_KEY, "rt", "abuf"
    )
    key_tags = F.sort_array(
        F.array_distinct(F.filter("message.answers", is_zone_key)["key_tag"])
    )
    responses = materialize(
        with_decoded_messages(raw_responses.distinct()).select(
            *(
                *rrset_key,
                "hour_ts",
                F.when(_has_valid_response_time(), F.col("rt")).alias("rt"),
            ),
            F.col("abuf").isNull().alias("timed_out"),
            (F.col("abuf").isNotNull() & ~F.col("message.rcode").eqNullSafe(0)).alias(
                "erred"
            ),
            F.when(
                (F.array_size(key_tags) > 0) & ~F.col("message.truncated"),
                F.xxhash64(key_tags),
            ).alias("key_set"),
        )
    )
    rrset_window = Window.partitionBy(rrset_key).orderBy("hour_ts")
    single_key_set = F.when(F.min("key_set") == F.max("key_set"), F.min("key_set"))
    rollover_counts = (
        responses.dropna(subset="key_set")
        .groupBy(*rrset_key, "hour_ts")
        .agg(single_key_set.alias("only_set"))
        .withColumn(
            "changed",
            F.col("only_set").isNull()
            | (F.col("only_set") != F.lag("only_set").over(rrset_window)),
        )
        .filter("changed")
        .groupBy("target", "hour_ts")
        .agg(F.count_distinct("zone_id").alias("rolling_zones"))
    )
    hourly_stats = responses.groupBy("target", "hour_ts").agg(
        F.count("*").alias("responses"),
        F.count_if("timed_out").alias("timeouts"),
        F.count_if("erred").alias("errors"),
        *_approx_quantiles("rt", {"median_ms": 0.5}),
    )
    return hourly_stats.join(rollover_counts, ["target", "hour_ts"], "left").fillna(
        0, "rolling_zones"
    )


def score_hourly_anomalies(
    hourly_stats: DataFrame, threshold: float, min_hours: int
) -> DataFrame:
    """Score each row of ``compute_hourly_server_stats`` against a baseline and list its ``symptoms``.

    Baseline rates are pooled over the other hours, and the baseline response time is the median of the hourly
    medians. A server with at least ``min_hours`` hours of data uses its own baseline; otherwise the fleet-wide
    one is used, as recorded in ``baseline``. Scores are z-scores: standard deviations above the baseline. An hour
    with no other hour to compare against has a null ``baseline`` and a null ``anomalous``.
    """
    hourly_stats = materialize(hourly_stats)
    server_window = Window.partitionBy("target")
    responses = F.col("responses")
    uses_server_baseline = F.col("baseline") == "server"
    count_cols = ("responses", "timeouts", "errors")
    fleet_stats = hourly_stats.agg(
        *(F.sum(name).alias(name) for name in count_cols),
        *_approx_quantiles("median_ms", {"ms": 0.5}),
    ).first()
    fleet_ms = F.lit(fleet_stats.ms).cast("double")
    fleet_mad = hourly_stats.agg(
        F.percentile_approx(F.abs(F.log1p("median_ms") - F.log1p(fleet_ms)), 0.5)
    ).first()[0]

    def sum_other_hours(count_col: str) -> Column:
        return F.when(
            uses_server_baseline, F.sum(count_col).over(server_window)
        ).otherwise(fleet_stats[count_col]) - F.col(count_col)

    def rate_z_score(count_col: str, baseline_col: str) -> Column:
        # The arcsine transform, 2 * asin(sqrt(p)), stabilizes the variance of a rate over n responses at 1 / n.
        effect_size = 2 * (
            F.asin(F.sqrt(F.col(count_col) / responses)) - F.asin(F.sqrt(baseline_col))
        )
        return effect_size / F.sqrt(
            1 / responses + F.try_divide(F.lit(1), "other_responses")
        )

    baselines = {
        "other_responses": sum_other_hours("responses"),
        "usual_timeout_rate": F.try_divide(
            sum_other_hours("timeouts"), sum_other_hours("responses")
        ),
        "usual_error_rate": F.try_divide(
            sum_other_hours("errors"), sum_other_hours("responses")
        ),
        "usual_ms": F.when(
            uses_server_baseline, F.median("median_ms").over(server_window)
        ).otherwise(fleet_ms),
    }
    log_slowdown = F.log1p("median_ms") - F.log1p("usual_ms")
    mad = F.when(
        uses_server_baseline, F.median(F.abs(log_slowdown)).over(server_window)
    ).otherwise(fleet_mad)
    # Estimate the standard deviation from the median absolute deviation, floored at the sampling error and at 10%.
    stddev = F.greatest(1.4826 * mad, 1 / F.sqrt(responses), F.lit(0.1))
    scores = {
        "timeout_score": rate_z_score("timeouts", "usual_timeout_rate"),
        "error_score": rate_z_score("errors", "usual_error_rate"),
        "slowness_score": log_slowdown / stddev,
    }
    symptoms = F.concat_ws(
        ",",
        *(
            F.when(F.col(name) >= threshold, name.removesuffix("_score"))
            for name in scores
        ),
    )
    has_baseline = F.col("other_responses") > 0
    return (
        hourly_stats.withColumn(
            "baseline",
            F.when(F.count("*").over(server_window) >= min_hours, "server").otherwise(
                "fleet"
            ),
        )
        .withColumns(baselines)
        .withColumns(scores)
        .withColumn("symptoms", symptoms)
        .withColumns(
            {
                "anomalous": F.when(has_baseline, symptoms != ""),
                "baseline": F.when(has_baseline, F.col("baseline")),
            }
        )
        .drop("other_responses")
    )
