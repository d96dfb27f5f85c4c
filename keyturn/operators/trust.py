"""Determine whether resolvers can validate a zone.

Each vantage point (VP) queries a correctly signed name (``valid``) and a deliberately broken one (``bogus``).
Its state in a bucket depends on which of NOERROR and SERVFAIL it received for each. ``report_key`` always
lists the columns that identify a report.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.functions.shares import report_percent
from keyturn.model import IP_FAMILIES, REPORTED_STATES, TEST_NAMES, UNRELIABLE_STATES
from keyturn.partitioning import repartition_for_grouping

ZONE_REPORT_KEY = ["zone_id"]
VP_BUCKET_KEY = ["bucket", "target", "vp"]
POLLS_PER_BUCKET = 4

# The (test name, return code) pairs that determine a state. Other return codes are ignored.
OUTCOMES = {
    "valid_noerror": ("valid", "NOERROR"),
    "valid_servfail": ("valid", "SERVFAIL"),
    "bogus_noerror": ("bogus", "NOERROR"),
    "bogus_servfail": ("bogus", "SERVFAIL"),
}

# A VP is in a state if it had exactly these outcomes. Any other combination is inconsistent.
STATE_OUTCOMES = {
    "secure": {"valid_noerror", "bogus_servfail"},
    "insecure": {"valid_noerror", "bogus_noerror"},
    "bogus": {"valid_servfail", "bogus_servfail"},
}

# Each condition must match at least one of a zone's responses for states to be distinguishable.
_SUFFICIENCY_CONDITIONS = [
    *(f"query_type = '{name}'" for name in TEST_NAMES),
    "return_code = 'NOERROR'",
    "return_code = 'SERVFAIL'",
]


def is_outcome(name: str) -> Column:
    """Check whether a response matches ``OUTCOMES[name]``."""
    test_name, return_code = OUTCOMES[name]
    return F.expr(f"query_type = '{test_name}' AND return_code = '{return_code}'")


def count_outcomes(
    observations: DataFrame, report_key: Sequence[str], *also: Column
) -> DataFrame:
    """Count each of ``OUTCOMES`` per bucket, target and VP, along with any extra aggregates in ``also``."""
    counts = (F.count_if(is_outcome(name)).alias(name) for name in OUTCOMES)
    return (
        repartition_for_grouping(observations, *report_key, *VP_BUCKET_KEY)
        .groupBy(*report_key, *VP_BUCKET_KEY)
        .agg(*counts, *also)
    )


def state_from_outcomes(has_outcome: Callable[[str], Column]) -> Column:
    """Derive a VP's state by applying the ``has_outcome`` predicate to each of ``OUTCOMES``."""
    state = F.when(F.lit(False), None)
    for name, outcomes in STATE_OUTCOMES.items():
        state = state.when(
            reduce(
                and_,
                (
                    (
                        has_outcome(outcome)
                        if outcome in outcomes
                        else ~has_outcome(outcome)
                    )
                    for outcome in OUTCOMES
                ),
            ),
            name,
        )
    return state.otherwise("inconsistent")


def latest_state(last_seen: Mapping[str, Column]) -> Column:
    """Derive a VP's state from its latest response per test name, given the latest timestamp of each outcome."""

    def is_latest(name: str) -> Column:
        same_test_timestamps = (
            ts
            for outcome, ts in last_seen.items()
            if OUTCOMES[outcome][0] == OUTCOMES[name][0]
        )
        return (last_seen[name] == F.greatest(*same_test_timestamps)).eqNullSafe(True)

    return state_from_outcomes(is_latest)


def classify(counts: DataFrame) -> DataFrame:
    """Add a ``state`` column to the output of ``count_outcomes``."""
    return counts.withColumn(
        "state", state_from_outcomes(lambda outcome: F.col(outcome) > 0)
    )


def compute_vp_states(
    observations: DataFrame, report_key: Sequence[str] = ZONE_REPORT_KEY
) -> DataFrame:
    """Compute the state of each VP for every bucket and IP family in which it responded."""
    return classify(count_outcomes(observations, report_key))


def is_unreliable() -> Column:
    """Check whether a row's state is one that a healthy zone should never cause."""
    return F.col("state").isin(*UNRELIABLE_STATES)


def count_states(states: Sequence[str] = REPORTED_STATES) -> list[Column]:
    """Return one row-count aggregate per state, aliased to the state name."""
    return [F.expr(f"count_if(state = '{state}') AS {state}") for state in states]


def classified_total() -> Column:
    """Sum the ``count_states`` columns. Inconsistent VPs are excluded from every share's denominator."""
    return F.expr(" + ".join(REPORTED_STATES))


def compute_family_totals(
    states: DataFrame,
    report_key: Sequence[str] = ZONE_REPORT_KEY,
    weight: str = "1",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count VPs per state and in ``total`` for each observed bucket and IP family, including families with no data.

    If a row of ``states`` represents several VPs, ``weight`` names the column holding their count. ``also``
    lists extra aggregates computed over the whole bucket.
    """

    def build_family_struct(family: str) -> Column:
        counts = (
            F.expr(
                f"sum(if(target = '{family}' AND state = '{state}', {weight}, 0)) AS {state}"
            )
            for state in REPORTED_STATES
        )
        return F.struct(F.lit(family).alias("target"), *counts)

    return (
        states.groupBy(*report_key, "bucket")
        .agg(F.array(*map(build_family_struct, IP_FAMILIES)).alias("families"), *also)
        .select("*", F.inline("families"))
        .drop("families")
        .withColumn("total", classified_total())
    )


def build_trust_report(
    totals: DataFrame, report_key: Sequence[str] = ZONE_REPORT_KEY
) -> DataFrame:
    """Unpivot the output of ``compute_family_totals`` to one row per state, with ``probes`` and ``share``."""
    unpivoted = totals.unpivot(
        [*report_key, "bucket", "target", "total"],
        list(REPORTED_STATES),
        "state",
        "probes",
    )
    return unpivoted.withColumn("share", report_percent("probes", "total")).drop(
        "total"
    )


def compute_totals_with_sufficiency_mask(observations: DataFrame) -> DataFrame:
    """Compute family totals per zone, with a ``variety`` bitmask of the sufficiency conditions met in each bucket."""
    bitmask = F.expr(
        " + ".join(
            f"if({condition}, {1 << bit}, 0)"
            for bit, condition in enumerate(_SUFFICIENCY_CONDITIONS)
        )
    )
    states = classify(
        count_outcomes(
            observations, ZONE_REPORT_KEY, F.bit_or(bitmask).alias("variety")
        )
    )
    return compute_family_totals(states, also=[F.bit_or("variety").alias("variety")])


def thin_zones(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zones that fail the ``check_data_sufficiency`` criteria, with their number of ``buckets``.

    ``totals`` is the output of ``compute_totals_with_sufficiency_mask``.
    """
    zone_stats = totals.groupBy("zone_id").agg(
        F.count_if(F.col("target") == IP_FAMILIES[0]).alias("buckets"),
        F.bit_or("variety").alias("variety"),
    )
    all_zone_stats = (
        zones.select("zone_id").join(zone_stats, "zone_id", "left").fillna(0)
    )
    return all_zone_stats.filter(
        f"buckets < 2 OR bit_count(variety) < {len(_SUFFICIENCY_CONDITIONS)}"
    ).drop("variety")


def check_data_sufficiency(observations: DataFrame, zones: DataFrame) -> DataFrame:
    """Check whether each zone has at least two buckets, both test names, and both NOERROR and SERVFAIL responses."""
    return_code = F.col("return_code")
    zone_stats = (
        observations.select("zone_id", "bucket", "query_type", "return_code")
        .distinct()
        .groupBy("zone_id")
        .agg(
            F.count_distinct("bucket").alias("buckets"),
            F.count_distinct("query_type").alias("query_types"),
            F.count_distinct(return_code).alias("return_codes"),
            (
                F.least(
                    F.count_if(return_code == "NOERROR"),
                    F.count_if(return_code == "SERVFAIL"),
                )
                > 0
            ).alias("decisive"),
        )
    )
    is_sufficient = (
        (F.col("buckets") >= 2)
        & (F.col("query_types") == len(TEST_NAMES))
        & F.col("decisive")
    )
    return (
        zones.select("zone_id")
        .join(zone_stats, "zone_id", "left")
        .fillna(0)
        .select(
            "zone_id",
            "buckets",
            "query_types",
            "return_codes",
            is_sufficient.alias("sufficient"),
        )
    )
