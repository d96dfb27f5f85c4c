"""Validate fitted models against direct solutions and held-out accuracy."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyturn.model import STATES
from keyturn.operators import adoption_curves, behaviour, failure_risk, fault_effects
from keyturn.plans import models
from keyturn.workspace import Workspace
from tests.support import assert_same_rows, run_reference_sql_arrow, run_reference_sql

LOCAL_ADDRESSES = {"10.0.0.1", "172.16.0.1", "::1"}


def assert_optimal_effects(result: list, rates: dict[tuple[int, str], float]) -> None:
    column_index = {(row.kind, row.subject): n for n, row in enumerate(result)}
    design = np.zeros((len(rates), len(result)))
    for design_row, (zone_id, address) in zip(design, rates, strict=True):
        design_row[
            [column_index["zone", str(zone_id)], column_index["resolver", address]]
        ] = 1
    rate_sums = design.T @ np.array(list(rates.values()))
    assert [row.cells for row in result] == design.sum(axis=0).tolist()
    assert [row.mean_rate for row in result] == pytest.approx(
        rate_sums / design.sum(axis=0)
    )
    optimum = np.linalg.solve(design.T @ design + np.eye(len(result)), rate_sums)
    assert [row.effect for row in result] == pytest.approx(
        optimum, abs=fault_effects.TOLERANCE
    )


def test_fault_effects_match_ridge_regression_solution(spark, odd_dir):
    outcomes = defaultdict(list)
    for row in run_reference_sql("load_observations", odd_dir):
        address = row.vp.partition("_")[2]
        if (
            row.query_type == "valid"
            and row.return_code in ("NOERROR", "SERVFAIL")
            and address not in LOCAL_ADDRESSES
        ):
            outcomes[row.zone_id, address].append(row.return_code == "SERVFAIL")
    rates = {cell: np.mean(failed) for cell, failed in outcomes.items()}
    assert_optimal_effects(models.fault_attribution(spark, odd_dir).collect(), rates)


def test_fault_effects_converge_on_skewed_keys_and_chain_graph(spark):
    rng = np.random.default_rng(0)
    cells = [(0, f"r{n}") for n in range(300)] + [(n, "r0") for n in range(1, 200)]
    cells += [(500 + n, f"c{n + offset}") for n in range(40) for offset in (0, 1)]
    rates = {cell: float(rng.random() ** 3) for cell in cells}
    rates_df = spark.createDataFrame(
        [(*cell, rate) for cell, rate in rates.items()], ["zone_id", "address", "rate"]
    )
    assert_optimal_effects(fault_effects.fit_effects(rates_df).collect(), rates)


def distance_to_optimum(weights, x, successes, trials=1) -> float:
    """Return the gradient norm, which the L2 penalty makes an upper bound on the distance to the optimum."""
    design = np.column_stack([np.ones(len(x)), x])
    probability = (1 + np.tanh(design @ weights / 2)) / 2
    return np.linalg.norm(
        design.T @ (trials * probability - np.asarray(successes, float)) + weights
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_adoption_curves_are_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    answers = run_reference_sql_arrow("answers_on_new_keys", data_dir).to_pandas()
    answers = answers.query("monitoring_goal == 'propdelay' and elapsed >= 0")
    answers_by_key = dict(iter(answers.groupby(["zone_id", "key_class", "key_tag"])))
    result = models.propagation_curve_fit(spark, data_dir).collect()
    assert result and {row[:3] for row in result} == answers_by_key.keys()
    for row in result:
        examples = answers_by_key[row[:3]]
        assert (row.examples, row.positives) == (len(examples), examples.has_key.sum())
        elapsed_ttls = examples.elapsed / examples.width
        assert (
            distance_to_optimum(
                [row.intercept, row.slope], elapsed_ttls, examples.has_key
            )
            < 0.005
        )


def test_logistic_fit_converges_on_degenerate_counts_and_separates_large_ages_one_minute_apart(
    spark,
):
    cases = [
        ([0.0], [1], [1]),
        ([0.0, 3e5], [5, 9], [5, 9]),
        ([0.5, 0.6], [10**7, 10**7], [0, 10**7]),
        ([1e6, 2e6], [9, 9], [0, 0]),
        ([299_968 / 3600, 300_028 / 3600], [500, 500], [0, 500]),
    ]
    rows = [
        (case_id, *point)
        for case_id, case in enumerate(cases)
        for point in zip(*case, strict=True)
    ]
    counts_df = spark.createDataFrame(
        rows, "number int, x double, examples long, positives long"
    )
    fits = sorted(adoption_curves.fit_logistic_curves(counts_df, ["number"]).collect())
    for fit, (x, trials, successes) in zip(fits, cases, strict=True):
        assert (
            distance_to_optimum(
                [fit.intercept, fit.slope], x, successes, np.array(trials)
            )
            < 0.005
        )


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_failure_model_auc_is_comparable_to_baseline_and_scores_match_after_reload(
    spark, request, tables, work_dir
):
    data_dir = request.getfixturevalue(tables)
    states = (
        run_reference_sql_arrow("vp_trust_states", data_dir)
        .to_pandas()
        .sort_values("bucket")
    )
    states["label"] = states.state.isin(["bogus", "inconsistent"])
    history = states.groupby(["zone_id", "target", "vp"]).label
    buckets = states.groupby("zone_id").bucket
    states["past_rate"] = (
        (history.cumsum() - states.label) / history.cumcount()
    ).fillna(0.5)
    held_out = states[
        buckets.rank(method="dense") * 3 > buckets.transform("nunique") * 2
    ]

    result_df = models.vp_failure_model(spark, data_dir, work_dir=work_dir)
    scored = held_out.merge(result_df.toPandas(), how="outer", validate="one_to_one")
    assert (scored.unreliable == scored.label).all() and scored.risk.between(0, 1).all()
    assert (
        roc_area(scored.risk, scored.label)
        >= roc_area(scored.past_rate, scored.label) - 0.05
    )

    metrics = (
        Workspace(spark, data_dir, work_dir)
        .published("failure_model_quality")
        .where("score = 'risk'")
        .first()
    )
    assert metrics.roc_area == pytest.approx(roc_area(scored.risk, scored.label))
    assert_same_rows(
        models.vp_failure_model(spark, data_dir, model_dir=metrics.model_dir), result_df
    )


def test_features_do_not_leak_current_or_future_buckets(spark, odd_dir):
    states_df = Workspace(spark, odd_dir).trust_states()
    cutoff = states_df.agg(F.median("bucket")).first()[0]
    cutoff = states_df.where(F.col("bucket") <= cutoff).agg(F.max("bucket")).first()[0]
    perturbed_df = states_df.withColumn(
        "state", F.when(F.col("bucket") >= cutoff, "bogus").otherwise(F.col("state"))
    )
    expected_df, actual_df = (
        failure_risk.examples(df).where(F.col("bucket") <= cutoff).drop("unreliable")
        for df in (states_df, perturbed_df)
    )
    assert_same_rows(actual_df, expected_df)


def assert_converged_clusters(result: pd.DataFrame) -> None:
    points = result[behaviour.RATE_COLUMNS].to_numpy()
    centroids = result.groupby("cluster_id")[behaviour.RATE_COLUMNS].mean()
    assert list(centroids.index) == list(range(min(4, len(np.unique(points, axis=0)))))
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), result.cluster_id], abs=1e-9
    )
    assert (result.distance <= distances.min(axis=1) + 0.01).all()
    assert (result.distance**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2 + 1e-12


def test_behaviour_clusters_converge_and_are_deterministic(spark, odd_dir, work_dir):
    counts_by_vp = defaultdict(Counter)
    for row in run_reference_sql("vp_trust_states", odd_dir):
        counts_by_vp[row.vp][row.state] += 1
    result_df = models.vp_behaviour_clusters(spark, odd_dir, work_dir=work_dir)
    expected = [
        (vp, counts.total(), *(counts[state] / counts.total() for state in STATES))
        for vp, counts in counts_by_vp.items()
    ]
    assert_same_rows(result_df.drop("cluster_id", "distance"), expected)
    assert_converged_clusters(result_df.toPandas())
    assert_same_rows(
        behaviour.cluster_profiles(
            result_df.drop("cluster_id", "distance").repartition(5), 4
        ),
        result_df,
    )
    centroids_df = Workspace(spark, odd_dir, work_dir).published("behaviour_centres")
    assert_same_rows(
        centroids_df.select("cluster_id", "vps"),
        result_df.groupBy("cluster_id").count(),
    )


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    profiles = [
        ("a", 3, 1 / 3, 0.0, 2 / 3, 0.0),
        ("b", 6, 2 / 6, 0.0, 4 / 6, 0.0),
        ("c", 1, 0.0, 1.0, 0.0, 0.0),
    ]
    profiles_df = spark.createDataFrame(
        profiles, ["vp", "state_rows", *behaviour.RATE_COLUMNS]
    )
    assert_converged_clusters(behaviour.cluster_profiles(profiles_df, 4).toPandas())
