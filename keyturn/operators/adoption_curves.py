"""Model the probability that a resolver returns a new key as a function of time since its publication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.joins import join_lookup
from keyturn.model import DNS_KEY
from keyturn.operators.rollover import check_key_presence, seconds_since_publication
from keyturn.operators.timelines import filter_new_keys
from keyturn.sources.scratch import materialize, release, materialize_and_release

# With the L2 penalty, the gradient norm is an upper bound on the distance to the optimum.
_GRADIENT_TOLERANCE = 1e-3
_MIN_STEP_SIZE = 1e-9


def fit_adoption(observations: DataFrame, timeline: DataFrame) -> DataFrame:
    """Fit a logistic curve per new key to all resolver responses since its publication, with time measured in TTLs."""
    age = seconds_since_publication()
    counts = (
        check_key_presence(
            filter_new_keys(timeline), observations, ["ts", "width"], period=age >= 0
        )
        .groupBy(*DNS_KEY, (age / F.col("width")).alias("x"))
        .agg(F.count("*").alias("examples"), F.count_if("shows_key").alias("positives"))
    )
    return fit_logistic_curves(counts, DNS_KEY)


def fit_logistic_curves(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the totals and fitted ``intercept`` and ``slope`` for each group of ``counts (x, examples, positives)``.

    Minimises the negative log-likelihood plus an L2 penalty of half the squared coefficients. Each Newton iteration
    updates all groups in one aggregation, so groups can be of any size. A step that overshoots is halved.
    """
    counts = materialize(counts.select(*keys, "x", "examples", "positives"))
    totals = [F.sum(name).alias(name) for name in ("examples", "positives")]
    initial = dict.fromkeys(
        ["intercept", "slope", "intercept_step", "slope_step"], F.lit(0.0)
    )
    fits = (
        counts.groupBy(*keys)
        .agg(*totals)
        .withColumns({**initial, "loss": F.lit(float("inf")), "open": F.lit(True)})
    )
    while not fits.filter("open").isEmpty():
        trials = fits.filter("open").selectExpr(
            *keys, "intercept - intercept_step AS a", "slope - slope_step AS b"
        )
        evaluated = _evaluate_objective(join_lookup(counts, trials, keys, ["x"]), keys)
        fits = materialize_and_release(
            fits,
            _newton_step(fits.join(evaluated, list(keys), "left")).select(fits.columns),
        )
    result = materialize(fits).select(
        *keys, "examples", "positives", "intercept", "slope"
    )
    release(counts)
    return result


def _evaluate_objective(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's loss, gradient ``g`` and Hessian ``h`` at its trial coefficients ``a`` and ``b``."""
    margin = F.expr("a + b * x")
    x = F.col("x")
    examples = F.col("examples")
    positives = F.col("positives")
    negatives = F.expr("examples - positives")
    # Use the odds of the less likely outcome to avoid overflow and catastrophic cancellation.
    odds = F.exp(-F.abs(margin))
    min_prob = odds / (1 + odds)
    log_loss = examples * F.log1p(odds) + F.when(
        margin > 0, negatives * margin
    ).otherwise(-positives * margin)
    residual = F.when(margin > 0, negatives - examples * min_prob).otherwise(
        examples * min_prob - positives
    )
    weight = examples * min_prob * (1 - min_prob)
    return counts.groupBy(*keys, "a", "b").agg(
        (F.sum(log_loss) + F.expr("(a * a + b * b) / 2")).alias("trial_loss"),
        (F.sum(residual) + F.col("a")).alias("g_a"),
        (F.sum(residual * x) + F.col("b")).alias("g_b"),
        (F.sum(weight) + 1).alias("h_aa"),
        F.sum(weight * x).alias("h_ab"),
        (F.sum(weight * x * x) + 1).alias("h_bb"),
    )


def _newton_step(fits: DataFrame) -> DataFrame:
    """Accept the trial and compute the next Newton step if the loss fell or is still falling; else halve the step."""
    is_improved = F.expr(
        "trial_loss < loss OR g_a * intercept_step + g_b * slope_step > 0"
    )
    determinant = F.expr("greatest(h_aa * h_bb - h_ab * h_ab, h_aa + h_bb - 1)")
    accepted = {
        "intercept": F.col("a"),
        "slope": F.col("b"),
        "loss": F.col("trial_loss"),
        "intercept_step": F.expr("h_bb * g_a - h_ab * g_b") / determinant,
        "slope_step": F.expr("h_aa * g_b - h_ab * g_a") / determinant,
        "open": F.hypot("g_a", "g_b") > _GRADIENT_TOLERANCE,
    }
    rejected = {
        name: F.col(name) / 2 if name.endswith("_step") else F.col(name)
        for name in accepted
    }
    updated = fits.withColumns(
        {
            name: F.when(is_improved, value).otherwise(rejected[name])
            for name, value in accepted.items()
        }
    )
    exceeds_min_step = [
        F.abs(f"{name}_step") > _MIN_STEP_SIZE * F.abs(name)
        for name in ("intercept", "slope")
    ]
    return updated.withColumn(
        "open", F.col("open") & (exceeds_min_step[0] | exceeds_min_step[1])
    )
