"""Quantiles of the beta distribution as a column expression.

The CDF is evaluated with the continued fraction of the incomplete beta function (NIST DLMF 8.17.22). The log-CDF is
concave in logit space, so Newton's method converges there from any starting point.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEWTON_STEPS = 10
# Shift the argument of Stirling's series up by this much, so that three terms are accurate to nine digits.
_STIRLING_SHIFT = 7


def _given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _log_gamma(x: Column) -> Column:
    z = x + _STIRLING_SHIFT
    series = (1 / 12 - (1 / 360 - 1 / 1260 / z**2) / z**2) / z
    rising_factorial = math.prod(x + i for i in range(_STIRLING_SHIFT))
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )


def _log_sigmoid(logit: Column) -> Column:
    return F.least(logit, F.lit(0.0)) - F.log1p(F.exp(-F.abs(logit)))


def _pdf_over_cdf(a: Column, b: Column, x: Column) -> Column:
    """Return the logit-space density at ``x`` divided by the CDF at ``x``. Valid for ``x`` up to about the mean."""

    def fold_term_pair(acc: Column, m: Column) -> Column:
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        return 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / (
            1 + even_term / acc
        )

    return a * F.aggregate(
        F.sequence(F.ceil(8 + 4 * F.cbrt(a + b)), F.lit(0)), F.lit(1.0), fold_term_pair
    )


def beta_quantile(a: Column, b: Column, probability: float) -> Column:
    """Return the ``probability`` quantile of the beta distribution with positive shape parameters ``a`` and ``b``."""

    def solve(params: Column) -> Column:
        def newton_step(logit: Column, x: Column, log_density: Column) -> Column:
            log_lower_tail = log_density - F.log(_pdf_over_cdf(params.a, params.b, x))
            upper_tail = F.exp(log_density) / _pdf_over_cdf(params.b, params.a, 1 - x)
            log_complement = F.log(F.greatest(1 - upper_tail, F.lit(1e-300)))
            log_cdf = F.when(
                x * (params.a + params.b + 2) < params.a + 1, log_lower_tail
            ).otherwise(log_complement)
            return _given(
                log_cdf,
                lambda log_p: logit
                - (log_p - math.log(probability)) * F.exp(log_p - log_density),
            )

        def refine_estimate(logit: Column, _: Column) -> Column:
            log_density = (
                params.a * _log_sigmoid(logit)
                + params.b * _log_sigmoid(-logit)
                - params.log_beta
            )
            current_point = F.struct(
                F.exp(_log_sigmoid(logit)).alias("x"), log_density.alias("log_density")
            )
            return _given(
                current_point,
                lambda point: newton_step(logit, point.x, point.log_density),
            )

        steps = F.sequence(F.lit(1), F.lit(_NEWTON_STEPS))
        return F.aggregate(
            steps,
            F.log(params.a / params.b),
            refine_estimate,
            lambda logit: F.exp(_log_sigmoid(logit)),
        )

    log_gammas = F.transform(F.array(a, b, a + b), _log_gamma)
    log_beta = _given(log_gammas, lambda terms: terms[0] + terms[1] - terms[2])
    return _given(
        F.struct(a.alias("a"), b.alias("b"), log_beta.alias("log_beta")), solve
    )
