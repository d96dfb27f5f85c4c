"""Decompose failure rates into zone effects and resolver effects using ridge regression.

There is one coefficient per zone and per address, too many to hold in a single process, so the coefficients
are stored as DataFrame rows. Given the zone effects, each address effect has a closed form. This leaves
a symmetric system in the zone effects alone, which is solved with the conjugate gradient method.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.functions.addresses import is_local, vp_address
from keyturn.joins import join_node_values
from keyturn.sources.scratch import materialize, materialize_and_release

# The L2 penalty makes the system diagonally dominant by 1, so the largest residual bounds
# the error in every effect.
TOLERANCE = 0.0005
MAX_ITERATIONS = 500


def compute_failure_rates(responses: DataFrame) -> DataFrame:
    """Compute the SERVFAIL ``rate`` among NOERROR and SERVFAIL responses, per zone and non-local address."""
    return (
        responses.filter(F.col("return_code").isin("NOERROR", "SERVFAIL"))
        .groupBy("zone_id", vp_address(F.col("vp")).alias("address"))
        .agg(F.avg((F.col("return_code") == "SERVFAIL").cast("int")).alias("rate"))
        .filter(~is_local(F.col("address")))
    )


def fit_effects(rates: DataFrame) -> DataFrame:
    """Fit zone and resolver effects that minimise the sum of squared errors plus an L2 penalty on the effects."""
    rates = materialize(rates)
    zones = _solve_zone_effects(rates)
    resolvers = _estimate_address_effects(
        _join_zone_values(rates, zones, "effect"), F.col("rate") - F.col("effect")
    )

    def format_effects(
        effects: DataFrame, kind: str, subject_column: str, effect_column: str
    ) -> DataFrame:
        return effects.select(
            F.lit(kind).alias("kind"),
            F.col(subject_column).cast("string").alias("subject"),
            *("cells", "mean_rate", F.col(effect_column).alias("effect")),
        )

    return format_effects(zones, "zone", "zone_id", "effect").union(
        format_effects(resolvers, "resolver", "address", "address_effect")
    )


def _join_zone_values(rates: DataFrame, zones: DataFrame, column: str) -> DataFrame:
    return join_node_values(
        rates, zones.select("zone_id", column), "zone_id", "address"
    )


def _cell_summary_aggs() -> list[Column]:
    return [F.count("*").alias("cells"), F.avg("rate").alias("mean_rate")]


def _estimate_address_effects(rates: DataFrame, residual: Column) -> DataFrame:
    """Compute the closed-form ridge estimate of each ``address_effect`` from the residuals after zone effects."""
    estimate = F.sum(residual) / (F.count("*") + 1)
    return rates.groupBy("address").agg(
        *_cell_summary_aggs(), estimate.alias("address_effect")
    )


def _sum_zone_residuals(rates: DataFrame, column: str) -> DataFrame:
    """Sum ``column`` per zone after subtracting the address effects, and return the sum as ``left``."""
    address_effects = _estimate_address_effects(rates, F.col(column)).select(
        "address", "address_effect"
    )
    return (
        join_node_values(rates, address_effects, "address", "zone_id")
        .groupBy("zone_id")
        .agg(
            *_cell_summary_aggs(),
            F.sum(F.col(column) - F.col("address_effect")).alias("left"),
        )
    )


def _solve_zone_effects(rates: DataFrame) -> DataFrame:
    effect = F.col("effect")
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned = residual / (F.col("cells") + 1)
    matvec = direction + F.col("left")
    zones = checkpoint = materialize(
        _sum_zone_residuals(rates, "rate").withColumnRenamed("left", "residual")
    )
    zones = zones.withColumns({"effect": F.lit(0.0), "direction": F.lit(0.0)})
    prev_sq_norm = float("inf")
    for _ in range(MAX_ITERATIONS):
        sq_norm, max_residual = zones.agg(
            F.sum(residual * preconditioned), F.max(F.abs(residual))
        ).first()
        if max_residual is None or max_residual <= TOLERANCE:
            return zones
        zones = zones.withColumn(
            "direction", preconditioned + direction * (sq_norm / prev_sq_norm)
        )
        sums = _sum_zone_residuals(
            _join_zone_values(rates, zones, "direction"), "direction"
        ).select("zone_id", "left")
        zones = checkpoint = materialize_and_release(
            checkpoint, zones.join(sums, "zone_id")
        )
        step = sq_norm / zones.agg(F.sum(direction * matvec)).first()[0]
        zones = zones.withColumns(
            {"effect": effect + direction * step, "residual": residual - matvec * step}
        )
        zones, prev_sq_norm = zones.drop("left"), sq_norm
    raise RuntimeError(f"the effects did not settle in {MAX_ITERATIONS} steps")
