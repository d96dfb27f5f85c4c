"""Resample a corpus to target token shares per domain, where a document may belong to several domains.

A document with ``t`` tokens, domain posterior ``p`` and sampling rate ``r`` contributes ``r * t * p`` expected
tokens to the domains. The rates are non-negative and minimise the squared residuals between the domain totals and
their targets, each divided by the domain's size. They are fitted by projected gradient descent with momentum.

Each step updates a rate by the dot product of the document's posterior and a shared residual vector. A rate can
therefore be recomputed from the posterior and the short residual history, so no per-document optimiser state is
stored and each step is a single aggregation over a narrow table.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.llm import arrays
from keyturn.llm.domains import DomainModel
from keyturn.llm.sampling import uniform
from keyturn.llm.texts import (
    Fields,
    TextBatch,
    make_text_udf,
    unique_column_name,
    with_output_columns,
)
from keyturn.sources.scratch import materialize, scratch_block

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Computes any document's sampling rate by replaying ``steps``, each ``(momentum, residuals)``, from ``start``.

    The final rates are multiplied by ``shrink`` to keep the expected token count within the budget.
    """

    model: DomainModel
    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()
    shrink: float = 1.0

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), self.start)
        for momentum, residuals in self.steps:
            updated_rates = (
                rates + momentum * (rates - prev_rates) - posteriors @ residuals
            )
            prev_rates = rates
            rates = updated_rates.clip(0, self.max_rate)
        return self.shrink * rates

    def describe(self, texts: TextBatch) -> Fields:
        n_words, posteriors = self.model.classify(texts)
        # A text with no words adds to no total, so its rate is unconstrained. Cap it at 1 to avoid useless copies.
        rates = np.minimum(self.rates(posteriors), np.where(n_words > 0, np.inf, 1))
        return {
            "n_words": n_words,
            "posterior": arrays.matrix_to_list_array(posteriors),
            "rate": rates,
        }


def _mixture_stats_column(mixture: Mixture) -> Column:
    return make_text_udf(
        mixture.describe, "n_words long, posterior array<double>, rate double"
    )("text")


def _expected_tokens(memberships: DataFrame, mixture: Mixture) -> np.ndarray:
    """Return the expected token count per domain at the mixture's sampling rates."""

    def sum_tokens_by_domain(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = batch["posterior"].flatten().to_numpy().reshape(len(batch), -1)
            tokens = (
                mixture.rates(posteriors) * batch["tokens"].to_numpy()
            ) @ posteriors
            yield pa.record_batch({"domain": np.arange(len(tokens)), "tokens": tokens})

    totals = (
        memberships.mapInArrow(sum_tokens_by_domain, "domain long, tokens double")
        .groupBy("domain")
        .sum("tokens")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), len(mixture.model.domains)
    )


def _get_target_shares(
    model: DomainModel, weights: Mapping[str, float] | None, keep_others: bool
) -> tuple[np.ndarray, ...]:
    """Return each domain's normalised weight, and a mask of the domains that keep their current token share instead."""
    if weights is None:
        weights = dict.fromkeys(model.domains, 1.0)
    if unknown_domains := weights.keys() - set(model.domains):
        log.warning(
            "no text was learned for %s; the other domains share that weight",
            ", ".join(sorted(unknown_domains)),
        )
    shares = np.array([weights.get(domain, 0.0) for domain in model.domains])
    if shares.min() < 0 or not (shares.sum() > 0 or keep_others):
        raise ValueError(
            "weights must not be negative, and a known domain must have a positive one"
        )
    return shares / (shares.sum() or 1), np.array(
        [keep_others and domain not in weights for domain in model.domains]
    )


def _find_absent_domains(
    memberships: DataFrame, model: DomainModel, shares: np.ndarray
) -> np.ndarray:
    """Return a mask of the domains whose maximum posterior over all documents is below both 0.5 and their target share.

    Such a target is infeasible, and optimising for it would heavily oversample the text with the highest posterior.
    """
    max_posteriors = (
        memberships.filter("tokens > 0")
        .agg(*(F.max(F.col("posterior")[i]) for i in range(len(shares))))
        .first()
    )
    if (is_absent := np.array(max_posteriors) < np.minimum(shares, 0.5)).any():
        names = ", ".join(np.array(model.domains)[is_absent])
        log.warning("no document is of %s; the other domains share that weight", names)
    return is_absent


def _allocate_shares(
    shares: np.ndarray, domain_sizes: np.ndarray, is_fixed: np.ndarray
) -> np.ndarray:
    """Keep fixed domains at their share of ``domain_sizes``, and split the remainder in proportion to ``shares``."""
    current_shares = domain_sizes / domain_sizes.sum()
    if not (adjustable_total := shares[~is_fixed].sum()):
        return current_shares
    return np.where(
        is_fixed,
        current_shares,
        shares * current_shares[~is_fixed].sum() / adjustable_total,
    )


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float] | None = None,
    *,
    keep_others: bool = False,
    epochs: float = 1.0,
    max_rate: float = np.inf,
    token_column: str | None = None,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit sampling rates on all of ``docs``, splitting a budget of ``epochs`` times their tokens by ``weights``.

    Domains are weighted equally by default. A domain missing from ``weights`` gets zero weight or, with
    ``keep_others``, keeps its current share. Tokens are whitespace-separated words, unless ``token_column`` provides
    a count, where null counts as 0. The fit converges when a step changes no domain's total by more than
    ``tolerance`` times the budget. If there are no domains or no tokens, all rates are ``epochs``.

    A rare domain is oversampled as much as its target requires, unless ``max_rate`` is set. Infeasible targets are
    approximated within the budget, with a warning. The weight of a domain absent from ``docs`` is redistributed
    to the others, also with a warning.
    """
    mixture = Mixture(model, min(epochs, max_rate), max_rate)
    if not model.domains:
        return mixture
    shares, is_fixed = _get_target_shares(model, weights, keep_others)
    token_cols = [F.col(token_column).alias("given")] if token_column else []
    doc_stats = docs.select(_mixture_stats_column(mixture).alias("about"), *token_cols)
    tokens = F.greatest(
        F.col("given" if token_column else "about.n_words").cast("double"), F.lit(0.0)
    )
    with scratch_block():
        memberships = materialize(
            doc_stats.select("about.posterior", tokens.alias("tokens"))
        )
        domain_sizes = _expected_tokens(memberships, replace(mixture, start=1.0))
        if not (budget := epochs * domain_sizes.sum()):
            return mixture
        shares = _allocate_shares(
            shares,
            domain_sizes,
            is_fixed | _find_absent_domains(memberships, model, shares),
        )
        scale = np.maximum(domain_sizes, 1e-9 * budget)
        residuals = prev_residuals = mixture.start * domain_sizes - budget * shares
        steps_since_restart = 0
        for _ in range(max_steps):
            momentum = steps_since_restart / (steps_since_restart + 3)
            step = (
                momentum,
                (residuals + momentum * (residuals - prev_residuals)) / scale,
            )
            mixture = replace(mixture, steps=(*mixture.steps, step))
            prev_residuals, residuals = (
                residuals,
                _expected_tokens(memberships, mixture) - budget * shares,
            )
            converged = np.abs(residuals - prev_residuals).max() <= tolerance * budget
            if converged and not momentum:
                break
            # Restart momentum when the loss increases, and to confirm convergence with a momentum-free step.
            steps_since_restart = (
                0
                if converged
                or residuals**2 @ (1 / scale) > prev_residuals**2 @ (1 / scale)
                else steps_since_restart + 1
            )
    if (max_error := np.abs(residuals).max() / budget) > 0.01:
        log.warning(
            "%s misses its target by %.1f%% of all tokens",
            model.domains[np.abs(residuals).argmax()],
            100 * max_error,
        )
    return replace(mixture, shrink=budget / (budget + max(residuals.sum(), 0)))


def with_sampling_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each document's ``n_words``, ``posterior`` by domain, ``rate`` and ``copies``, without a shuffle.

    ``copies`` is the rate after stochastic rounding, using a hash of the id, text and ``seed``, so its expected
    value is the rate. Duplicate rows each count and get the same draw. A null or empty text has a uniform posterior
    and is never oversampled. An added column gets a trailing underscore if its name already exists.
    """
    stats_name = unique_column_name(docs, "about")
    domains = F.array(*map(F.lit, mixture.model.domains)).cast("array<string>")
    stats = F.col(stats_name)
    output_columns = {
        "n_words": stats.n_words,
        "posterior": F.map_from_arrays(domains, stats.posterior),
        "rate": stats.rate,
        "copies": F.floor(stats.rate + uniform("doc_id", "text", F.lit(seed))).cast(
            "int"
        ),
    }
    return with_output_columns(
        docs.withColumn(stats_name, _mixture_stats_column(mixture)), output_columns
    ).drop(stats_name)


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return each row of ``with_sampling_rates`` repeated ``copies`` times, numbered from 1 in the ``copy`` column."""
    copies = F.col(unique_column_name(docs, "copies"))
    sampled = with_sampling_rates(docs, mixture, seed).filter(copies > 0)
    return sampled.withColumn(
        unique_column_name(docs, "copy"), F.explode(F.sequence(F.lit(1), copies))
    )
