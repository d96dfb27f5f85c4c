"""A toxicity classifier trained by positive-unlabelled (PU) learning, with no labelled non-toxic examples.

The risk on the negative class is estimated from the unlabelled texts by subtracting the loss of their toxic fraction.
That estimate is constrained to be non-negative, as in Kiryo et al., "Positive-Unlabeled Learning with Non-Negative
Risk Estimator" (2017).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.llm import arrays
from keyturn.llm.sampling import sample_by_hash, with_texts
from keyturn.llm.texts import (
    ALPHANUMERIC,
    TEXT_BITS,
    Fields,
    TextBatch,
    distinct_hashes_per_text,
    flat_map_texts,
    iter_text_batches,
    with_text_fields,
)
from keyturn.sources.scratch import materialize, scratch_block

# Word prefixes of these byte lengths are also terms, so that inflected forms of an insult share features.
_STEM_BYTES = range(4, 9)
_PREFILTER_SIZE = 1 << 20
# Scores are summed as fixed-point integers at this scale, so that the model does not depend on summation order.
_FIXED_POINT_SCALE = 1 << 24


def _terms(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem."""
    words = texts.lower().words(ALPHANUMERIC)
    text_indices = [words.owners]
    hashes = [words.hashes]
    for stem_length in _STEM_BYTES:
        long_enough = np.flatnonzero(words.ends - words.starts >= stem_length)
        text_indices.append(words.owners[long_enough])
        hashes.append(arrays.mix64(words.heads[long_enough] << 64 - 8 * stem_length))
    return np.concatenate(text_indices), np.concatenate(hashes)


def _look_up_terms(
    terms: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the terms found in the sorted ``vocabulary``, and their indices in it."""
    vocab_indices = np.searchsorted(vocabulary, terms)
    in_bounds = np.flatnonzero(vocab_indices < len(vocabulary))
    matched = in_bounds[vocabulary[vocab_indices[in_bounds]] == terms[in_bounds]]
    return matched, vocab_indices[matched]


def _extract_features(
    texts: TextBatch, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each text's terms in the sorted ``vocabulary``, as values and offsets."""
    text_indices, hashes = _terms(texts)
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[vocabulary % _PREFILTER_SIZE] = True
    candidates = np.flatnonzero(prefilter[hashes >> TEXT_BITS & _PREFILTER_SIZE - 1])
    terms, offsets = distinct_hashes_per_text(
        text_indices[candidates], hashes[candidates], len(texts)
    )
    matched, vocab_indices = _look_up_terms(terms.view(np.int64), vocabulary)
    return vocab_indices, np.searchsorted(matched, offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over binary term features: sorted term hashes, their weights and an intercept.

    Features record presence rather than frequency, so that an insult is not diluted in a long text.
    """

    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: TextBatch) -> np.ndarray:
        features, offsets = _extract_features(texts, self.terms)
        return arrays.logistic(
            arrays.list_sums(self.weights[features], offsets) + self.intercept
        )


@dataclass(frozen=True)
class SigmoidRisk:
    """The PU risk under the sigmoid loss, over ``examples (confirmed, block)``; see ``pack_features``."""

    examples: DataFrame
    n_confirmed: int
    n_unlabelled: int
    prior: float

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Compute the non-negative risk's gradient (weights first, intercept last) in one Spark aggregation.

        If the estimated risk on the negative class is below zero, the model has overfitted, so this instead returns
        the gradient that raises that estimate.
        """
        unlabelled_sums, confirmed_sums = _sum_scores_and_gradients(
            self.examples, parameters
        )
        positive_part = self.prior * confirmed_sums / self.n_confirmed
        negative_part = unlabelled_sums / self.n_unlabelled - positive_part
        return (
            -negative_part if negative_part[-1] < 0 else negative_part - positive_part
        )[:-1]

    def minimise(self, penalties: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
        """Fit non-negative weights and an intercept, given a per-feature L1 penalty.

        Uses Adam with a learning rate that decays linearly towards zero over ``steps`` iterations.
        """
        parameters, first_moment, second_moment = np.zeros((3, len(penalties) + 1))
        for step in range(1, steps + 1):
            gradient = self.gradient(parameters) + np.append(penalties, 0)
            first_moment += 0.5 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.5**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            parameters -= (1 - step / (steps + 1)) * direction
            parameters[:-1] = np.maximum(parameters[:-1], 0)
        return parameters[:-1], float(parameters[-1])


def pack_features(features: np.ndarray, offsets: np.ndarray) -> bytes:
    """Compress a batch's sorted feature indices into one block, at about a byte per feature and opaque to the JVM."""
    values = np.concatenate([[len(offsets)], offsets, np.diff(features, prepend=0)])
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack_features(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(4, -1)
    values = np.stack(byte_planes, axis=1).view("<i4").ravel()
    return np.cumsum(values[1 + values[0] :]), values[1 : 1 + values[0]]


def _aggregate_vector(
    df: DataFrame, size: int, accumulate: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """Aggregate ``df`` into a vector of integer sums by calling ``accumulate(vector, batch)`` on every batch."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            accumulate(sums, batch)
        yield pa.record_batch({"place": np.flatnonzero(sums), "n": sums[sums != 0]})

    totals = (
        df.mapInArrow(aggregate_partition, "place long, n long")
        .groupBy("place")
        .sum("n")
        .toArrow()
    )
    return np.bincount(*(column.to_numpy() for column in totals.columns), size)


def _sum_scores_and_gradients(
    examples: DataFrame, parameters: np.ndarray
) -> np.ndarray:
    """Return one row per class (unlabelled, confirmed): the gradient of its summed scores, followed by that sum."""

    def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for is_confirmed, block in zip(batch["confirmed"], batch["block"], strict=True):
            class_sums, (features, offsets) = sums.reshape(2, -1)[
                int(is_confirmed.as_py())
            ], _unpack_features(block.as_py())
            scores = arrays.logistic(
                arrays.list_sums(parameters[features], offsets) + parameters[-1]
            )
            derivatives, scaled_scores = np.rint(
                _FIXED_POINT_SCALE * np.array([scores * (1 - scores), scores])
            ).astype(np.int64)
            np.add.at(class_sums, features, np.repeat(derivatives, np.diff(offsets)))
            class_sums[-2:] += derivatives.sum(), scaled_scores.sum()

    return (
        _aggregate_vector(examples, 2 * (len(parameters) + 1), accumulate).reshape(
            2, -1
        )
        / _FIXED_POINT_SCALE
    )


def _deduplicate_by_doc_id(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the minimum ``text`` per id, and the number of ids. Only the texts of duplicate ids are shuffled."""
    docs_with_id = docs.select("doc_id", F.col("text").cast("string")).dropna(
        subset="doc_id"
    )
    id_counts = materialize(docs_with_id.groupBy("doc_id").count())
    duplicate_ids = materialize(id_counts.filter("count > 1"))
    deduplicated = (
        docs_with_id.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("text"))
    )
    return (
        docs_with_id.join(duplicate_ids, "doc_id", "anti")
        .union(deduplicated)
        .select("text"),
        id_counts.count(),
    )


def _batch_document_frequencies(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms of a batch and their document frequencies."""
    return np.unique(
        distinct_hashes_per_text(*_terms(texts), len(texts))[0].view(np.int64),
        return_counts=True,
    )


def _find_frequent_terms(texts: DataFrame, min_doc_freq: int) -> list[np.ndarray]:
    """Return the sorted terms that occur in at least ``min_doc_freq`` texts, and their document frequencies."""

    def count_terms(batch: TextBatch) -> tuple[np.ndarray, Fields]:
        terms, counts = _batch_document_frequencies(batch)
        return np.zeros_like(counts), {"term": terms, "n": counts}

    totals = (
        flat_map_texts(texts, count_terms, "term long, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )
    return [
        column.to_numpy()
        for column in totals.filter(F.col("n") >= min_doc_freq)
        .toArrow()
        .sort_by("term")
        .columns
    ]


def _count_document_frequencies(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Return the document frequency of each term in the sorted ``vocabulary``. Other terms are never shuffled."""

    def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, text_batch in iter_text_batches(batch["text"]):
            terms, counts = _batch_document_frequencies(text_batch)
            matched, vocab_indices = _look_up_terms(terms, vocabulary)
            sums[vocab_indices] += counts[matched]

    return _aggregate_vector(texts, len(vocabulary), accumulate)


def _select_features(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    sizes: tuple[int, int],
    prior: float,
    penalty: float,
) -> list:
    """Return the sorted terms that could get a non-zero weight, and their z-scores.

    The z-score measures how much more common a term is in confirmed texts. Its L1 penalty is ``penalty / z**3``, and
    its weight stays at 0 if that exceeds the largest possible risk gradient, given a sigmoid slope of at most 1/4.
    """
    n_confirmed, n_unlabelled = sizes

    def z_score(
        confirmed_counts: np.ndarray, unlabelled_counts: np.ndarray | int
    ) -> np.ndarray:
        # The arcsine square root transform makes the variance independent of the proportion.
        confirmed_rate = confirmed_counts / n_confirmed
        baseline_rate = (unlabelled_counts + 1) / (n_unlabelled + 1)
        return (
            2
            * (np.arcsin(confirmed_rate**0.5) - np.arcsin(baseline_rate**0.5))
            / (1 / n_confirmed + 1 / n_unlabelled) ** 0.5
        )

    def gradient_bound(
        confirmed_counts: np.ndarray, unlabelled_rate: np.ndarray
    ) -> np.ndarray:
        return (
            np.maximum(2 * prior * confirmed_counts / n_confirmed, unlabelled_rate) / 4
        )

    # Only count a term in the full corpus if its gradient could outweigh its penalty in the best case.
    counts = np.arange(n_confirmed + 1)
    is_too_rare = (
        gradient_bound(counts, counts / n_confirmed) * z_score(counts, 0) ** 3 < penalty
    )
    terms, confirmed_counts = _find_frequent_terms(confirmed, int(is_too_rare.sum()))
    unlabelled_counts = _count_document_frequencies(unlabelled, terms)
    z_scores = z_score(confirmed_counts, unlabelled_counts)
    is_selected = (z_scores > 0) & (
        gradient_bound(confirmed_counts, unlabelled_counts / n_unlabelled) * z_scores**3
        >= penalty
    )
    return [terms[is_selected], z_scores[is_selected]]


def _build_examples(
    texts: DataFrame, terms: np.ndarray, is_confirmed: bool
) -> DataFrame:
    def pack_batch(batch: TextBatch) -> tuple[np.ndarray, Fields]:
        return np.zeros(1, int), {
            "block": pa.array([pack_features(*_extract_features(batch, terms))])
        }

    return flat_map_texts(texts, pack_batch, "block binary").withColumn(
        "confirmed", F.lit(is_confirmed)
    )


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    max_examples: int = 10_000,
    penalty: float = 0.06,
    steps: int = 40,
) -> ToxicityModel:
    """Train a model with the ``doc_id`` values in ``confirmed`` as positives and all of ``docs`` as unlabelled data.

    ``prior`` is the assumed toxic fraction of ``docs``. At most ``max_examples`` confirmed documents are used,
    sampled by hash. Each of the ``steps`` evaluates the unlabelled risk over every document, using a compact table
    of the selected features. ``penalty`` scales the L1 penalty, which is higher for terms with lower z-scores.
    Every word and stem that is more common in the confirmed examples is a candidate feature.

    Rows with a null id are ignored, and duplicates count once. If there are no confirmed documents, or the
    prior is 0 or 1, the model scores every text as the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"prior must be a share from 0 to 1, not {prior}")
    with scratch_block():
        positives = materialize(
            with_texts(
                sample_by_hash(confirmed.select("doc_id"), max_examples), docs
            ).select("text")
        )
        if not (n_confirmed := positives.count()) or prior in (0, 1):
            return ToxicityModel(
                np.empty(0, np.int64),
                np.empty(0),
                np.log((prior + 1e-9) / (1 - prior + 1e-9)),
            )
        unlabelled, n_unlabelled = _deduplicate_by_doc_id(docs)
        terms, z_scores = _select_features(
            positives, unlabelled, (n_confirmed, n_unlabelled), prior, penalty * prior
        )
        examples = materialize(
            _build_examples(positives, terms, True).union(
                _build_examples(unlabelled, terms, False)
            )
        )
        risk = SigmoidRisk(examples, n_confirmed, n_unlabelled, prior)
        weights, intercept = risk.minimise(penalty * prior / z_scores**3, steps)
    return ToxicityModel(terms[weights > 0], weights[weights > 0], intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each full text. No shuffle is needed.

    Rows are not deduplicated. A null or empty text gets the minimum score, determined by the intercept alone.
    The new column gets a trailing underscore if its name is taken.
    """
    return with_text_fields(
        docs, lambda texts: {output_col: model.scores(texts)}, f"{output_col} double"
    )
