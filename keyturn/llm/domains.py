"""A naive Bayes classifier over hashed word features that estimates each text's domain probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.llm import arrays
from keyturn.llm.sampling import stratified_sample, with_texts
from keyturn.llm.texts import Fields, TextSpans, TextBatch, flat_map_texts

_NUM_FEATURES = 1 << 15
_SMOOTHING = 0.1


def _hash_features(words: TextSpans) -> np.ndarray:
    return (words.hashes & _NUM_FEATURES - 1).view(np.int64)


@dataclass(frozen=True)
class DomainModel:
    """The ``domains`` sorted by name, each with a row of hashed-word log-probabilities in ``likelihoods``."""

    domains: tuple[str, ...]
    likelihoods: np.ndarray

    def classify(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and its posterior over the domains, which is uniform for a text with no words.

        Words are far from independent, so the log-likelihood is divided by the square root of the word count.
        Otherwise the posterior of any reasonably long text would collapse onto a single domain.
        """
        words = texts.lower().words()
        features = _hash_features(words)
        log_likelihoods = np.array(
            [arrays.list_sums(row[features], words.offsets) for row in self.likelihoods]
        )
        log_likelihoods = (
            log_likelihoods.reshape(len(self.domains), len(texts)).T
            / np.sqrt(words.counts.clip(1))[:, None]
        )
        odds = np.exp(
            log_likelihoods
            - log_likelihoods.max(axis=1, keepdims=True, initial=-np.inf)
        )
        return words.counts, odds / odds.sum(axis=1, keepdims=True)


def train_domain_model(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 10_000
) -> DomainModel:
    """Train a domain classifier on a hash-based sample of at most ``max_examples`` rows of ``labels (doc_id, label)``.

    Any number of domains is supported. Each gets an equal share of the sample, so rare domains are still learned.
    Label rows with a null or without a matching document are ignored, and duplicate rows count once.
    """

    def count_words(texts: TextBatch) -> tuple[np.ndarray, Fields]:
        words = texts.lower().words()
        keys, counts = np.unique(
            words.owners * _NUM_FEATURES + _hash_features(words), return_counts=True
        )
        return keys // _NUM_FEATURES, {"feature": keys % _NUM_FEATURES, "n": counts}

    sample = stratified_sample(labels, max_examples)
    feature_counts = flat_map_texts(
        with_texts(sample, docs).drop("doc_id"), count_words, "feature long, n long"
    )
    totals = feature_counts.groupBy("label", "feature").agg(F.sum("n")).toArrow()
    label_names, features, occurrences = (
        column.to_numpy() for column in totals.columns
    )
    domains, domain_indices = np.unique(label_names, return_inverse=True)
    counts = np.full((len(domains), _NUM_FEATURES), _SMOOTHING)
    counts[domain_indices, features] += occurrences
    return DomainModel(
        tuple(domains), np.log(counts / counts.sum(axis=1, keepdims=True))
    )
