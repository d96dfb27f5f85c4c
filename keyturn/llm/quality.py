"""A quality classifier: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader (FTRL).

The updates follow FTRL-Proximal in McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.llm import arrays
from keyturn.llm.sampling import sample_by_hash, with_texts
from keyturn.llm.texts import (
    ALPHANUMERIC,
    NON_SPACE,
    TEXT_BITS,
    TextSpans,
    TextBatch,
    iter_text_batches,
    unique_column_name,
    with_text_fields,
)

FEATURE_BITS = 32 - TEXT_BITS
# The intercept is an extra feature, indexed after the hashed features.
INTERCEPT = 1 << FEATURE_BITS

# 0 for whitespace, 1 for punctuation, 2 for letters and digits.
_BYTE_CLASSES = bytes(map(sum, zip(NON_SPACE, ALPHANUMERIC, strict=True)))


def _byte_shape(value: int) -> int:
    character = bytes([value])
    return (
        ord("A" if character.isupper() else "0" if character.isdigit() else "a")
        if ALPHANUMERIC[value]
        else value
    )


_BYTE_SHAPES = np.array([_byte_shape(value) for value in range(256)], np.uint64)


def _tokenize(texts: TextBatch) -> TextSpans:
    """Split texts into word tokens, treating each run of punctuation as a separate token."""
    classes = np.frombuffer(texts.raw.translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.flatnonzero(arrays.run_start_mask(classes))
    token_indices = np.flatnonzero(classes[boundaries])
    return TextSpans(texts, boundaries[token_indices], boundaries[token_indices + 1])


def _word_shapes(tokens: TextSpans) -> np.ndarray:
    """Hash each token's language-independent shape: first and last byte class, and whether it repeats the previous token."""
    data = tokens.texts.data
    is_repeat = ~arrays.run_start_mask(
        arrays.group_scoped_hashes(tokens.owners, tokens.hashes)
    )
    return arrays.mix64(
        _BYTE_SHAPES[data[tokens.starts]] << 9
        | _BYTE_SHAPES[data[tokens.ends - 1]] << 1
        | is_repeat
    )


def ngram_features(
    texts: TextBatch, ngrams: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature vector per text, as feature indices, values and offsets.

    Features are hashed n-grams of words and of word shapes, up to length ``ngrams``. Each value is the square root
    of the feature's relative frequency in the text, so vectors have unit L2 norm regardless of text length.
    """
    tokens = _tokenize(texts)
    text_prefixes = tokens.owners.astype(np.uint32) << FEATURE_BITS
    ngram_hashes = (
        tokens.ngrams(n, token_hashes)
        for token_hashes in (tokens.hashes, _word_shapes(tokens))
        for n in range(1, ngrams + 1)
    )
    keys = np.concatenate(
        [
            text_prefixes[starts] | (hashes >> 64 - FEATURE_BITS).astype(np.uint32)
            for starts, hashes in ngram_hashes
        ]
    )
    keys.sort()
    run_starts = np.flatnonzero(arrays.run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    offsets = arrays.parent_indices_to_offsets(keys >> FEATURE_BITS, len(texts))
    frequencies = counts / np.repeat(
        arrays.list_sums(counts, offsets), np.diff(offsets)
    )
    return keys & INTERCEPT - 1, np.sqrt(frequencies, dtype=np.float32), offsets


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: per-feature learning rates ``alpha / (beta + sqrt_n)``, and L1 and L2 regularisation."""

    alpha: float = 2.0
    beta: float = 0.3
    l1: float = 0.005
    l2: float = 0.0
    epochs: int = 3

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sum ``z`` and the root of the summed squared gradients ``sqrt_n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + sqrt_n) / self.alpha + self.l2)
        )

    def learn(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run online updates over ``(features, values, label)`` examples and return the accumulators ``(z, sqrt_n)``."""
        z, sqrt_n = np.zeros((2, INTERCEPT + 1))
        for features, values, label in examples * self.epochs:
            features = np.append(features, INTERCEPT)
            values = np.append(values, 1.0)
            old_z, old_sqrt_n = z[features], sqrt_n[features]
            weights = self.weights(old_z, old_sqrt_n)
            gradient = (arrays.logistic(weights @ values) - label) * values
            new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
            z[features] = (
                old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
            )
            sqrt_n[features] = new_sqrt_n
        return z, sqrt_n


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature, followed by the intercept."""

    weights: np.ndarray
    ngrams: int

    def scores(self, texts: TextBatch) -> np.ndarray:
        features, values, offsets = ngram_features(texts, self.ngrams)
        products = np.multiply(self.weights[features], values, dtype=np.float64)
        return arrays.logistic(
            arrays.list_sums(products, offsets) + self.weights[INTERCEPT]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    ngrams: int = 2,
    learner: FtrlConfig | None = None,
    max_examples: int = 50_000,
    shard_examples: int = 4096,
) -> QualityModel:
    """Train a classifier on the documents that ``labels (doc_id, label)`` marks as good (1) or bad (0).

    At most ``max_examples`` labels are sampled by hash. Shards of about ``shard_examples`` train in parallel and
    their accumulators are averaged, so each feature is influenced most by the shards that saw it most often.
    The model does not depend on how the input is partitioned.

    Label rows with a null or with no matching document are ignored, and duplicate rows count once. With no
    training examples, every text scores 0.5.
    """
    learner = learner or FtrlConfig()

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "ascending"), ("label", "ascending")])
        examples = []
        for rows, texts in iter_text_batches(shard["text"].combine_chunks()):
            features, values, offsets = ngram_features(texts, ngrams)
            vectors = (np.split(part, offsets[1:-1]) for part in (features, values))
            examples += zip(*vectors, shard["label"][rows].to_pylist(), strict=True)
        z, sqrt_n = learner.learn(examples)
        active_features = np.flatnonzero(sqrt_n)
        return pa.table(
            {
                "feature": active_features,
                "pull": z[active_features],
                "root": sqrt_n[active_features],
            }
        )

    sample = sample_by_hash(
        labels.select("doc_id", F.col("label").cast("int")), max_examples
    )
    n_shards = max(ceil(sample.count() / shard_examples), 1)
    accumulators = (
        with_texts(sample, docs)
        .withColumn("turn", F.xxhash64("doc_id"))
        .withColumn("shard", F.pmod("turn", F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(train_shard, "feature long, pull double, root double")
        .groupBy("feature")
        .agg(F.sum("pull").alias("pull"), F.sum("root").alias("root"))
        .filter(F.abs("pull") > learner.l1 * n_shards)
        .toArrow()
    )
    features, z, sqrt_n = (column.to_numpy() for column in accumulators.columns)
    weights = np.zeros(INTERCEPT + 1, np.float32)
    weights[features] = learner.weights(z / n_shards, sqrt_n / n_shards)
    return QualityModel(weights, ngrams)


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "quality"
) -> DataFrame:
    """Add the predicted probability that each document is good, based on its full text, without a shuffle.

    Every row is scored, including duplicates. A null or empty text has no features and is scored by the intercept
    alone. The added column gets a trailing underscore if its name already exists.
    """
    return with_text_fields(
        docs, lambda texts: {output_col: model.scores(texts)}, f"{output_col} double"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``score_quality`` score is at least ``threshold``."""
    score_col = unique_column_name(docs, "quality")
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )
