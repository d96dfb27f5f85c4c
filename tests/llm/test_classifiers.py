"""Test the quality and toxicity classifiers on held-out data and against reference implementations."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyturn.llm import arrays
from keyturn.llm.quality import (
    INTERCEPT,
    FtrlConfig,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from keyturn.llm.toxicity import (
    SigmoidRisk,
    pack_features,
    score_toxicity,
    train_toxicity_model,
)
from keyturn.sources.scratch import materialize
from tests.llm.support import Writer, documents, collect_ordered

# The low-quality text and toxic words are synthetic.
TEXT_CORRUPTORS = [
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:1] * len(words)),
]
TOXIC_WORDS = ["gronk", "blarg", "snivelix", "snivelots", "sniveluna"]


@pytest.fixture(scope="module")
def graded(spark):
    """Return documents, every fifth of which is corrupted, and labels for those with ``doc_id`` below 300."""
    generator = Writer(1)
    texts = [
        (
            TEXT_CORRUPTORS[i % 4](generator.words(40))
            if i % 5 == 0
            else generator.paragraph()
        )
        for i in range(400)
    ]
    labels_df = spark.range(300).selectExpr("id AS doc_id", "int(id % 5 != 0) AS label")
    return documents(spark, texts), labels_df


def test_ftrl_matches_reference_per_coordinate_updates():
    config = FtrlConfig(alpha=0.5, beta=1.0, l1=0.1, l2=0.2, epochs=2)
    rng = np.random.default_rng(0)
    examples = [
        (rng.choice(6, 3, replace=False), rng.random(3), i % 2) for i in range(20)
    ]
    z = dict.fromkeys([*range(6), INTERCEPT], 0.0)
    n = dict.fromkeys([*range(6), INTERCEPT], 0.0)

    def weight(i: int) -> float:
        return (
            0.0
            if abs(z[i]) <= 0.1
            else (math.copysign(0.1, z[i]) - z[i]) / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)
        )

    for features, values, label in examples * 2:
        vector = {**dict(zip(features, values, strict=True)), INTERCEPT: 1.0}
        error = (
            1 / (1 + math.exp(-sum(weight(i) * value for i, value in vector.items())))
            - label
        )
        for i, value in vector.items():
            gradient = error * value
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * weight(i)
            n[i] += gradient**2
    assert config.weights(*config.learn(examples))[list(z)] == pytest.approx(
        [weight(i) for i in z]
    )


def reference_features(text: str) -> dict:
    """Extract unigram and bigram features of tokens and their word shapes, without feature hashing."""
    tokens = re.findall(r"[0-9A-Za-z]+|[^0-9A-Za-z\s]+", text)
    shapes = [
        re.sub(
            "[0-9]",
            "0",
            re.sub("[a-z]", "a", re.sub("[A-Z]", "A", token[0] + token[-1])),
        )
        for token in tokens
    ]
    shape_features = [
        (shape, token == prev)
        for shape, token, prev in zip(shapes, tokens, [None, *tokens], strict=False)
    ]
    counts = Counter(
        [*tokens, *pairwise(tokens), *shape_features, *pairwise(shape_features)]
    )
    return {None: 1.0} | {
        feature: math.sqrt(count / counts.total()) for feature, count in counts.items()
    }


def test_sharded_training_matches_unhashed_reference(spark):
    generator = Writer(5, "ka lo")
    config = FtrlConfig()
    texts = [
        (
            TEXT_CORRUPTORS[n % 4](generator.words(6))
            if n % 3 == 0
            else generator.sentence()
        )
        for n in range(40)
    ]
    docs_df = documents(spark, texts).withColumn(
        "label", F.expr("int(doc_id % 3 != 0)")
    )

    def weight(z: float, sqrt_n: float) -> float:
        return (
            -math.copysign(max(abs(z) - config.l1, 0), z)
            * config.alpha
            / (config.beta + sqrt_n)
        )

    def score(text: str, state: dict) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    weight(*state[name]) * value
                    for name, value in reference_features(text).items()
                )
            )
        )

    examples = sorted(
        docs_df.filter("doc_id < 30")
        .select(F.xxhash64("doc_id"), "text", "label")
        .collect()
    )
    avg_state = defaultdict(lambda: np.zeros(2))
    for shard in range(3):
        state = defaultdict(lambda: (0.0, 0.0))
        for _, text, label in [
            example for example in examples if example[0] % 3 == shard
        ] * config.epochs:
            error = score(text, state) - label
            for name, value in reference_features(text).items():
                z, sqrt_n = state[name]
                new_sqrt_n = math.hypot(sqrt_n, error * value)
                state[name] = (
                    z
                    + error * value
                    - (new_sqrt_n - sqrt_n) / config.alpha * weight(z, sqrt_n),
                    new_sqrt_n,
                )
        for name, accumulators in state.items():
            avg_state[name] += np.array(accumulators) / 3
    model = train_quality_model(
        docs_df, docs_df.filter("doc_id < 30"), shard_examples=10
    )
    assert collect_ordered(score_quality(docs_df, model), "quality") == pytest.approx(
        [score(t, avg_state) for t in texts], 1e-4
    )


def test_quality_model_generalizes_and_is_independent_of_partitioning(graded):
    docs_df, labels_df = graded
    model = train_quality_model(docs_df, labels_df)
    assert collect_ordered(
        filter_by_quality(docs_df.filter("doc_id >= 300"), model), "doc_id"
    ) == [n for n in range(300, 400) if n % 5]
    assert np.array_equal(
        train_quality_model(docs_df.repartition(5), labels_df.union(labels_df)).weights,
        model.weights,
    )


def test_corrupted_suffix_lowers_quality_of_long_text(spark, graded):
    generator = Writer(2)
    clean_text = generator.paragraph(1000)
    docs_df = documents(
        spark,
        [clean_text, f"{clean_text} {TEXT_CORRUPTORS[0](generator.words(30_000))}"],
    )
    clean_score, corrupted_score = collect_ordered(
        score_quality(docs_df, train_quality_model(*graded)), "quality"
    )
    assert corrupted_score < 0.5 < clean_score


def test_independently_trained_shards_merge_into_accurate_model(spark):
    text = F.when(F.col("id") % 2 == 0, "Good plain words here.").otherwise(
        "BUY!! NOW!! $$$"
    )
    docs_df = spark.range(9000).withColumns(
        {"doc_id": F.col("id"), "text": text, "label": 1 - F.col("id") % 2}
    )
    good_score, bad_score = collect_ordered(
        score_quality(
            docs_df.filter("doc_id < 2"), train_quality_model(docs_df, docs_df)
        ),
        "quality",
    )
    assert bad_score < 0.05 and good_score > 0.95


def test_quality_defaults_to_half_without_labels(graded):
    docs_df, labels_df = graded
    assert set(
        collect_ordered(
            score_quality(docs_df, train_quality_model(docs_df, labels_df.limit(0))),
            "quality",
        )
    ) == {0.5}


def build_risk(spark, matrix: np.ndarray, is_confirmed: np.ndarray) -> SigmoidRisk:
    blocks = [
        (label, block)
        for label in (True, False)
        for block in np.array_split(matrix[is_confirmed == label] > 0, 3)
    ]
    rows = [
        (
            label,
            pack_features(
                block.nonzero()[1], arrays.lengths_to_offsets(block.sum(axis=1))
            ),
        )
        for label, block in blocks
    ]
    examples_df = materialize(
        spark.createDataFrame(rows, "confirmed boolean, block binary").repartition(3)
    )
    return SigmoidRisk(examples_df, is_confirmed.sum(), (~is_confirmed).sum(), 0.3)


@pytest.mark.parametrize("shift, overfitted", [(0, False), (6, True)])
def test_gradient_matches_finite_differences_of_prior_corrected_risk(
    spark, shift, overfitted
):
    is_confirmed = np.arange(30) < 10
    parameters = np.append(
        np.random.default_rng(1).normal(size=30)
        + np.where(is_confirmed, shift, -shift),
        0,
    )

    def objective(values: np.ndarray) -> float:
        scores = arrays.logistic(values[:-1] + values[-1])
        negative_risk = scores[~is_confirmed].mean() - 0.3 * scores[is_confirmed].mean()
        assert (negative_risk < 0) == overfitted
        return (
            -negative_risk
            if overfitted
            else 0.3 * (1 - scores[is_confirmed]).mean() + negative_risk
        )

    numerical_gradient = [
        (objective(parameters + step) - objective(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(31)
    ]
    assert build_risk(spark, np.eye(30), is_confirmed).gradient(
        parameters
    ) == pytest.approx(numerical_gradient, abs=1e-8)


def test_full_batch_fit_matches_dense_reference(spark):
    rng = np.random.default_rng(2)
    is_confirmed = np.arange(30_000) < 500
    is_toxic = is_confirmed | (rng.random(30_000) < 0.3)
    matrix = rng.random((30_000, 6)) < np.where(
        is_toxic[:, None], 0.6, [0, 0.02, 0.1, 0.3, 0.6, 0.6]
    )
    design_matrix = np.column_stack([matrix, np.ones(30_000)])
    penalties = np.linspace(0.001, 0.004, 6)
    positive_weights = 0.3 * is_confirmed / is_confirmed.sum()
    negative_weights = ~is_confirmed / (~is_confirmed).sum() - positive_weights
    parameters, gradients = np.zeros(7), []
    for step in range(1, 16):
        scores = 1 / (1 + np.exp(-design_matrix @ parameters))
        sample_weights = (
            -negative_weights
            if negative_weights @ scores < 0
            else negative_weights - positive_weights
        )
        gradients.insert(
            0,
            (sample_weights * scores * (1 - scores)) @ design_matrix
            + np.append(penalties, 0),
        )
        grad_mean = np.average(gradients, axis=0, weights=0.5 ** np.arange(step))
        grad_rms = np.sqrt(
            np.average(np.square(gradients), axis=0, weights=0.99 ** np.arange(step))
        )
        parameters = np.maximum(
            parameters - (1 - step / 16) * grad_mean / (grad_rms + 1e-8),
            [0] * 6 + [-np.inf],
        )
    weights, intercept = build_risk(spark, matrix, is_confirmed).minimise(
        penalties, steps=15
    )
    assert [*weights, intercept] == pytest.approx(parameters, abs=1e-4) and weights[
        0
    ] > 1


def test_learns_toxicity_without_negative_labels(spark):
    generator = Writer(3)
    true_labels = [i % 6 == 0 for i in range(900)]
    texts = [
        f"{generator.paragraph()} {' '.join(generator.random.sample(TOXIC_WORDS, 2 * is_toxic))}"
        for is_toxic in true_labels
    ]
    docs_df = documents(spark, texts)
    model = train_toxicity_model(
        docs_df.filter("doc_id < 720"),
        docs_df.filter("doc_id < 360 AND doc_id % 6 = 0"),
        prior=1 / 6,
    )
    assert [
        score >= 0.5
        for score in collect_ordered(score_toxicity(docs_df, model), "toxicity")
    ] == true_labels

    clean_text = generator.paragraph(2000)
    holdout_df = documents(
        spark,
        [None, "", clean_text, f"{clean_text} GRONK, blarg!", "You Sniveleth blarg"],
    )
    assert [
        score >= 0.5
        for score in collect_ordered(score_toxicity(holdout_df, model), "toxicity")
    ] == [0, 0, 0, 1, 1]


def test_learns_every_toxic_word_in_large_lexicon(spark):
    generator = Writer(4)
    # Random letter sequences stand in for toxic words.
    lexicon = ["".join(generator.random.choices("bcfghjqwxz", k=9)) for _ in range(150)]
    texts = [
        f"{generator.sentence(4)} {lexicon[n % 150] if n < 4500 else ''}"
        for n in range(22_500)
    ]
    docs_df = documents(spark, texts)
    model = train_toxicity_model(docs_df, docs_df.filter("doc_id < 4500"), prior=0.2)
    holdout_df = documents(
        spark,
        [f"{generator.sentence()} {toxic_word}" for toxic_word in lexicon + [""] * 150],
    )
    assert [
        score >= 0.5
        for score in collect_ordered(score_toxicity(holdout_df, model), "toxicity")
    ] == [1] * 150 + [0] * 150


def test_toxicity_defaults_to_prior_without_positive_labels(graded):
    docs_df, _ = graded
    scores = collect_ordered(
        score_toxicity(
            docs_df, train_toxicity_model(docs_df, docs_df.limit(0), prior=0.2)
        ),
        "toxicity",
    )
    assert scores == pytest.approx([0.2] * 400)
    with pytest.raises(ValueError, match="prior"):
        train_toxicity_model(docs_df, docs_df, prior=20)
