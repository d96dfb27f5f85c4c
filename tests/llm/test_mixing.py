from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyturn.llm.domains import train_domain_model
from keyturn.llm.mixing import fit_mixture, resample, with_sampling_rates
from tests.llm.support import Writer, documents, collect_ordered

TEXT_GENERATORS = {
    "code": Writer(1, "if do fn"),
    "news": Writer(2, "ka lo mi"),
    "talk": Writer(3, "ha yo eh"),
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus of mostly news, in which 10% of documents are unlabelled and half news, half talk."""
    labels = ["news"] * 360 + ["talk"] * 120 + ["code"] * 60
    texts = [
        " ".join(TEXT_GENERATORS[label].words(10 + i % 50))
        for i, label in enumerate(labels)
    ]
    texts += [
        " ".join(TEXT_GENERATORS["news"].words(3) + TEXT_GENERATORS["talk"].words(3))
        for _ in range(60)
    ]
    rows = zip(range(600), texts, [*labels, *[None] * 60], strict=True)
    return spark.createDataFrame(rows, "doc_id long, text string, label string")


@pytest.fixture(scope="module")
def model(corpus):
    return train_domain_model(corpus, corpus.filter("doc_id % 2 = 0"))


def count_domain_tokens(
    rows: list, weight_column: str, token_column: str = "n_words"
) -> np.ndarray:
    return np.array(
        [
            sum(
                row[weight_column] * row[token_column] * row.posterior[name]
                for row in rows
            )
            for name in TEXT_GENERATORS
        ]
    )


def test_posteriors_match_held_out_labels_and_split_for_mixed_documents(corpus, model):
    rows = with_sampling_rates(
        corpus.filter("doc_id % 2 = 1"), fit_mixture(corpus.limit(0), model)
    ).collect()
    assert all(row.posterior[row.label] > 0.99 for row in rows if row.label)
    assert np.mean(
        [row.posterior["talk"] for row in rows if not row.label]
    ) == pytest.approx(0.5, abs=0.15)
    assert {row.rate for row in rows} == {1.0}


def test_expected_and_sampled_token_counts_meet_targets(corpus, model):
    mixture = fit_mixture(corpus, model, {"code": 3, "news": 2, "talk": 5}, epochs=0.8)
    rows = with_sampling_rates(corpus, mixture).collect()
    targets = 0.8 * sum(row.n_words for row in rows) * np.array([0.3, 0.2, 0.5])
    assert count_domain_tokens(rows, "rate") == pytest.approx(targets, rel=1e-3)
    assert count_domain_tokens(rows, "copies") == pytest.approx(targets, rel=0.25)
    sampled = Counter(
        resample(corpus.repartition(3), mixture).select("doc_id", "copy").collect()
    )
    assert sampled == Counter(
        (row.doc_id, copy + 1) for row in rows for copy in range(row.copies)
    )


def test_domain_with_one_percent_of_tokens_meets_target(spark, model):
    docs = documents(
        spark,
        [
            " ".join(TEXT_GENERATORS[name].words(40))
            for name in ["news"] * 96 + ["talk"] * 3 + ["code"]
        ],
    )
    rows = with_sampling_rates(docs, fit_mixture(docs, model)).collect()
    assert count_domain_tokens(rows, "rate") == pytest.approx([4000 / 3] * 3, rel=1e-3)


def test_missing_domain_budget_is_redistributed(spark, model, caplog):
    docs = documents(
        spark,
        [
            *(
                " ".join(TEXT_GENERATORS[name].words(10))
                for name in ["news"] * 90 + ["talk"] * 10
            ),
            "",
        ],
    )
    rows = with_sampling_rates(docs, fit_mixture(docs, model)).collect()
    assert count_domain_tokens(rows, "rate") == pytest.approx([0, 500, 500], abs=1)
    assert max(row.rate for row in rows) < 6 and "no document is of code" in caplog.text


def test_infeasible_target_converges_to_bounded_least_squares_optimum(
    corpus, model, caplog
):
    docs = corpus.withColumn("tokens", F.length("text"))
    mixture = fit_mixture(
        docs,
        model,
        {"code": 8, "talk": 2},
        max_rate=3,
        token_column="tokens",
        tolerance=1e-5,
    )
    rows = with_sampling_rates(docs, mixture).withColumn("once", F.lit(1)).collect()
    domain_sizes = count_domain_tokens(rows, "once", "tokens")
    residuals = (
        count_domain_tokens(rows, "rate", "tokens")
        - domain_sizes.sum() * np.array([0.8, 0, 0.2])
    ) / domain_sizes
    for row in rows:
        gradient = residuals @ [row.posterior[name] for name in TEXT_GENERATORS]
        assert np.clip(row.rate - gradient, 0, 3) == pytest.approx(row.rate, abs=0.01)
    assert {row.rate for row in rows if row.label == "code"} == {
        3
    } and "code misses its target" in caplog.text


def test_infeasible_mixture_totals_match_dense_solver(spark, model):
    code, news, talk = TEXT_GENERATORS.values()
    docs = documents(
        spark,
        [
            " ".join(code.words(n % 4) + news.words(3) + talk.words(1 + n % 5))
            for n in range(60)
        ],
    )
    mixture = fit_mixture(
        docs, model, {"code": 1, "talk": 9}, max_rate=2, tolerance=1e-6
    )
    rows = with_sampling_rates(docs, replace(mixture, shrink=1.0)).collect()
    tokens = np.array(
        [
            [row.n_words * row.posterior[name] for row in rows]
            for name in TEXT_GENERATORS
        ]
    )
    domain_sizes = tokens.sum(axis=1)
    rates = np.ones(len(rows))
    targets = domain_sizes.sum() * np.array([0.1, 0, 0.9])
    for i in list(range(len(rows))) * 500:
        doc_tokens = tokens[:, i]
        rates[i] = np.clip(
            rates[i]
            - doc_tokens
            @ ((tokens @ rates - targets) / domain_sizes)
            / (doc_tokens @ (doc_tokens / domain_sizes)),
            0,
            2,
        )
    assert (
        count_domain_tokens(rows, "rate")
        == pytest.approx(tokens @ rates, rel=2e-3)
        != targets
    )


def test_two_hundred_domains_meet_their_targets(spark):
    label_expr = "string(if(id < 400, id % 200, id % 20))"
    docs = spark.range(600).selectExpr(
        "id AS doc_id",
        f"{label_expr} AS label",
        f"repeat('w' || {label_expr} || ' ', 30) text",
    )
    rows = with_sampling_rates(
        docs, fit_mixture(docs, train_domain_model(docs, docs))
    ).collect()
    totals = [
        sum(row.rate * row.n_words * row.posterior[str(domain)] for row in rows)
        for domain in range(200)
    ]
    assert totals == pytest.approx([90] * 200, rel=0.01)


def test_keep_others_preserves_unweighted_domain_and_empty_texts_are_not_upsampled(
    spark, model
):
    texts = [
        " ".join(TEXT_GENERATORS[name].words(40))
        for name in ["news"] * 96 + ["talk"] * 3 + ["code"]
    ]
    docs = documents(spark, [*texts, "", None])
    rows = with_sampling_rates(
        docs, fit_mixture(docs, model, {"news": 1, "talk": 1}, keep_others=True)
    ).collect()
    assert count_domain_tokens(rows, "rate") == pytest.approx(
        [40, 1980, 1980], rel=1e-3
    )
    assert [row.copies for row in rows if not row.text] == [1, 1]


def test_each_document_is_sampled_once_without_labels(spark, corpus):
    docs = documents(spark, ["a text", None])
    assert collect_ordered(
        with_sampling_rates(
            docs, fit_mixture(docs, train_domain_model(corpus, corpus.limit(0)))
        ),
        "copies",
    ) == [1, 1]


@pytest.mark.parametrize("weights", [{"code": -1, "news": 2}, {"poems": 1}])
def test_rejects_invalid_weights(corpus, model, weights):
    with pytest.raises(ValueError, match="weights"):
        fit_mixture(corpus, model, weights)
