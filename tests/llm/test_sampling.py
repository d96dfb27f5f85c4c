from __future__ import annotations

from collections import Counter

import pytest

from keyturn.llm.domains import train_domain_model
from keyturn.llm.sampling import stratified_sample


@pytest.fixture
def labelled(spark):
    label_expr = "if(id < 3, 'rare', if(id % 3 = 0, 'common', 'dominant'))"
    return spark.range(50_000).selectExpr(
        "id AS doc_id", f"{label_expr} AS label", f"{label_expr} AS text"
    )


def test_samples_quota_per_label_regardless_of_partitioning_and_duplicates(
    spark, labelled
):
    sample = stratified_sample(labelled, 30).collect()
    assert Counter(row.label for row in sample) == {
        "rare": 3,
        "common": 10,
        "dominant": 10,
    }
    nulls_df = spark.createDataFrame(
        [(None, "nameless", ""), (1, None, "")],
        "doc_id long, label string, text string",
    )
    assert sorted(
        stratified_sample(
            labelled.union(labelled).union(nulls_df).repartition(5), 30
        ).collect()
    ) == sorted(sample)


def test_domain_model_learns_rare_domain(labelled):
    assert train_domain_model(labelled, labelled, max_examples=30).domains == (
        "common",
        "dominant",
        "rare",
    )


def test_sample_is_empty_without_labels_and_has_at_least_one_row_per_label(labelled):
    assert stratified_sample(labelled.limit(0), 30).isEmpty()
    assert sorted(row.label for row in stratified_sample(labelled, 2).collect()) == [
        "common",
        "dominant",
        "rare",
    ]
