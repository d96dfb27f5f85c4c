from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyturn.llm.embedding_duplicates import find_embedding_duplicates
from keyturn.llm.quantised import QuantisedVectors, unit_vectors
from keyturn.llm.vector_cells import CellGrid
from tests.support import assert_same_rows


def turned(
    vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to each input vector."""
    normalized = unit_vectors(vectors)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit_vectors(
        orthogonal - (orthogonal * normalized).sum(axis=1, keepdims=True) * normalized
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * normalized + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_duplicates(
    ids: list[int], vectors: np.ndarray, threshold: float = 0.95
) -> list[tuple]:
    values = vectors.astype(np.float64)
    norms = np.linalg.norm(values, axis=1)
    adjacency = values @ values.T / np.outer(norms, norms) >= threshold
    component_ids = np.array(ids)
    while (
        (propagated_ids := np.where(adjacency, component_ids, max(ids)).min(axis=1))
        < component_ids
    ).any():
        component_ids = propagated_ids
    return list(
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids.tolist(),
            (component_ids == ids).tolist(),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    "layout",
    [
        {},
        {"cells": CellGrid(), "block_rows": 200},
        {"cells": CellGrid(4, 9), "block_rows": 300},
    ],
    ids=[
        "one tile",
        "one cell in blocks",
        "any two vectors share cells, which are crowded",
    ],
)
def test_links_and_groups_match_brute_force(spark, layout):
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((300, 48))
    chain = [rng.standard_normal((1, 48))]
    for _ in range(40):
        chain.append(turned(chain[-1], 0.96, rng))
    near_threshold = turned(
        originals[:200], 0.95 + rng.choice([-1e-3, -1e-6, 1e-6, 1e-3], 200), rng
    )
    dense_cluster = turned(np.repeat(originals[-1:], 400, axis=0), 0.975, rng)
    duplicates = np.repeat(originals[:3], 60, axis=0)
    scaled = 1e30 * originals[:9]
    vectors = np.vstack(
        [originals, *chain, near_threshold, dense_cluster, duplicates, scaled]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    df = spark.createDataFrame(
        zip(ids, vectors.tolist(), strict=True), "vec_id long, embedding array<float>"
    )
    assert_same_rows(
        find_embedding_duplicates(df.repartition(3), **layout),
        brute_force_duplicates(ids, vectors),
    )


def test_auto_sized_grid_has_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(2)
    originals = rng.standard_normal((2000, 64))
    vectors = np.vstack(
        [originals, turned(originals, rng.uniform(0.94, 0.97, 2000), rng)]
    )
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    assert CellGrid.for_count(4000, 300).side >= 10
    actual = {
        row.vec_id: row.n_links
        for row in find_embedding_duplicates(df, block_rows=400).collect()
    }
    expected = {
        row[0]: row[1] for row in brute_force_duplicates(list(range(4000)), vectors)
    }
    assert all(actual[vec_id] <= n_links for vec_id, n_links in expected.items())
    assert sum(actual.values()) >= 0.995 * sum(expected.values()) > 2000


def test_cross_cell_links_are_missed_only_with_explicit_grid(spark):
    rng = np.random.default_rng(6)
    grid = CellGrid.for_count(600, 75).widened(0.95)
    originals = rng.standard_normal((60_000, 64))
    near_duplicates = turned(originals, 0.9501, rng)
    left_cells, right_cells = (
        grid.of(QuantisedVectors.of(side).codes)
        for side in (originals, near_duplicates)
    )
    shares_cell = (left_cells[:, :, None] == right_cells[:, None, :]).any(axis=(1, 2))
    indices = np.argsort(shares_cell, kind="stable")[:300]
    vectors = np.vstack([originals[indices], near_duplicates[indices]])
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    assert_same_rows(
        find_embedding_duplicates(df, block_rows=100),
        brute_force_duplicates(list(range(600)), vectors),
    )
    assert (
        find_embedding_duplicates(df, cells=grid).filter("n_links > 0").count()
        == 2 * shares_cell[indices].sum()
        < 600
    )


@pytest.mark.parametrize("n_vectors", [10**5, 10**7, 10**9])
def test_pairs_at_threshold_share_a_cell_at_any_scale(n_vectors):
    rng = np.random.default_rng(3)
    grid = CellGrid.for_count(n_vectors, 12_288)
    originals = rng.standard_normal((3000, 64))
    left_cells, right_cells = (
        grid.of(QuantisedVectors.of(side).codes)
        for side in (originals, turned(originals, 0.95, rng))
    )
    assert (left_cells[:, :, None] == right_cells[:, None, :]).any(
        axis=(1, 2)
    ).mean() >= 0.99


@pytest.mark.parametrize("threshold, width", [(0.9, 32), (0.8, 768), (0.3, 64)])
def test_widened_grid_restores_recall_at_lower_thresholds(threshold, width):
    rng = np.random.default_rng(4)
    base_grid = CellGrid.for_count(10**7, 12_288)
    originals = rng.standard_normal((3000, width))
    codes = [
        QuantisedVectors.of(side).codes
        for side in (originals, turned(originals, threshold, rng))
    ]

    def recall(grid: CellGrid) -> float:
        left_cells, right_cells = map(grid.of, codes)
        return (
            (left_cells[:, :, None] == right_cells[:, None, :]).any(axis=(1, 2)).mean()
        )

    assert recall(base_grid) < 0.99 <= recall(base_grid.widened(threshold))
    assert base_grid.widened(0.95) == base_grid


def test_recall_stays_high_at_low_threshold(spark):
    rng = np.random.default_rng(5)
    originals = rng.standard_normal((1000, 64))
    vectors = np.vstack([originals, turned(originals, 0.71, rng)])
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    assert (
        find_embedding_duplicates(df, 0.7, block_rows=200).filter("n_links > 0").count()
        >= 0.98 * 2000
    )


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_quantisation_error_bounds_keep_all_links_with_few_false_positives(width):
    rng = np.random.default_rng(width)
    # An outlier component leaves few quantisation levels for the others, which inflates the error.
    originals = rng.standard_normal((400, width)) * np.where(
        rng.random((400, width)) < 0.5 / width, 50, 1
    )
    vectors = np.vstack(
        [originals, turned(originals, rng.uniform(0.9499, 0.9501, 400), rng)]
    )
    quantised = QuantisedVectors.of(vectors)
    similarities = unit_vectors(vectors) @ unit_vectors(vectors).T
    candidate_counts = np.zeros(similarities.shape, int)
    for pairs in quantised.possible_pairs(0.95):
        np.add.at(candidate_counts, pairs, 1)
    assert (
        candidate_counts[np.triu(similarities >= 0.95, 1)] == 1
    ).all() and not np.tril(candidate_counts).any()
    assert similarities[candidate_counts > 0].min() > 0.95 - 2 * quantised.errors.max()


def test_handles_invalid_vectors_duplicate_ids_and_column_name_collisions(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
    ]
    rows += [
        (22, [1e-300, 2e-300]),
        (23, [1.0, 2.0, 0.0]),
        (24, [-1.0, -2.0]),
        (25, [1.0] * 50_000),
        (22, [-5.0]),
    ]
    extra_cols = dict.fromkeys(
        ["digest", "code", "cell", "n_links", "kept", "a.b c"], F.lit("extra")
    )
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).withColumns(extra_cols)
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), None, 23, 24, 25)]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
        (22, 0, 20, False),
    ]
    assert_same_rows(find_embedding_duplicates(df), expected)
    assert find_embedding_duplicates(df.limit(0)).collect() == []
