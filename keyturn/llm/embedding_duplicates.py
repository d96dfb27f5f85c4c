"""Cluster near-duplicate embeddings by cosine similarity, using tiled int8 products verified in full precision.

1. Deduplicate identical vectors, keeping a row count for each.
2. Split the quantised codes into blocks. A tile is one block or a pair of blocks, and every two blocks are compared
   unless ``CellGrid`` puts them in different cells.
3. Multiply the codes within each tile, keeping only vectors in a candidate pair given the quantisation error bounds.
4. Regroup those vectors by tile and verify their candidate pairs in full precision.

Pairs are never shuffled. Each tile returns one row per vector with its neighbour count and smallest reachable id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.graphs import find_connected_components
from keyturn.joins import join_lookup
from keyturn.llm import arrays
from keyturn.llm.joins import salted_join_totals
from keyturn.llm.quantised import QuantisedVectors, exact_cosines, unit_vectors
from keyturn.llm.tiles import LINKS_SCHEMA, as_stars
from keyturn.llm.vector_cells import CellGrid
from keyturn.sources.scratch import materialize, release

# A distinct vector is keyed by its smallest id, plus its hash in case several vectors share that id.
_VECTOR_KEY = ["vec_id", "digest"]
_TILE_KEY = ["cell", "low_block", "high_block"]
_MEMBER_COLUMNS = [*_VECTOR_KEY, "n_rows", *_TILE_KEY, "block"]


def _quantise_vectors(vectors: DataFrame, cells: CellGrid) -> DataFrame:
    """Return each row's key with its ``code``, ``error`` and ``cells``, which are null for an invalid vector or null id."""
    output_types = {
        "code": pa.binary(),
        "error": pa.float32(),
        "cells": pa.list_(pa.int64()),
    }

    def quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements, offsets = arrays.flatten_list_array(batch["embedding"])
            values, dims = elements.to_numpy(zero_copy_only=False), np.diff(offsets)
            has_non_finite, has_nonzero = (
                arrays.list_sums(mask, offsets) > 0
                for mask in (~np.isfinite(values), values != 0)
            )
            dims[
                has_non_finite
                | ~has_nonzero
                | batch["vec_id"].is_null().to_numpy(zero_copy_only=False)
            ] = 0
            for dim in np.unique(dims).tolist():
                rows = np.flatnonzero(dims == dim)
                new_columns = [
                    pa.nulls(len(rows), dtype) for dtype in output_types.values()
                ]
                if dim:
                    quantised = QuantisedVectors.of(
                        values[offsets[rows, None] + np.arange(dim)]
                    )
                    codes = pa.array(map(bytes, quantised.codes), pa.binary())
                    new_columns = [
                        codes,
                        quantised.errors,
                        arrays.matrix_to_list_array(cells.of(quantised.codes)),
                    ]
                yield pa.record_batch(
                    [*batch.select(_VECTOR_KEY).take(rows).columns, *new_columns],
                    [*_VECTOR_KEY, *output_types],
                )

    return vectors.mapInArrow(
        quantise_batches,
        "vec_id long, digest long, code binary, error float, cells array<long>",
    )


def _assign_tiles(distinct_vectors: DataFrame, block_rows: int) -> DataFrame:
    """Explode each vector into one row per tile that it belongs to."""
    members = distinct_vectors.withColumn("cell", F.explode("cells"))
    block_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    return (
        join_lookup(
            members, block_counts.filter("blocks > 1"), ["cell"], _VECTOR_KEY, "left"
        )
        .withColumn("block", F.pmod(F.hash(*_VECTOR_KEY), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .select(*_MEMBER_COLUMNS, "code", "error")
    )


def _sort_by_block(tile: pa.Table) -> tuple[pa.Table, int | None]:
    """Return the tile sorted by block and the start index of its second block, or ``None`` if it has only one."""
    if tile["low_block"][0] == tile["high_block"][0]:
        return tile, None
    return (
        tile.sort_by("block"),
        pc.sum(pc.equal(tile["block"], tile["low_block"])).as_py(),
    )


def _find_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the members of each tile that may have a link within it, based on their quantised codes."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        tile, split = _sort_by_block(tile)
        codes = np.frombuffer(b"".join(tile["code"].to_numpy()), np.int8).reshape(
            len(tile), -1
        )
        is_candidate = np.zeros(len(tile), bool)
        for left, right in QuantisedVectors(
            codes, tile["error"].to_numpy()
        ).possible_pairs(threshold, split):
            is_candidate[left] = is_candidate[right] = True
        return tile.select(_MEMBER_COLUMNS).filter(is_candidate)

    return tiles.groupBy(_TILE_KEY).applyInArrow(
        filter_tile, tiles.select(_MEMBER_COLUMNS).schema
    )


def _deduplicate_pairs_across_cells(
    assigned_cells: np.ndarray, cell: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Drop the pairs that also share a cell numbered below ``cell``, so that each pair is counted in only one cell."""
    pairs = np.stack([left, right])
    for column in range(assigned_cells.shape[1]):
        in_lower_cell = np.flatnonzero(assigned_cells[pairs[0], column] < cell)
        shares_cell = (
            assigned_cells[pairs[1, in_lower_cell]]
            == assigned_cells[pairs[0, in_lower_cell], column, None]
        ).any(axis=1)
        pairs = np.delete(pairs, in_lower_cell[shares_cell], axis=1)
    return pairs


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, cells: CellGrid, threshold: float
) -> DataFrame:
    """Return, per tile and linked vector, its number of linked rows (``partners``) and smallest reachable id (``root``)."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile, split = _sort_by_block(tile)
        values = (
            tile["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
        )
        quantised = QuantisedVectors.of(values)
        normalised = unit_vectors(values)
        weights = tile["n_rows"].to_numpy()
        assigned_cells = cells.of(quantised.codes)
        cell = tile["cell"][0].as_py()
        ids, nodes = np.unique(tile["vec_id"].to_numpy(), return_inverse=True)
        roots = np.arange(len(ids))
        neighbour_counts = np.zeros(len(tile), np.int64)
        for candidate_pairs in quantised.possible_pairs(threshold, split):
            if (
                pairs := _deduplicate_pairs_across_cells(
                    assigned_cells, cell, *candidate_pairs
                )
            ).size:
                links = pairs[:, exact_cosines(normalised, *pairs) >= threshold]
                np.add.at(neighbour_counts, links.ravel(), weights[links[::-1].ravel()])
                roots = arrays.merge_components(roots, nodes[links])
        result = pa.table(
            [*tile.select(_VECTOR_KEY).columns, neighbour_counts, ids[roots[nodes]]],
            [*_VECTOR_KEY, "partners", "root"],
        )
        return result.filter(neighbour_counts > 0)

    tiles_per_vector = candidates.groupBy(*_VECTOR_KEY, "n_rows").agg(
        F.collect_list(F.struct(*_TILE_KEY, "block")).alias("tiles")
    )
    candidate_vectors = join_lookup(
        vectors, tiles_per_vector, _VECTOR_KEY, _VECTOR_KEY, salts=1
    ).dropDuplicates(_VECTOR_KEY)
    members = candidate_vectors.select(
        *_VECTOR_KEY, "n_rows", "embedding", F.inline("tiles")
    )
    return members.groupBy(_TILE_KEY).applyInArrow(
        verify_tile, "vec_id long, digest long, partners long, root long"
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    cells: CellGrid | None = None,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row of ``(vec_id, embedding)``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and the row with that id is kept. By default the search is exact: every pair
    is compared, at a cost quadratic in the number of distinct vectors. A task holds at most about ``2 * block_rows``
    vectors. ``cells`` trades recall for speed by comparing only vectors that share a cell; see ``CellGrid.for_count``
    and ``CellGrid.widened``.

    Null, empty and zero vectors, vectors with a null or non-finite element, and rows with a null id have no links and
    are kept; a null id also gets a null component. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other, and rows that share an id share a component. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError(
            f"the threshold must be a cosine between 0 and 1, not {threshold}"
        )
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<float>" if is_float32 else "array<double>"),
    ).withColumn("digest", F.xxhash64("embedding"))
    cells = cells or CellGrid()

    quantised = materialize(_quantise_vectors(vectors, cells))
    duplicate_groups = quantised.dropna(subset="code").groupBy(
        "digest", "code", "cells"
    )
    distinct_vectors = materialize(
        duplicate_groups.agg(
            *map(F.expr, ("min(vec_id) vec_id", "max(error) error", "count(*) n_rows"))
        )
    )
    matches = materialize(
        _verify_candidates(
            _find_candidates(_assign_tiles(distinct_vectors, block_rows), threshold),
            vectors,
            cells,
            threshold,
        )
    )

    join_key = F.struct("digest", F.xxhash64("code")).alias("identity")
    neighbour_counts = matches.groupBy(_VECTOR_KEY).agg(
        F.sum("partners").alias("partners")
    )
    vector_stats = distinct_vectors.join(
        neighbour_counts.hint("merge"), _VECTOR_KEY, "left"
    ).select(
        join_key,
        "n_rows",
        F.col("vec_id").alias("root"),
        F.expr("n_rows - 1 + coalesce(partners, 0) AS n_links"),
    )
    valid_rows = quantised.dropna(subset="code").select("vec_id", join_key)
    row_stats = materialize(
        salted_join_totals(
            valid_rows, materialize(vector_stats), "identity", "vec_id"
        ).drop("identity")
    )
    links = (
        matches.select("vec_id", "root")
        .union(row_stats.select("vec_id", "root"))
        .filter("root < vec_id")
    )
    roots = find_connected_components(
        links.mapInArrow(as_stars, LINKS_SCHEMA)
    ).withColumnRenamed("higher", "vec_id")
    release(distinct_vectors, matches)

    all_rows = row_stats.select("vec_id", "n_links").union(
        quantised.filter("code IS NULL").select("vec_id", F.lit(0))
    )
    component_id = F.coalesce("lower", "vec_id")
    return all_rows.join(roots.hint("merge"), "vec_id", "left").select(
        "vec_id",
        "n_links",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
