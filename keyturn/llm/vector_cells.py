"""Multi-probe locality-sensitive hashing (LSH) on the sphere: similar vectors share a cell and most others do not.

A cell is a pair of random directions, one from each of two sets, and a vector is assigned to the ``probes`` cells with
the highest dot products. There is no training, so the probability that two vectors share no cell depends on their
angle and not on the rest of the data. All arithmetic is on integers, so assignments are the same on any machine.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np

from keyturn.llm.quantised import QuantisedVectors, to_blas_dtype, unit_vectors

_FEWEST_PROBES, _MOST_PROBES = 5, 48
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class CellGrid:
    """A grid of ``side`` by ``side`` cells, with each vector assigned to ``probes`` of them. Defaults to one cell."""

    side: int = 1
    probes: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.probes <= self.side**2:
            raise ValueError(
                "a vector must be in at least one cell, and in no more than there are"
            )

    @classmethod
    def for_count(cls, n_vectors: int, rows_per_cell: int) -> CellGrid:
        """Size a grid for an average of ``rows_per_cell`` vectors per cell, with about log2(cell count) probes.

        This keeps the miss rate low at any scale. At a cosine similarity of 0.95, it is below 1 in 1,000 with a
        thousand cells and below 1 in 150 with a million. It is far lower for more similar pairs.
        """
        grid = cls()
        while n_vectors * grid.probes > rows_per_cell * grid.side**2:
            side = max(grid.side + 1, _FEWEST_PROBES)
            grid = cls(side, max(ceil(log2(side**2)), _FEWEST_PROBES))
        return grid

    def widened(self, threshold: float, miss_rate: float = 0.01) -> CellGrid:
        """Return a grid that meets ``miss_rate`` at cosine ``threshold``, adding probes, then removing cells as needed.

        Falls back to a single cell once the grid would cost as much as an all-pairs comparison.
        """
        grid = self
        while grid.miss_rate(threshold) > miss_rate:
            can_add_probes = grid.probes < _MOST_PROBES
            side = grid.side if can_add_probes else grid.side * 3 // 4
            probes = (
                min(ceil(grid.probes * 4 / 3), _MOST_PROBES)
                if can_add_probes
                else grid.probes
            )
            grid = CellGrid(side, probes) if probes < side else CellGrid()
        return grid

    def miss_rate(self, cosine: float, n_pairs: int = 2000, dim: int = 128) -> float:
        """Estimate the fraction of random pairs at ``cosine`` that share no cell. It barely depends on ``dim``."""
        anchors, orthogonal = map(
            unit_vectors, np.random.RandomState(0).standard_normal((2, n_pairs, dim))
        )
        orthogonal = unit_vectors(
            orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
        )
        neighbours = cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
        anchor_cells, neighbour_cells = (
            self.of(QuantisedVectors.of(vectors).codes)
            for vectors in (anchors, neighbours)
        )
        return 1 - float(
            (anchor_cells[:, :, None] == neighbour_cells[:, None, :])
            .any(axis=(1, 2))
            .mean()
        )

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Return the sorted cell ids of each quantised vector. Vectors of different dimensions never share a cell."""
        dim = codes.shape[1]
        directions = unit_vectors(
            np.random.RandomState(dim).standard_normal((2 * self.side, dim))
        )
        projection = to_blas_dtype(np.rint(127 * directions)).T
        batches = np.split(
            to_blas_dtype(codes), range(_ROWS_PER_BATCH, len(codes), _ROWS_PER_BATCH)
        )
        return (
            np.sort(
                np.concatenate([self._best(batch @ projection) for batch in batches])
            )
            + dim * self.side**2
        )

    def _best(self, dot_products: np.ndarray) -> np.ndarray:
        """Return each vector's top ``probes`` cells, which can only involve each set's top ``probes`` directions."""
        set_scores = dot_products.astype(np.int64).reshape(
            len(dot_products), 2, self.side
        )
        top_indices = np.argsort(-set_scores, kind="stable")[:, :, : self.probes]
        top_scores = np.take_along_axis(set_scores, top_indices, axis=2)
        cell_scores = (top_scores[:, 0, :, None] + top_scores[:, 1, None, :]).reshape(
            len(set_scores), -1
        )
        cell_ids = (
            top_indices[:, 0, :, None] * self.side + top_indices[:, 1, None, :]
        ).reshape(len(set_scores), -1)
        return np.take_along_axis(
            cell_ids, np.argsort(-cell_scores, kind="stable")[:, : self.probes], axis=1
        )
