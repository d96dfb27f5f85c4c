"""Int8 vector quantisation and candidate pair generation for cosine similarity search.

Each vector is approximated by its int8 code. The quantisation error is the distance between the two once normalised.
By the triangle inequality, the distance between two normalised vectors is at least that between their normalised codes
minus both errors. A pair pruned by ``possible_pairs`` therefore cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MAX_CODE_VALUE = 127
# Matrix products are computed in blocks of this shape so that they fit in the CPU cache.
_ROWS, _COLUMNS = 256, 1024
# Well above the float32 rounding error from scaling a dot product or storing a quantisation error.
_ROUNDING_TOLERANCE = 1e-5


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero vectors in float64, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def to_blas_dtype(codes: np.ndarray) -> np.ndarray:
    """Cast codes to the narrowest float type that holds their dot products exactly, as BLAS has no integer support."""
    return codes.astype(
        np.float32 if codes.shape[1] * _MAX_CODE_VALUE**2 < 1 << 24 else np.float64
    )


@dataclass(frozen=True)
class QuantisedVectors:
    """Int8 ``codes``, one row per vector, and ``errors``, the distance between each normalised code and vector."""

    codes: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
        codes = np.rint(vectors / max_abs * _MAX_CODE_VALUE).astype(np.int8)
        return cls(
            codes,
            np.linalg.norm(unit_vectors(vectors) - unit_vectors(codes), axis=1).astype(
                np.float32
            ),
        )

    def possible_pairs(
        self, threshold: float, split: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the unique row index pairs whose cosine similarity may reach ``threshold``, in batches of bounded size.

        If ``split`` is given, only yield pairs with ``left < split <= right``.
        """
        codes = to_blas_dtype(self.codes)
        errors = self.errors
        n_vectors = len(self.codes)
        inv_norms = 1 / np.linalg.norm(codes, axis=1)
        max_distance = float(np.sqrt(2 - 2 * threshold))

        def similarity_cutoff(error: np.ndarray) -> np.ndarray:
            return 1 - (max_distance + error) ** 2 / 2 - _ROUNDING_TOLERANCE

        for rows in _iter_slices(0, n_vectors if split is None else split, _ROWS):
            for columns in _iter_slices(
                rows.start if split is None else split, n_vectors, _COLUMNS
            ):
                products = codes[rows] @ codes[columns].T
                products *= inv_norms[columns]
                max_estimates = products.max(axis=1) * inv_norms[rows]
                candidate_rows = np.flatnonzero(
                    max_estimates
                    >= similarity_cutoff(errors[rows] + errors[columns].max())
                )
                estimates = (
                    products[candidate_rows] * inv_norms[rows][candidate_rows, None]
                )
                left, right = np.nonzero(
                    estimates
                    >= similarity_cutoff(
                        errors[rows][candidate_rows, None] + errors[columns]
                    )
                )
                left = candidate_rows[left] + rows.start
                right = right + columns.start
                if (is_ordered := left < right).any():
                    yield left[is_ordered], right[is_ordered]


def _iter_slices(start: int, stop: int, size: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    )


def exact_cosines(
    normalised: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the full-precision cosine similarities for one batch of pairs from ``possible_pairs``."""
    rows, columns = (
        slice(indices.min(), indices.max() + 1) for indices in (left, right)
    )
    if len(left) > _ROWS + _COLUMNS:
        # With many near-duplicates, a single matrix product is faster than gathering both vectors for every pair.
        return (normalised[rows] @ normalised[columns].T)[
            left - rows.start, right - columns.start
        ]
    return np.einsum("ij,ij->i", normalised[left], normalised[right])
