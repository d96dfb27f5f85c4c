"""Vectorised NumPy helpers for processing batches of texts: hashing, ranges and ragged lists.

A ragged list is a flat array with ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
Ranges are half-open.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed 64-bit hashes with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _FIRST_MULTIPLIER
    hashes ^= hashes >> 27
    hashes *= _SECOND_MULTIPLIER
    hashes ^= hashes >> 31
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes, indexed by its start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)


def list_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each list of 64-bit values."""
    positions = np.arange(len(values)) - np.repeat(offsets[:-1], np.diff(offsets))
    return list_sums(mix64(values + positions.view(np.uint64) * _GOLDEN_GAMMA), offsets)


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one hash per range of 64-bit values. The ranges may overlap."""
    return list_hashes(
        values[expand_ranges(starts, ends)], lengths_to_offsets(ends - starts)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices_to_offsets(parent_indices: np.ndarray, n_lists: int) -> np.ndarray:
    """Return the offsets of ``n_lists`` lists, given each value's list index in ascending order."""
    return np.searchsorted(parent_indices, np.arange(n_lists + 1))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the indices of all ranges, concatenated in input order."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_range_start], max_ends[np.roll(is_range_start, -1)]


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that marks the positions inside any of the ranges."""
    boundaries = np.concatenate(
        [[0], np.column_stack(merge_ranges(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that also occur at an earlier position."""
    order = np.argsort(values, kind="stable")
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = ~run_start_mask(values[order])
    return is_duplicate


def group_scoped_hashes(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Salt hashes with their group ids, so that they only match within the same group."""
    return hashes.view(np.uint64) + mix64(group_ids)


def listed(scoped_hashes: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Return a mask of the hashes from ``group_scoped_hashes`` that occur in their own group's list."""
    values, offsets = flatten_list_array(lists)
    return pc.is_in(
        scoped_hashes,
        pa.array(
            group_scoped_hashes(offsets_to_parent_indices(offsets), values.to_numpy())
        ),
    ).to_numpy(zero_copy_only=False)


def merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge ``edges`` of shape ``(2, n)`` into the union-find ``roots`` and return each node's smallest reachable node."""
    roots = roots.copy()
    while (edges := roots[edges]).size:
        edges = edges[:, edges[0] != edges[1]]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
