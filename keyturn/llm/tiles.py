"""What one task does with a tile: a bounded number of documents that may be near duplicates of each other.

Pairs are tested inside the task and never leave it. What comes out is at most one row per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from keyturn.llm import arrays
from keyturn.llm.minhash import MinHash

LINKS_SCHEMA = "higher long, lower long"
_BATCHES_PER_FOREST = 128


def _signature_matrix(tile: pa.Table) -> np.ndarray:
    return (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )


def verify_links(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return edges that connect each ``component`` in the tile to all others that contain similar documents.

    Connected pairs are skipped. The rest are filtered by ``signature``, then verified on their full ``shingles``.
    """
    initial_labels = tile["component"].to_numpy()
    signatures = _signature_matrix(tile)
    shingles, offsets = arrays.flatten_list_array(tile["shingles"].combine_chunks())
    shingle_sets = np.split(
        shingles.dictionary_encode().indices.to_numpy(), offsets[1:-1]
    )
    labels = initial_labels.copy()
    set_sizes = np.diff(offsets)
    shingle_mask = np.zeros(len(shingles), bool)
    for i in range(len(tile) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        candidates = candidates[
            minhash.estimate(signatures[i], signatures[candidates])
            >= minhash.least_estimate
        ]
        if not len(candidates):
            continue
        shingle_mask[shingle_sets[i]] = True
        is_shared = shingle_mask[
            np.concatenate([shingle_sets[j] for j in candidates.tolist()])
        ]
        shingle_mask[shingle_sets[i]] = False
        intersection_sizes = arrays.list_sums(
            is_shared, arrays.lengths_to_offsets(set_sizes[candidates])
        )
        labels_to_merge = np.append(
            labels[
                candidates[
                    minhash.links(
                        intersection_sizes,
                        set_sizes[i] + set_sizes[candidates] - intersection_sizes,
                    )
                ]
            ],
            labels[i],
        )
        labels[np.isin(labels, labels_to_merge, kind="sort")] = labels_to_merge.min()
    is_relabeled = (labels != initial_labels) & ~arrays.duplicate_mask(initial_labels)
    return pa.table(
        {"higher": initial_labels[is_relabeled], "lower": labels[is_relabeled]}
    )


def find_candidate_blocks(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """For each document, find the other blocks that contain a similar signature from a different component.

    Each row with ``asks`` set is compared against the whole tile.
    """
    components = tile["component"].to_numpy()
    signatures = _signature_matrix(tile)
    blocks, block_indices = np.unique(tile["block"].to_numpy(), return_inverse=True)
    has_candidate = np.zeros((len(tile), len(blocks)), bool)
    for i in np.flatnonzero(tile["asks"].to_numpy()):
        candidates = np.flatnonzero(
            (components != components[i]) & (block_indices != block_indices[i])
        )
        candidates = candidates[
            minhash.estimate(signatures[i], signatures[candidates])
            >= minhash.least_estimate
        ]
        has_candidate[i, block_indices[candidates]] = has_candidate[
            candidates, block_indices[i]
        ] = True
    candidate_blocks = arrays.to_list_array(
        blocks[np.nonzero(has_candidate)[1]],
        arrays.lengths_to_offsets(has_candidate.sum(axis=1)),
    )
    return (
        tile.select(["doc_id", "block"])
        .append_column("partners", candidate_blocks)
        .filter(has_candidate.any(axis=1))
    )


def as_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each bounded chunk of edges as star graphs, linking every node to the minimum node in its component."""
    while chunk := list(islice(batches, _BATCHES_PER_FOREST)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = arrays.merge_components(np.arange(len(nodes)), endpoints.reshape(2, -1))
        yield pa.record_batch({"higher": nodes, "lower": nodes[roots]})
