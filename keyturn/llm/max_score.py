"""Top-k retrieval within one index segment, with dynamic pruning that skips most of the long posting lists.

This implements MaxScore (Turtle and Flood, "Query Evaluation: Strategies and Optimizations", 1995). Posting lists are
scanned in descending order of maximum score, until the remaining terms together cannot bring an unseen document up to
the current top-k threshold. The remaining lists are then only probed for candidates that can still reach it.

The usual upper bound for the remaining terms is the sum of their maxima, as if one document attained them all. This
module tightens it by matching terms into pairs and bounding each pair's combined score in any single document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from keyturn.llm import arrays


class Segment:
    """Selected posting lists from one segment of an ``InvertedIndex``. Terms are identified by their row index."""

    def __init__(self, posting_lists: pa.Table, size: int) -> None:
        def flatten_column(name: str) -> np.ndarray:
            return (
                posting_lists[name]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .astype(np.int64)
            )

        self.size = size
        self._offsets = arrays.lengths_to_offsets(posting_lists["n_docs"].to_numpy())
        self._docs = flatten_column("docs")
        self._impacts = flatten_column("impacts")
        self._maxima = np.maximum.reduceat(self._impacts, self._offsets[:-1])
        is_paired = posting_lists["paired"].is_valid().to_numpy()
        pair_columns = posting_lists["paired"].drop_null().to_numpy()
        self._pair_rows = np.where(is_paired, np.cumsum(is_paired) - 1, -1)
        self._own_max, self._sum_max = (
            flatten_column(name).reshape(max(len(pair_columns), 1), -1)[:, pair_columns]
            for name in ("own_max", "sum_max")
        )

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents containing a term, in ascending order, and the term's impact in each."""
        span = slice(self._offsets[term], self._offsets[term + 1])
        return self._docs[span], self._impacts[span]

    def remaining_bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return, for each index ``i``, an upper bound on what ``terms[i:]`` can add to any document's score.

        Pairs are matched greedily by how much they tighten the bound. A pair's saving applies only while neither of
        its terms has been scanned.
        """
        bounds = weights * self._maxima[terms]
        paired = np.flatnonzero(self._pair_rows[terms] >= 0)
        savings = np.triu(self._pair_savings(terms[paired], weights[paired]), 1)
        while savings.any():
            pair = list(divmod(savings.argmax(), len(paired)))
            bounds[paired[pair[0]]] -= savings[*pair]
            savings[pair] = savings[:, pair] = 0
        return np.cumsum(bounds[::-1])[::-1]

    def _pair_savings(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return, for each pair of terms, the sum of their individual bounds minus their joint bound.

        With weights ``u >= v``, impacts ``x`` and ``y`` score ``v * (x + y) + (u - v) * x``, and both parts have a
        stored maximum. A document containing only one of the terms is covered by that term's individual bound.
        """
        rows = self._pair_rows[terms]
        term_bounds = weights * self._maxima[terms]
        min_weights = np.minimum.outer(weights, weights)
        excess = (weights[:, None] - min_weights) * self._own_max[rows[:, None], rows]
        joint_bounds = (
            min_weights * self._sum_max[rows[:, None], rows] + excess + excess.T
        )
        return np.add.outer(term_bounds, term_bounds) - np.maximum(
            joint_bounds, np.maximum.outer(term_bounds, term_bounds)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return documents and exact scores for at least the top ``k`` and their ties, if they reach ``threshold``."""
        order = np.argsort(-weights * self._maxima[terms], kind="stable")
        terms, weights = terms[order], weights[order]
        bounds = self.remaining_bounds(terms, weights)
        scores = np.zeros(self.size, np.int64)
        n_scanned = 0
        while n_scanned < len(terms) and bounds[n_scanned] >= threshold:
            docs, impacts = self.postings(terms[n_scanned])
            scores[docs] += weights[n_scanned] * impacts
            if len(docs) >= k:
                threshold = max(threshold, np.partition(scores[docs], -k)[-k])
            n_scanned += 1
        candidates = np.flatnonzero(scores)
        for term, weight, bound in zip(
            terms[n_scanned:], weights[n_scanned:], bounds[n_scanned:], strict=True
        ):
            if not len(
                candidates := candidates[scores[candidates] + bound >= threshold]
            ):
                break
            docs, impacts = self.postings(term)
            positions = np.minimum(np.searchsorted(docs, candidates), len(docs) - 1)
            scores[candidates] += (
                weight * impacts[positions] * (docs[positions] == candidates)
            )
        candidates = candidates[scores[candidates] >= threshold]
        return candidates, scores[candidates]
