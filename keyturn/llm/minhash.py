"""Shingle sets and b-bit MinHash signatures, following Li and König, "b-Bit Minwise Hashing" (2010)."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import comb, sqrt

import numpy as np

from keyturn.llm import arrays
from keyturn.llm.texts import TextBatch, distinct_hashes_per_text

# A pair at the threshold shares at least MIN_SHARED_BANDS bands, except with probability _FALSE_NEGATIVE_RATE.
MIN_SHARED_BANDS = 2
_FALSE_NEGATIVE_RATE = 1e-5
# A pair is pruned only if its estimated similarity is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Two texts are linked if their word shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has none. A signature stores the low ``bits`` of the minimum
    hash under each of the ``permutations``, which takes 48 bytes by default.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 192
    bits: int = 2

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bits, self.permutations) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )
        if self.permutations % 64:
            raise ValueError("permutations must be a multiple of 64")

    def shingle_sets(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text, as values and offsets."""
        words = texts.lower().words()
        starts, hashes = words.ngrams(self.shingle_words)
        short_texts = np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        )
        short_hashes = arrays.range_hashes(
            words.hashes, words.offsets[short_texts], words.offsets[short_texts + 1]
        )
        return distinct_hashes_per_text(
            np.concatenate([words.owners[starts], short_texts]),
            np.concatenate([hashes, short_hashes]),
            len(texts),
        )

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per set with its minimum hash per permutation, rehashed so that all bits are independent."""
        seeds = arrays.mix64(np.arange(self.permutations))
        multipliers = seeds.astype(np.uint32) | 1
        increments = (seeds >> 32).astype(np.uint32)
        values = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        permuted = np.empty_like(values)
        starts = offsets[non_empty]
        min_hashes = np.zeros((len(offsets) - 1, self.permutations), np.uint64)
        for column, (multiplier, increment) in enumerate(
            zip(multipliers, increments, strict=True)
        ):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            min_hashes[non_empty, column] = np.minimum.reduceat(permuted, starts)
        return arrays.mix64(min_hashes + seeds)

    @cached_property
    def band_rows(self) -> int:
        """The largest LSH band size that meets the false negative target. Larger bands give fewer false positives."""

        def false_negative_rate(rows: int) -> float:
            n_bands = self.permutations // rows
            p_match = self.threshold**rows
            return sum(
                comb(n_bands, n) * p_match**n * (1 - p_match) ** (n_bands - n)
                for n in range(MIN_SHARED_BANDS)
            )

        band_sizes = range(1, self.permutations // MIN_SHARED_BANDS + 1)
        return max(
            (
                rows
                for rows in band_sizes
                if false_negative_rate(rows) <= _FALSE_NEGATIVE_RATE
            ),
            default=1,
        )

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one bucket key per LSH band, computed from the full-width MinHash values."""
        n_bands = self.permutations // self.band_rows
        banded = min_hashes[:, : n_bands * self.band_rows].reshape(
            len(min_hashes), n_bands, self.band_rows
        )
        return banded.sum(axis=2).view(np.int64)

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words by bit plane, least significant plane first."""
        bit_planes = np.hstack(
            [(min_hashes >> bit & 1).astype(bool) for bit in range(self.bits)]
        )
        return np.packbits(bit_planes, axis=1).view(np.int64)

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of one set to each of the others, correcting for random b-bit collisions."""
        diff_bits = (
            (other_signatures ^ signature)
            .view(np.uint64)
            .reshape(len(other_signatures), self.bits, self.permutations // 64)
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(diff_bits, axis=1)).sum(
            axis=1
        )
        p_collision = 0.5**self.bits
        return (1 - n_mismatches / self.permutations - p_collision) / (1 - p_collision)

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to go on to exact verification."""
        p_collision = 0.5**self.bits
        p_match = p_collision + (1 - p_collision) * self.threshold
        return self.threshold - _ESTIMATE_MARGIN * sqrt(
            p_match * (1 - p_match) / self.permutations
        ) / (1 - p_collision)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def links(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's exact Jaccard similarity meets the threshold, using integer arithmetic."""
        return (
            intersection_sizes * self._ratio.denominator
            >= union_sizes * self._ratio.numerator
        )
