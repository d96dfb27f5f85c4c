"""An FM-index over integer symbols, with vectorized search for batches of patterns.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and for the layout of the
wavelet tree Claude and Navarro, "The Wavelet Matrix" (2012).
"""

from __future__ import annotations

import numpy as np

from keyturn.llm import arrays

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, lowest bit first, so the leaves are the stably sorted symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & 1 << level != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_places(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping: the count of smaller symbols plus the symbol's occurrences before the position.

        If ``symbols`` is omitted, use the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            goes_right = (
                bits.at(positions) if symbols is None else symbols & 1 << level != 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                goes_right, bits.zeros + ones_before, positions - ones_before
            )
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The text must end in its only 0."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.append(text, np.zeros(prefix_length, text.dtype))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[shift : shift + size]
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied[key_order]]
        is_run_start = arrays.run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        keys = (
            ranks[suffix_array[tied]] * size + ranks[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


class FmIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, with a suffix array sampled at ``sample_rate``."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range matching each pattern ``symbols[start:end]``, using backward search.

        A 0 represents any symbol that does not occur in the text.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active = np.flatnonzero(ends > starts)
        n_matched = 0
        while len(active):
            n_matched += 1
            next_symbols = symbols[ends[active] - n_matched]
            low[active] = self._preceding.sorted_places(low[active], next_symbols)
            high[active] = np.where(
                next_symbols > 0,
                self._preceding.sorted_places(high[active], next_symbols),
                low[active],
            )
            active = active[
                (low[active] < high[active])
                & (ends[active] - n_matched > starts[active])
            ]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by stepping back to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_places(rows[~is_sampled])
            steps = steps + 1
        return positions
