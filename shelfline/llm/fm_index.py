"""An FM-index over the word ids of one shard, with batched phrase queries.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The
wavelet tree is stored level by level, in the layout known as a wavelet matrix.
"""

from __future__ import annotations

import numpy as np

from shelfline.llm.arrays import sizes_to_offsets
from shelfline.llm.suffix_arrays import build_suffix_array

SAMPLE_RATE = 8
#: Padding value for phrases shorter than the longest in a batch.
NO_SYMBOL = -1


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A symbol sequence with rank queries, which count a symbol's occurrences before a position."""

    def __init__(self, symbols: np.ndarray):
        alphabet = np.arange(int(symbols.max()) + 1)
        self._levels = []
        for shift in reversed(range(max(1, int(alphabet[-1]).bit_length()))):
            bits = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(bits)))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))
        self._leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(positions)
        for _, level in self._levels:
            bits = level.get(positions)
            symbols = symbols << 1 | bits
            positions = _get_child_positions(level, bits, positions)
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, level in self._levels:
            positions = _get_child_positions(level, symbols >> shift & 1, positions)
        return positions


class FMIndex:
    """A phrase index over positive symbols that stores the Burrows-Wheeler transform, not the text."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._smaller = sizes_to_offsets(np.bincount(text))
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and occurrence count, by backward search.

        Each row of `phrases` holds symbols of the indexed sequence, optionally right-padded with
        `NO_SYMBOL`.
        """
        lows = np.zeros(len(phrases), np.int64)
        highs = np.full(len(phrases), self._smaller[-1])
        for column in phrases.T[::-1]:
            active = np.flatnonzero((lows < highs) & (column != NO_SYMBOL))
            symbols = column[active]
            for bounds in (lows, highs):
                bounds[active] = self._smaller[symbols] + self._transform.rank(
                    symbols, bounds[active]
                )
        return lows, highs - lows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row, by LF-mapping to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def _get_child_positions(
    level: BitVector, bits: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    ones = level.rank(positions)
    return np.where(bits, level.zeros + ones, positions - ones)
