"""Suffix array, LCP array and longest previous factor construction for a single shard."""

from __future__ import annotations

import numpy as np

from shelfline.llm.arrays import run_start_mask
from shelfline.llm.texts import sliding_uint64_windows


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start position of each suffix in lexicographic order, using prefix doubling.

    Symbols must be small non-negative integers. Each pass sorts only the suffixes still tied.
    """
    size = len(symbols)
    if not size:
        return np.empty(0, np.int64)
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    prefix_length = max(1, (63 - size.bit_length()) // symbol_bits)
    padded = np.concatenate(
        (symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    )
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while len(tied):
        sort_order, keys = _sort_with_indices(keys)
        suffixes = suffix_array[tied[sort_order]]
        is_group_start = run_start_mask(keys)
        suffix_array[tied] = suffixes
        group_ranks = np.maximum.accumulate(np.where(is_group_start, tied + 1, 0))
        ranks[suffixes] = group_ranks
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied = tied[still_tied]
        next_positions = np.minimum(suffixes[still_tied] + prefix_length, size)
        keys = group_ranks[still_tied] * (size + 1) + ranks[next_positions]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor; 0 for the first.

    Only irreducible values are computed directly. Every other value is that of the previous text
    position minus one (Karkkainen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array",
    2009).
    """
    size = len(data)
    symbols = np.frombuffer(data, np.uint8)
    windows = sliding_uint64_windows(data)
    current = suffix_array
    previous = np.concatenate(([size], suffix_array[:-1]))[:size]
    irreducible = (
        (symbols[current - 1] != symbols[previous - 1])
        | (current == 0)
        | (previous % size == 0)
    )
    current = current[irreducible]
    previous = previous[irreducible]
    match_ends = np.zeros(size, np.int64)
    max_lengths = size - np.maximum(current, previous)
    offset = 0
    while len(current):
        diff_bits = windows[current + offset] ^ windows[previous + offset]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        match_ends[current] = current + np.minimum(
            offset + equal_bytes.astype(np.int64), max_lengths
        )
        offset += 8
        active = (diff_bits == 0) & (offset < max_lengths)
        current = current[active]
        previous = previous[active]
        max_lengths = max_lengths[active]
    return (np.maximum.accumulate(match_ends) - np.arange(size))[suffix_array]


def find_longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source position of each suffix's longest previous factor (LPF).

    `positions` holds suffix starts in suffix array order and `lcp` their LCP values. The longest
    earlier match of a suffix is at the previous or next smaller position in that order (Crochemore
    and Ilie, "Computing Longest Previous Factor in Linear Time and Applications", 2008). Factors
    shorter than `min_length` are skipped and reported with length 0 and position -1.
    """
    prev_lengths, prev_sources = _find_previous_smaller(positions, lcp, min_length)
    next_lengths, next_sources = _find_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )
    next_lengths = next_lengths[::-1]
    next_sources = next_sources[::-1]
    return np.maximum(prev_lengths, next_lengths), np.where(
        prev_lengths >= next_lengths, prev_sources, next_sources
    )


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each previous smaller position by pointer jumping, tracking the minimum LCP up to it."""
    pointers = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    lengths[:1] = 0
    active = np.arange(len(positions))
    while len(active := active[lengths[active] >= min_length]):
        active = active[positions[pointers[active]] > positions[active]]
        skipped = pointers[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        pointers[active] = pointers[skipped]
    matched = lengths >= min_length
    return np.where(matched, lengths, 0), np.where(matched, positions[pointers], -1)


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and sorted keys. Packing the index into each key beats `argsort`."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1, packed >> index_bits
