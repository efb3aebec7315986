"""Vectorized byte-pair encoding (BPE) merges over many words, using an index of pair positions.

The symbols of all words form one doubly linked list. The index maps the rank of each mergeable pair
to its positions, and a min-heap holds the ranks with pending positions. The lowest-ranked merge is
applied at all of its positions at once, and the new pairs on either side are added to the index.
This takes one vectorized operation per active rank, regardless of the number or length of words.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfline.llm.arrays import lookup_sorted, run_start_mask, deduplicate_sorted

# Sentinels in the linked list: a word boundary, and a symbol merged into its left neighbor.
GAP, ABSORBED = -1, -2
NO_RANK = -1
PAIR_BATCH_SIZE = 1 << 17


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into one int64 key, which is negative if either side is a word boundary."""
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class MergeTable:
    """A BPE model's merge rules: sorted pair keys with their ranks, and metadata indexed by rank."""

    keys: np.ndarray
    key_ranks: np.ndarray
    results: np.ndarray
    #: Whether both sides are the same token, in which case occurrences can overlap.
    doubles: np.ndarray
    #: Whether the merged token feeds a lower-ranked merge, which must run before the next occurrence.
    interrupted: np.ndarray

    @classmethod
    def of(cls, merge_rules: Sequence[tuple[int, int, int]]) -> MergeTable:
        """Build from (left, right, merged) ids in rank order. Duplicate pairs use the last rule."""
        left, right, merged_ids = np.array(merge_rules, np.int32).reshape(-1, 3).T
        ranks = np.arange(len(merged_ids), dtype=np.int32)
        keys, reversed_indices = np.unique(
            _encode_pair_keys(left, right)[::-1], return_index=True
        )
        first_use_rank = np.full(max(map(max, merge_rules), default=0) + 1, len(ranks))
        for side in (left, right):
            np.minimum.at(first_use_rank, side, ranks)
        return cls(
            keys,
            ranks[::-1][reversed_indices],
            merged_ids,
            left == right,
            first_use_rank[merged_ids] < ranks,
        )


def apply_bpe_merges(
    symbols: np.ndarray, offsets: np.ndarray, merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to the words delimited by `offsets`; return the token ids and their offsets.

    The result is equivalent to repeatedly merging the leftmost lowest-ranked pair in each word.
    """
    index = _PairIndex(np.insert(symbols.astype(np.int32), offsets, GAP), merges)
    while index.active:
        index.apply(heapq.heappop(index.active))
    ids = index.ids[index.ids != ABSORBED]
    return ids[ids != GAP], np.flatnonzero(ids == GAP) - np.arange(len(offsets))


class _PairIndex:
    """Maps merge ranks to the positions of each pair's left symbol. Entries may be stale."""

    def __init__(self, ids: np.ndarray, merges: MergeTable):
        self.ids, self.merges = ids, merges
        positions = np.arange(len(ids), dtype=np.int32)
        self.gaps = positions[ids == GAP]
        self.following = positions + 1
        self.preceding = positions - 1
        self.ranks = np.full(len(ids), NO_RANK, np.int32)
        self.lists: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for start in range(0, len(ids) - 1, PAIR_BATCH_SIZE):
            self._enter(positions[:-1][start : start + PAIR_BATCH_SIZE])

    def apply(self, rank: int) -> None:
        positions = np.concatenate(self.lists.pop(rank))
        positions = self._due(rank, positions[self.ranks[positions] == rank])
        if len(positions):
            right_positions = self.following[positions]
            next_positions = self.following[right_positions]
            self.ids[positions], self.ids[right_positions] = (
                self.merges.results[rank],
                ABSORBED,
            )
            self.following[positions], self.preceding[next_positions] = (
                next_positions,
                positions,
            )
            self.ranks[right_positions] = NO_RANK
            self._enter(np.concatenate((self.preceding[positions], positions)))

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the subset of a rank's positions that can safely be merged in one step."""
        if self.merges.interrupted[rank]:
            positions = deduplicate_sorted(positions)
            is_first_in_word = run_start_mask(np.searchsorted(self.gaps, positions))
            if not is_first_in_word.all():
                self._list(rank, positions[~is_first_in_word])
            return positions[is_first_in_word]
        if self.merges.doubles[rank]:
            positions = deduplicate_sorted(positions)
            indices = np.arange(len(positions))
            overlaps_previous = self.preceding[positions] == np.roll(positions, 1)
            run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
            return positions[(indices - run_starts) % 2 == 0]
        return positions

    def _enter(self, positions: np.ndarray) -> None:
        """Look up the current pair at each position and index the position under its merge rank."""
        keys = _encode_pair_keys(
            self.ids[positions], self.ids[self.following[positions]]
        )
        matches, key_indices = lookup_sorted(self.merges.keys, keys)
        self.ranks[positions] = NO_RANK
        sort_order = key_indices.argsort()
        positions = positions[matches[sort_order]]
        ranks = self.merges.key_ranks[key_indices[sort_order]]
        self.ranks[positions] = ranks
        run_starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[run_starts].tolist(), run_starts, [*run_starts[1:], None]
        ):
            self._list(rank, positions[start:end])

    def _list(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self.lists:
            self.lists[rank] = []
            heapq.heappush(self.active, rank)
        self.lists[rank].append(positions)
