"""Utilities for batching, splitting and hashing UTF-8 encoded texts."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfline.llm.arrays import (
    GOLDEN_RATIO,
    mix_hash64,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)

BLOB_BYTES = 128
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_SPACE = string.whitespace.encode()

# Tokenization tables that map each byte to a class. A word is a run of bytes of one non-zero class.
NON_WHITESPACE_TABLE = bytes(byte not in _SPACE for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte in _ALPHANUMERIC for byte in range(256))
WORD_AND_SYMBOL_TABLE = bytes(
    NON_WHITESPACE_TABLE[byte] + ALPHANUMERIC_TABLE[byte] for byte in range(256)
)


def to_bytes_list(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def chunk_by_bytes(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int
) -> Iterator[slice]:
    """Yield consecutive slices of at most `chunk_bytes`, not counting each slice's last text."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`, not counting each one's last item."""
    chunk_starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes + 1)[:-1] // limit)
    )
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(sizes)]))


def sliding_uint64_windows(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def to_binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group `values` into one list per row. The values must be sorted by `row_indices`."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, stored as byte ranges into the space-joined texts."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], class_table: bytes) -> TokenizedTexts:
        data = b" ".join([b"", *texts, b""])
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_indices = np.flatnonzero(byte_classes[boundaries])
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_words)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> np.ndarray:
        """Return the first word index of every n-gram of `width` words within a single text."""
        return concat_ranges(
            self.first_words[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def spellings(self) -> pa.Array:
        bounds = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        return to_binary_array(self.data, bounds).take(np.arange(0, 2 * len(self), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return _hash_slices(self.data, self.starts, self.ends - self.starts)

    def prefix_hashes(self, word_indices: np.ndarray, size: int) -> np.ndarray:
        """Return a 64-bit hash of each given word's first `size` bytes. No word may be shorter."""
        return _hash_slices(
            self.data, self.starts[word_indices], np.full(len(word_indices), size)
        )


def _hash_slices(data: bytes, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    windows = sliding_uint64_windows(data)
    seeds = lengths.astype(np.uint64) * GOLDEN_RATIO
    hashes = mix_hash64(
        seeds + (windows[offsets] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    # Each iteration below costs as much for one word as for many, so hash long slices individually.
    long_indices = np.flatnonzero(lengths > BLOB_BYTES)
    hashes[long_indices] = [
        xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i] + lengths[i]])
        for i in long_indices
    ]
    active, lengths = np.arange(len(offsets)), np.where(
        lengths > BLOB_BYTES, 0, lengths
    )
    while len(unfinished := np.flatnonzero(lengths > 8)):
        active, offsets, lengths = (
            active[unfinished],
            offsets[unfinished] + 8,
            lengths[unfinished] - 8,
        )
        hashes[active] = mix_hash64(
            hashes[active] + (windows[offsets] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
    return hashes
