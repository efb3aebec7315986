"""Exact substring deduplication using longest previous factor (LPF) arrays.

A suffix array over the whole corpus would be many times the corpus size, so the corpus is
partitioned into buckets with one suffix array each. A *window* is a substring of `min_bytes` bytes,
and its *anchor* is its minimizer: the smallest hash of the n-grams it contains. Equal windows have
equal anchors, so duplicates always land in the same bucket. The steps are:

1. Split each text into *pieces*, runs of windows with the same anchor. Only piece hashes are
   shuffled, not their bytes.
2. Drop pieces whose anchor occurs once, and deduplicate identical pieces to their earliest copy.
3. Fetch the bytes of the pieces that still share an anchor, build their suffix array, and find each
   window's earlier match from the previous and next smaller positions in suffix array order.
4. Split skewed buckets (anchors with too many distinct pieces, as at the edge of a very common
   passage) by treating their pieces as texts and recursing with longer n-grams. The last n-gram
   size is the whole window, so every bucket ends up small and no duplicate is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrays import (
    merge_spans,
    mix_hash64,
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
    rolling_minima,
    run_start_mask,
    deduplicate_sorted,
)
from shelfline.llm.frames import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    wrap_with_row_key,
    map_groups,
    materialize,
    text_to_bytes,
    unwrap_rows,
)
from shelfline.llm.spans import apply_span_removal
from shelfline.llm.suffix_arrays import (
    build_lcp_array,
    find_longest_previous_factors,
    build_suffix_array,
)
from shelfline.llm.texts import (
    LOW_BYTE_MASKS,
    to_bytes_list,
    chunk_by_bytes,
    sliding_uint64_windows,
)
from shelfline.operators.joins import join_aggregate

MIN_BYTES = 400
#: Short enough to match any 50-word passage with an average word length of at least three letters.
PASSAGE_BYTES = 200
MAX_PIECES_PER_BUCKET = 512
SCAN_BYTES = 1 << 16
SORT_BYTES = 1 << 18

PIECE_SCHEMA = f"{ROW_KEY_SCHEMA}, base long, start long, size int, anchor long, content long, periodic boolean"
SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start long, end long"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    whole_characters: bool = True,
    bucket_pieces: int = MAX_PIECES_PER_BUCKET,
) -> DataFrame:
    """Add `spans` (the maximal duplicate byte ranges of `text`) and `kept` (the remaining bytes).

    A byte is removed if it lies in a substring of `min_bytes` bytes that also occurs earlier, either
    in a document with a smaller `doc_id` or at a smaller offset in the same document. If
    `keep_first` is false, the first occurrence is removed too. Matches may overlap, never cross
    document boundaries, and are computed on the original input. If `whole_characters` is true, no
    character is split, so `kept` can be cast to a string.

    Null and short texts have no spans. Different texts with the same id are ordered by their hash.
    Duplicate rows match each other but tie for first occurrence, so `keep_first` keeps them all.
    """
    keyed_docs = wrap_with_row_key(docs)
    spans = find_duplicate_substrings(keyed_docs, min_bytes, keep_first, bucket_pieces)
    deduplicated = apply_span_removal(
        keyed_docs.join(spans, list(ROW_KEY_COLUMNS), "left"), whole_characters
    )
    return unwrap_rows(deduplicated, spans=F.col("spans"), kept=F.col("kept"))


def find_duplicate_substrings(
    keyed_docs: DataFrame,
    min_bytes: int,
    keep_first: bool,
    bucket_pieces: int = MAX_PIECES_PER_BUCKET,
) -> DataFrame:
    """Return `ROW_KEY_COLUMNS` and the unmerged `spans` for each document with bytes to remove."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    base = F.lit(0).cast("long").alias("base")
    texts = keyed_docs.select(
        *ROW_KEY_COLUMNS, base, text_to_bytes("row.text").alias("data")
    )
    gram_sizes = sorted(
        {max(1, min_bytes // 4), min_bytes - min_bytes // 16, min_bytes}
    )
    duplicate_spans = _find_duplicate_spans(
        texts, min_bytes, gram_sizes, keep_first, bucket_pieces
    )
    spans = duplicate_spans.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return materialize(spans, "repeats")


def _find_duplicate_spans(
    texts: DataFrame,
    window: int,
    gram_sizes: Sequence[int],
    keep_first: bool,
    bucket_pieces: int,
) -> DataFrame:
    """Return the spans to remove from `data`, which starts at byte offset `base` in its document."""
    split_fn = partial(_split_batches, window=window, gram=gram_sizes[0])
    pieces = materialize(texts.mapInArrow(split_fn, PIECE_SCHEMA), "pieces")
    shared_anchor_pieces = join_aggregate(
        pieces, _find_shared_anchors(pieces).select("anchor"), ["anchor"], "left_semi"
    )
    candidates = materialize(shared_anchor_pieces, "candidates")

    location = F.struct(*ROW_KEY_COLUMNS, "start", "base", "size", "periodic")
    grouped = candidates.groupBy("anchor", "content").agg(
        F.min(location).alias("first"), F.count("*").alias("copies")
    )
    distinct_pieces = materialize(grouped, "variants")
    duplicates = join_aggregate(
        candidates, distinct_pieces.filter(F.col("copies") > 1), ["anchor", "content"]
    )
    if keep_first:
        duplicates = duplicates.filter(location != F.col("first"))
    end = (F.col("start") + F.col("size")).alias("end")
    spans = materialize(duplicates.select(*ROW_KEY_COLUMNS, "start", end), "copies")

    first_pieces = distinct_pieces.select("anchor", "first.*")
    unresolved = _attach_piece_data(
        join_aggregate(first_pieces, _find_shared_anchors(first_pieces), ["anchor"]),
        texts,
    )
    is_skewed = F.col("pieces") > bucket_pieces
    if len(gram_sizes) > 1 and not unresolved.filter(is_skewed).isEmpty():
        skewed_texts = unresolved.filter(is_skewed).select(
            *ROW_KEY_COLUMNS, F.col("start").alias("base"), "data"
        )
        spans = spans.union(
            _find_duplicate_spans(
                skewed_texts, window, gram_sizes[1:], keep_first, bucket_pieces
            )
        )
        unresolved = unresolved.filter(~is_skewed)
    match_fn = partial(_match_pieces, window=window, keep_first=keep_first)
    batch_rows = max(1, SORT_BYTES // window)
    matched_spans = map_groups(unresolved, "anchor", match_fn, SPAN_SCHEMA, batch_rows)
    return spans.union(materialize(matched_spans, "matches"))


def _find_shared_anchors(pieces: DataFrame) -> DataFrame:
    """Return the anchors that may have duplicate windows, with their piece count in `pieces`."""
    anchors = pieces.groupBy("anchor").agg(
        F.count("*").alias("pieces"), F.max("periodic").alias("periodic")
    )
    return anchors.filter((F.col("pieces") > 1) | F.col("periodic")).drop("periodic")


def _attach_piece_data(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each piece's `data`. Pieces are grouped before the join so each text is copied once."""
    pieces_by_text = pieces.groupBy(*ROW_KEY_COLUMNS, "base").agg(
        F.collect_list(F.struct("anchor", "pieces", "start", "size")).alias("wanted")
    )
    joined = join_aggregate(texts, pieces_by_text, [*ROW_KEY_COLUMNS, "base"]).select(
        *ROW_KEY_COLUMNS, "base", "data", F.inline("wanted")
    )
    data = F.substring(
        "data", (F.col("start") - F.col("base") + 1).cast("int"), F.col("size")
    )
    with_data = joined.select(
        *ROW_KEY_COLUMNS, "anchor", "pieces", "start", data.alias("data")
    )
    return materialize(
        with_data.dropDuplicates([*ROW_KEY_COLUMNS, "start"]), "contested"
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = [batch[chunk] for chunk in chunk_by_bytes(batch["data"], SCAN_BYTES)]
        piece_batches = [
            pieces for chunk in chunks for pieces in _split_texts(chunk, window, gram)
        ]
        if piece_batches:
            yield pa.concat_batches(piece_batches)


def _split_texts(
    texts: pa.RecordBatch, window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch of texts into pieces, scanning in chunks to bound memory use on long texts."""
    contents = to_bytes_list(texts["data"])
    data = b"".join(contents)
    offsets = sizes_to_offsets([len(text) for text in contents])
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.concatenate((offsets, start_limits))
    for chunk_start in range(0, len(data) - window + 1, 2 * SCAN_BYTES):
        chunk = data[chunk_start : chunk_start + 2 * SCAN_BYTES + window - 1]
        starts, counts, anchors, periodic = _find_anchor_runs(
            chunk, boundaries - chunk_start, window, gram
        )
        text_indices = np.searchsorted(offsets, starts + chunk_start, "right") - 1
        valid = starts + chunk_start < start_limits[text_indices]
        starts, sizes, text_indices = (
            starts[valid] + chunk_start,
            counts[valid] + window - 1,
            text_indices[valid],
        )
        bounds = zip(starts.tolist(), (starts + sizes).tolist())
        digests = np.array(
            [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in bounds], np.uint64
        )
        columns = {
            name: texts[name].to_numpy()[text_indices]
            for name in (*ROW_KEY_COLUMNS, "base")
        }
        yield pa.record_batch(
            {
                **columns,
                "start": columns["base"] + starts - offsets[text_indices],
                "size": sizes.astype(np.int32),
                "anchor": anchors[valid].view(np.int64),
                "content": digests.view(np.int64),
                "periodic": periodic[valid],
            }
        )


def _find_anchor_runs(
    data: bytes, boundaries: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count, anchor and periodic flag of each run of same-anchor windows.

    A run has at most `window` windows and never crosses any of the `boundaries`. It is periodic if
    it contains its anchor n-gram twice; otherwise no two of its windows can be equal.
    """
    block_bytes = min(gram, 8)
    block_hashes = mix_hash64(
        sliding_uint64_windows(data)[: len(data) - block_bytes + 1]
        & LOW_BYTE_MASKS[block_bytes]
    )
    hashes = rolling_hashes(block_hashes, gram, block_bytes)
    anchors = rolling_minima(hashes, window - gram + 1)
    is_run_start = run_start_mask(anchors)
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
    starts = np.flatnonzero(is_run_start)
    num_splits = -(-np.diff(starts, append=len(anchors)) // window)
    starts = np.repeat(starts, num_splits) + window * concat_ranges(
        np.zeros_like(num_splits), num_splits
    )
    counts = np.diff(starts, append=len(anchors))
    # The anchor stays the same after its n-gram leaves the window only if another has the same hash.
    anchor_repeats = hashes[: len(anchors)] == anchors
    anchor_repeats[starts + counts - 1] = False
    return (
        starts,
        counts,
        anchors[starts],
        np.logical_or.reduceat(anchor_repeats, starts),
    )


def _match_pieces(pieces: pa.Table, window: int, keep_first: bool) -> pa.Table:
    """Return the spans of windows that occur earlier, plus their sources unless `keep_first`."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in (*ROW_KEY_COLUMNS, "start")]
    )
    contents = to_bytes_list(pieces["data"])
    # The separator byte prevents spans of adjacent pieces from being merged.
    data = b"\0".join(contents)
    sizes = np.array([len(piece) for piece in contents])
    offsets = sizes_to_offsets(sizes + 1)
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))

    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], sizes - window + 1)] = True
    window_ranks = np.flatnonzero(is_window_start[suffix_array])
    lcp = build_lcp_array(data, suffix_array)[: window_ranks[-1] + 1]
    window_lcp = np.minimum.reduceat(lcp, np.concatenate(([0], window_ranks[:-1] + 1)))
    match_lengths, sources = find_longest_previous_factors(
        suffix_array[window_ranks], window_lcp, window
    )

    is_duplicate = match_lengths >= window
    duplicate_starts = suffix_array[window_ranks[is_duplicate]]
    if not keep_first:
        duplicate_starts = deduplicate_sorted(
            np.concatenate((duplicate_starts, sources[is_duplicate]))
        )
    starts, ends = merge_spans(duplicate_starts, duplicate_starts + window)
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = pieces["start"].to_numpy()[piece_indices] - offsets[piece_indices]
    keys = {name: pieces[name].to_numpy()[piece_indices] for name in ROW_KEY_COLUMNS}
    return pa.table({**keys, "start": starts + shift, "end": ends + shift})
