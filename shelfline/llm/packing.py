"""Order-preserving packing of documents into training sequences, using dynamic programming.

Documents are concatenated in id order, and the token stream is split into windows. A window's cost
is its padding plus a penalty for the split that ends it: zero between documents, low between
sentences and high within a sentence. If `cost[j]` is the minimum cost of ending a window at split
`j`, the best previous split minimizes `cost[i] + position[i]` among splits at most one window back.
This is a sliding window minimum, which a monotonic queue computes in amortized constant time.

The stream is solved in segments of a few megabytes. Each ends in one partially filled sequence,
about 0.05% of its tokens. A document's segment is determined by its cumulative byte offset, so the
result is deterministic and independent of partitioning and batching.

A window whose length is a power of two is stored without padding. Its unused capacity still counts
as padding cost because it occupies a sequence; otherwise single-token windows would be free.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfline.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    deduplicate_sorted,
)
from shelfline.llm.frames import (
    ROW_KEY_COLUMNS,
    wrap_with_row_key,
    materialize,
    text_to_bytes,
)
from shelfline.llm.texts import to_bytes_list, to_binary_array
from shelfline.llm.tokenizing import (
    CachingEncoder,
    build_boundary_tables,
    find_sentence_starts,
)

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
SEGMENT_BYTES = 3 << 20
SEGMENTS_PER_TASK = 8
#: Each task's first key is broadcast, so tasks get more segments rather than exceed this limit.
MAX_TASKS = 500_000

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting a document, measured in padding tokens.

    A sentence longer than `truncation_step` tokens may be split at any multiple of that step.
    """

    between_sentences: int = 2
    within_sentence: int = 24
    truncation_step: int = 16


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    penalties: SplitPenalties = SplitPenalties(),
    stretch_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split it into pieces assigned to sequences.

    Returns one row per piece: `doc_id`, `start` in the document, `length`, the document's
    `doc_tokens`, `sequence_id`, `offset` in the sequence, and `ids` as little-endian uint32 values.
    Every token belongs to exactly one piece. Sequence ids increase with `doc_id` but may have gaps.

    A null or empty text becomes the single token `end_id`. Duplicate rows are packed separately,
    texts that share an id are ordered by hash, and other columns are ignored. `tokenizer_path` is a
    `tokenizers` file and defaults to `byte_bpe_50k.json` in the `TOKENIZER_DIR` directory.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_json = path.read_text(encoding="utf-8")
    sc = docs.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast((tokenizer_json, build_boundary_tables(tokenizer_json)))
    texts = wrap_with_row_key(docs.select("doc_id", "text")).select(
        *ROW_KEY_COLUMNS,
        F.col("row.doc_id").cast("long").alias("doc_id"),
        text_to_bytes("row.text").alias("text"),
    )
    boundaries = _compute_task_boundaries(texts, stretch_bytes)
    boundaries_bc = sc.broadcast(
        (
            _to_key_array(*boundaries.select(ROW_KEY_COLUMNS).columns),
            boundaries["before"].to_numpy(),
        )
    )

    def assign_task_ids(sort_keys: pa.Array, digests: pa.Array) -> pa.Array:
        task_ids = (
            np.searchsorted(
                boundaries_bc.value[0], _to_key_array(sort_keys, digests), "right"
            )
            - 1
        )
        return pa.array(task_ids, pa.int32())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(tokenizer_bc.value[0])
        start_offset = boundaries_bc.value[1][TaskContext.get().partitionId()]
        for segment_id, segment in _stretches(batches, start_offset, stretch_bytes):
            encoded = encoder.encode(to_bytes_list(segment["text"]))
            ids, doc_offsets, sentence_starts = _build_token_stream(
                *encoded, tokenizer_bc.value[1], end_id
            )
            candidates = find_candidate_splits(
                doc_offsets, sentence_starts, sequence_tokens, penalties
            )
            splits = find_optimal_splits(*candidates, sequence_tokens)
            yield _build_piece_batch(
                segment["doc_id"], ids, doc_offsets, splits, segment_id << 32
            )

    if not len(boundaries):
        return docs.sparkSession.createDataFrame([], PIECE_SCHEMA)
    assigned_df = texts.withColumn(
        "task", F.arrow_udf(assign_task_ids, "int")(*ROW_KEY_COLUMNS)
    )
    sorted_df = assigned_df.repartitionById(
        len(boundaries), "task"
    ).sortWithinPartitions(*ROW_KEY_COLUMNS)
    return sorted_df.select("doc_id", "text").mapInArrow(pack_partition, PIECE_SCHEMA)


def _compute_task_boundaries(texts: DataFrame, stretch_bytes: int) -> pa.Table:
    """Return each task's first row key and byte offset (`before`), sorted and aligned to segments."""
    sizes = texts.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sum(F.length("text") + 1).alias("bytes")
    )
    range_partitioned = sizes.repartitionByRange(*ROW_KEY_COLUMNS).withColumn(
        "part", F.spark_partition_id()
    )
    partitioned_sizes = materialize(range_partitioned, "sizes")
    num_segments = (
        partitioned_sizes.agg(F.sum("bytes")).first()[0] or 0
    ) // stretch_bytes + 1
    segments_per_core = (
        num_segments // texts.sparkSession.sparkContext.defaultParallelism
    )
    segments_per_task = max(
        min(segments_per_core // 2, SEGMENTS_PER_TASK), num_segments // MAX_TASKS + 1
    )

    def sum_preceding_bytes(window: WindowSpec) -> Column:
        return F.sum("bytes").over(window) - F.col("bytes")

    partition_totals = partitioned_sizes.groupBy("part").agg(
        F.sum("bytes").alias("bytes")
    )
    partition_offsets = partition_totals.select(
        "part", sum_preceding_bytes(Window.orderBy("part")).alias("base")
    )
    byte_offset = F.col("base") + sum_preceding_bytes(
        Window.partitionBy("part").orderBy(*ROW_KEY_COLUMNS)
    )
    key_offsets = partitioned_sizes.join(partition_offsets, "part").withColumn(
        "before", byte_offset
    )
    task_groups = key_offsets.groupBy(
        F.expr(f"before div {segments_per_task * stretch_bytes}")
    )
    first_keys = task_groups.agg(
        F.min(F.struct("before", *ROW_KEY_COLUMNS)).alias("first")
    )
    return first_keys.select("first.*").toArrow().sort_by("before")


def _to_key_array(sort_keys: pa.Array, digests: pa.Array) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays(
            [sort_keys.to_numpy(), digests.to_numpy()], names=ROW_KEY_COLUMNS
        )
    )


def _stretches(
    batches: Iterator[pa.RecordBatch], start_offset: int, stretch_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the id and documents of each segment, regardless of input batch boundaries."""

    def split_batches(position: int) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            offsets = position + sizes_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + 1
            )
            segment_ids = offsets[:-1] // stretch_bytes
            position = offsets[-1]
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(segment_ids)), len(batch)]
            ):
                yield int(segment_ids[start]), batch[start:end]

    for segment_id, chunks in groupby(
        split_batches(start_offset), lambda chunk: chunk[0]
    ):
        yield segment_id, pa.concat_batches([batch for _, batch in chunks])


def build_padded_sequences(
    pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    pad_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Return one row per sequence with its unpadded `length`, `piece_offsets` and `ids`.

    The ids are padded to `sequence_tokens` unless the length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("length")
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        sequence_tokens
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("parts.offset").alias("piece_offsets"),
        F.rpad(
            concatenated_ids,
            4 * padded_length.cast("int"),
            F.lit(pad_id.to_bytes(4, "little")),
        ).alias("ids"),
    )


def find_candidate_splits(
    doc_offsets: np.ndarray,
    sentence_starts: np.ndarray,
    window: int,
    penalties: SplitPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted candidate split positions, at most one window apart, and their penalties."""
    boundaries = deduplicate_sorted(np.concatenate((doc_offsets, sentence_starts)))
    step = min(penalties.truncation_step, window)
    forced_counts = (np.diff(boundaries) - 1) // step
    forced_splits = np.repeat(boundaries[:-1], forced_counts) + step * concat_ranges(
        np.ones_like(forced_counts), forced_counts
    )
    positions = np.sort(np.concatenate((boundaries, forced_splits)))
    costs = np.full(len(positions), penalties.between_sentences)
    costs[np.searchsorted(positions, forced_splits)] = penalties.within_sentence
    costs[np.searchsorted(positions, doc_offsets)] = 0
    return positions, costs


def find_optimal_splits(
    positions: np.ndarray, costs: np.ndarray, window: int
) -> np.ndarray:
    """Return the splits, from the first position to the last, that minimize padding plus penalties."""
    position_list = positions.tolist()
    backpointers = [0]
    # Monotonic queue of (cost + position, position, index); all three increase from front to back.
    queue = deque([(position_list[0], position_list[0], 0)])
    for index, (position, penalty) in enumerate(
        zip(position_list[1:], costs[1:].tolist()), 1
    ):
        while queue[0][1] < position - window:
            queue.popleft()
        best_value, _, best_index = queue[0]
        backpointers.append(best_index)
        value = best_value + window + penalty
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))
    split_indices = [len(position_list) - 1]
    while split_indices[-1]:
        split_indices.append(backpointers[split_indices[-1]])
    return positions[split_indices[::-1]]


def _build_token_stream(
    ids: np.ndarray, offsets: np.ndarray, tables: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Append `end_id` to each document; return ids, document offsets and interior sentence starts."""
    sentence_starts = find_sentence_starts(ids, tables)
    next_doc_indices = np.searchsorted(offsets, sentence_starts)
    interior_starts = (sentence_starts + next_doc_indices - 1)[
        offsets[next_doc_indices] != sentence_starts
    ]
    return (
        np.insert(ids, offsets[1:], end_id),
        offsets + np.arange(len(offsets)),
        interior_starts,
    )


def _build_piece_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    boundaries = deduplicate_sorted(np.concatenate((doc_offsets, splits)))
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "ids": to_binary_array(ids.astype("<u4"), 4 * boundaries),
        }
    )
