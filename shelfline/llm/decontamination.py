"""Find and remove benchmark passages from training texts, using one FM-index per shard.

The corpus is never shuffled: each task indexes a few megabytes of documents, searches them for all
benchmark phrases, and merges the occurrences into removal spans. The phrases are broadcast in
blocks of bounded size, and each block requires one pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrays import concat_ranges, deduplicate_sorted
from shelfline.llm.fm_index import NO_SYMBOL, FMIndex
from shelfline.llm.frames import materialize, text_to_bytes, text_udf, unwrap_rows
from shelfline.llm.spans import (
    SPANS_TYPE,
    compute_word_coverage,
    remove_spans,
    flatten_spans,
)
from shelfline.llm.texts import ALPHANUMERIC_TABLE, TokenizedTexts, to_list_array

WINDOW_WORDS = 10
SHARD_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20
DOCUMENT_END_SYMBOL = 1
FIRST_WORD_SYMBOL = 2

MATCH_RESULT_TYPE = f"struct<n_words: long, n_hit: long, spans: {SPANS_TYPE}, items: array<string>, kept: binary>"


class BenchmarkPhrases(NamedTuple):
    """The distinct benchmark phrases in one block, stored as rows of indices into `vocabulary`.

    Phrase `p` belongs to the items `item_ids[items[item_offsets[p]:item_offsets[p + 1]]]`.
    """

    vocabulary: pa.Array
    words: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag the words in each `text` covered by a phrase from a benchmark item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's
    phrases are its n-grams of `window_words` words; a shorter item is a single phrase, and an item
    with no words has none. Adds `n_words`, `n_hit`, the maximal byte `spans` of matched words, the
    sorted matching `item_ids` as strings, and `kept`, the text with those spans removed.

    Null text is treated as an empty string. Documents are processed independently, so their ids are
    ignored. Items that share an id count as one, and a null item id is treated as an empty string.
    """
    results = docs.select(
        F.struct("*").alias("row"),
        F.array().cast(SPANS_TYPE).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for block_index, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_index:
            results = materialize(
                results.select("row", "spans", "items"), "decontamination"
            )
        matches = _search_phrases(
            docs, _extract_phrases(block, window_words), shard_bytes
        )
        results = results.withColumn("found", matches).select(
            "row",
            *(f"found.{name}" for name in ("n_words", "n_hit", "spans", "kept")),
            F.array_union("items", "found.items").alias("items"),
        )
    return unwrap_rows(
        results,
        n_words=F.col("n_words"),
        n_hit=F.col("n_hit"),
        spans=F.col("spans"),
        item_ids=F.sort_array("items"),
        kept=F.coalesce("kept", text_to_bytes("row.text")).cast("string"),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield one or more blocks of items. Only a single-item block can exceed `block_bytes`."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), text_to_bytes()
    )
    total_bytes = benchmark.agg(F.sum(F.length(text_to_bytes()) + 1)).first()[0] or 0
    block, size = [], 0
    for item_id, text in items.repartition(
        total_bytes // block_bytes + 1
    ).toLocalIterator():
        if block and size + len(text) + 1 > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text) + 1
    yield block


def _extract_phrases(
    block: list[tuple[str, bytes]], window_words: int
) -> BenchmarkPhrases:
    words = TokenizedTexts.of([text.lower() for _, text in block], ALPHANUMERIC_TABLE)
    dict_encoded = words.spellings().dictionary_encode()
    phrase_lengths = np.minimum(words.counts, window_words)
    phrase_counts = np.where(phrase_lengths > 0, words.counts - phrase_lengths + 1, 0)
    item_indices = np.repeat(np.arange(len(block)), phrase_counts)
    window_offsets = np.arange(window_words)
    positions = (
        concat_ranges(words.first_words[:-1], phrase_counts)[:, None] + window_offsets
    )
    symbols = np.append(dict_encoded.indices.to_numpy(), np.int32(NO_SYMBOL))
    windows = symbols[
        np.where(window_offsets < phrase_lengths[item_indices, None], positions, -1)
    ]
    distinct_phrases, window_to_phrase = np.unique(windows, axis=0, return_inverse=True)
    phrase_indices, item_indices = np.divmod(
        deduplicate_sorted(window_to_phrase * len(block) + item_indices),
        max(1, len(block)),
    )
    item_offsets = np.searchsorted(phrase_indices, np.arange(len(distinct_phrases) + 1))
    item_ids = pa.array([item_id for item_id, _ in block], pa.string())
    return BenchmarkPhrases(
        dict_encoded.dictionary, distinct_phrases, item_offsets, item_indices, item_ids
    )


def _search_phrases(
    docs: DataFrame, phrases: BenchmarkPhrases, shard_bytes: int
) -> Column:
    broadcast_phrases = docs.sparkSession.sparkContext.broadcast(tuple(phrases))

    def search_shard(texts: list[bytes], previous_spans: pa.ListArray) -> pa.Array:
        return _search_shard(
            texts, previous_spans, BenchmarkPhrases(*broadcast_phrases.value)
        )

    search_udf = text_udf(search_shard, MATCH_RESULT_TYPE, shard_bytes)
    return search_udf(F.col("row.text").cast("string"), "spans")


def _search_shard(
    texts: list[bytes], previous_spans: pa.ListArray, phrases: BenchmarkPhrases
) -> pa.Array:
    words = TokenizedTexts.of([text.lower() for text in texts], ALPHANUMERIC_TABLE)
    match_starts, phrase_indices = _find_occurrences(words, phrases)
    match_lengths = (phrases.words != NO_SYMBOL).sum(axis=1)[phrase_indices]

    span_starts, span_ends, text_indices = flatten_spans(previous_spans)
    previous_starts = np.searchsorted(
        words.starts, span_starts + words.text_starts[text_indices]
    )
    previous_lengths = (
        np.searchsorted(words.starts, span_ends + words.text_starts[text_indices])
        - previous_starts
    )
    hit_counts, spans = compute_word_coverage(
        words,
        np.concatenate((match_starts, previous_starts)),
        np.concatenate((match_lengths, previous_lengths)),
    )
    item_ids = _group_items_by_text(
        words.owners()[match_starts], phrase_indices, phrases, len(texts)
    )
    return pa.StructArray.from_arrays(
        [words.counts, hit_counts, spans, item_ids, remove_spans(texts, spans)],
        ["n_words", "n_hit", "spans", "items", "kept"],
    )


def _find_occurrences(
    words: TokenizedTexts, phrases: BenchmarkPhrases
) -> tuple[np.ndarray, np.ndarray]:
    """Index the shard and return the starting word index and phrase index of every occurrence."""
    dict_encoded = words.spellings().dictionary_encode()
    symbols = dict_encoded.indices.to_numpy() + FIRST_WORD_SYMBOL
    index = FMIndex(np.insert(symbols, words.first_words[1:], DOCUMENT_END_SYMBOL))

    shard_word_ids = (
        pc.index_in(phrases.vocabulary, dict_encoded.dictionary)
        .fill_null(-FIRST_WORD_SYMBOL)
        .to_numpy()
    )
    patterns = np.append(shard_word_ids + FIRST_WORD_SYMBOL, NO_SYMBOL)[phrases.words]
    candidates = np.flatnonzero(patterns.all(axis=1))
    range_starts, counts = index.search(patterns[candidates])
    positions = index.locate(concat_ranges(range_starts, counts))
    document_ends = words.first_words[1:] + np.arange(len(words.counts))
    return positions - np.searchsorted(document_ends, positions), np.repeat(
        candidates, counts
    )


def _group_items_by_text(
    text_indices: np.ndarray,
    phrase_indices: np.ndarray,
    phrases: BenchmarkPhrases,
    text_count: int,
) -> pa.ListArray:
    stride = max(1, len(phrases.words), len(phrases.item_ids))
    text_indices, phrase_indices = np.divmod(
        deduplicate_sorted(text_indices * stride + phrase_indices), stride
    )
    counts = np.diff(phrases.item_offsets)[phrase_indices]
    item_indices = phrases.items[
        concat_ranges(phrases.item_offsets[phrase_indices], counts)
    ]
    text_indices, item_indices = np.divmod(
        deduplicate_sorted(np.repeat(text_indices, counts) * stride + item_indices),
        stride,
    )
    return to_list_array(phrases.item_ids.take(item_indices), text_indices, text_count)
