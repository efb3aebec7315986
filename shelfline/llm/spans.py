"""Utilities for removing byte spans from texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrays import merge_spans
from shelfline.llm.frames import text_to_bytes, text_udf
from shelfline.llm.texts import TokenizedTexts, to_list_array

SPANS_TYPE = "array<struct<start: long, end: long>>"
SPAN_REMOVAL_TYPE = f"struct<spans: {SPANS_TYPE}, kept: binary>"


def build_span_lists(
    starts: np.ndarray, ends: np.ndarray, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group spans into one list per row. The spans must be sorted by `row_indices`."""
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        row_indices,
        row_count,
    )


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and row index of every span in the lists."""
    starts, ends = spans.flatten().flatten()
    row_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return starts.to_numpy(), ends.to_numpy(), row_indices


def compute_word_coverage(
    words: TokenizedTexts, range_starts: np.ndarray, lengths: np.ndarray | int
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge word ranges, and return each text's covered word count and maximal byte spans."""
    text_indices = words.owners()
    text_count = len(words.counts)
    # Leave a gap between texts so that spans are not merged across text boundaries.
    shifted_starts = range_starts + text_indices[range_starts]
    starts, ends = merge_spans(shifted_starts, shifted_starts + lengths)
    rows = (
        np.searchsorted(words.first_words + np.arange(text_count + 1), starts, "right")
        - 1
    )
    covered_counts = np.bincount(rows, ends - starts, text_count).astype(np.int64)
    text_offsets = words.text_starts[rows]
    byte_starts = words.starts[starts - rows] - text_offsets
    byte_ends = words.ends[ends - rows - 1] - text_offsets
    return covered_counts, build_span_lists(byte_starts, byte_ends, rows, text_count)


def remove_spans(texts: Sequence[bytes], spans: pa.ListArray) -> pa.Array:
    """Return each text with its sorted, disjoint spans removed, or null if it has no spans."""
    kept_texts = []
    for text, text_spans in zip(texts, spans.to_pylist()):
        keep_starts = [0, *(span["end"] for span in text_spans or ())]
        keep_ends = [*(span["start"] for span in text_spans or ()), len(text)]
        kept_texts.append(
            b"".join(text[start:end] for start, end in zip(keep_starts, keep_ends))
            if text_spans
            else None
        )
    return pa.array(kept_texts, pa.binary())


def apply_span_removal(
    keyed_df: DataFrame, whole_characters: bool = False
) -> DataFrame:
    """Merge each row's `spans`, which may be unsorted or null, and add the remaining bytes as `kept`.

    With `whole_characters`, spans shrink to UTF-8 character boundaries so no character is split.
    """

    def merge_and_remove_spans(texts: list[bytes], spans: pa.ListArray) -> pa.Array:
        starts, ends, rows = flatten_spans(spans)
        data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        starts, ends = merge_spans(
            starts + text_offsets[rows], ends + text_offsets[rows]
        )
        if whole_characters:
            starts, ends = _align_to_char_boundaries(data, starts, ends)
        rows = np.searchsorted(text_offsets, starts, "right") - 1
        merged_spans = build_span_lists(
            starts - text_offsets[rows], ends - text_offsets[rows], rows, len(texts)
        )
        return pa.StructArray.from_arrays(
            [merged_spans, remove_spans(texts, merged_spans)], ["spans", "kept"]
        )

    affected_text: Column = F.when(F.size("spans") > 0, F.col("row.text"))
    result_df = keyed_df.withColumn(
        "cut",
        text_udf(merge_and_remove_spans, SPAN_REMOVAL_TYPE)(
            affected_text.cast("string"), "spans"
        ),
    )
    return result_df.withColumns(
        {
            "spans": F.col("cut.spans"),
            "kept": F.coalesce("cut.kept", text_to_bytes("row.text")),
        }
    )


def _align_to_char_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # A UTF-8 character has up to three continuation bytes, of the form 10xxxxxx.
    for _ in range(3):
        starts = starts + (data[starts] >> 6 == 2)
        ends = ends - (data[ends] >> 6 == 2)
    return starts[starts < ends], ends[starts < ends]
