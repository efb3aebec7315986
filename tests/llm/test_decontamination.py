"""Test the FM-index and benchmark decontamination against brute-force implementations."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import queries
from shelfline.llm.arrays import concat_ranges
from shelfline.llm.decontamination import decontaminate
from shelfline.llm.fm_index import NO_SYMBOL, FMIndex
from tests import brute_force as plain
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    row_multiset,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlaps(
    rows: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words, item_key = split_words(text), "" if item_id is None else str(item_id)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item_key)
    overlaps = []
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words, matched_positions, matched_ids = split_words(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        unmatched_words = tuple(
            word for pos, word in enumerate(words) if pos not in matched_positions
        )
        overlaps.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                tuple(sorted(matched_ids)),
                unmatched_words,
            )
        )
    return overlaps


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=200),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_fm_index_locates_every_occurrence(symbols, length, sample_rate):
    index = FMIndex(np.array(symbols), sample_rate)
    for pattern in (symbols[:length], symbols[-length:][::-1]):
        rows = concat_ranges(*index.search(np.array([[*pattern, NO_SYMBOL]])))
        expected = [
            i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
        ]
        assert sorted(index.locate(rows)) == expected


@pytest.mark.parametrize(
    "block_bytes", [250, 10**6], ids=["several blocks", "one block"]
)
def test_matches_brute_force(spark, block_bytes):
    first_text = generate_text(1, 25)
    second_text = generate_text(2, 12)
    items = [
        (1, first_text),
        (10, first_text),
        (2, second_text),
        (2, "Two words"),
        (None, "x"),
        (3, None),
    ]
    items += [(4, "?!"), (5, generate_text(3, 30))]
    second_words = second_text.split()
    texts = [
        f"{generate_text(4, 9)} {first_text.replace('k', 'K').replace(' ', ', ')} {second_text} {generate_text(5, 3)}",
        " ".join(first_text.split()[3:12]),
        " ".join(second_words[:6]),
        " ".join(second_words[6:]),
        "two WORDS; two",
        "words",
        f"{generate_text(6, 70_000)} {second_text}",
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA).coalesce(1)
    )
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    result_df = decontaminate(docs_df, benchmark_df, block_bytes=block_bytes).cache()
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            tuple(split_words(row.kept)),
        )
        for row in result_df.collect()
    )
    assert actual == Counter(brute_force_overlaps(rows, items))
    assert result_df.filter("doc_id = 4").select("spans", "kept").first() == (
        [(0, 9)],
        "; two",
    )
    assert_columns_preserved(result_df)


def test_handles_empty_tables(spark):
    docs_df = spark.createDataFrame([(1, "a b")], DOCS_SCHEMA)
    benchmark_df = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert decontaminate(docs_df.limit(0), benchmark_df).count() == 0
    unchanged_df = decontaminate(docs_df, benchmark_df.limit(0))
    assert row_multiset(unchanged_df, "n_words", "n_hit", "kept") == {(2, 0, "a b"): 1}


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in plain.read_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in plain.read_rows(sample_dir, "benchmark")
    ]
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids, _ in brute_force_overlaps(rows, items)
    )
    report_df = queries.benchmark_overlap(spark, sample_dir)
    assert row_multiset(report_df, *report_df.columns) == expected
