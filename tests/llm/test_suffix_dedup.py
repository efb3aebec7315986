"""Test suffix arrays and byte-level substring deduplication against brute force."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import queries
from shelfline.llm.suffix_arrays import (
    build_lcp_array,
    find_longest_previous_factors,
    build_suffix_array,
)
from shelfline.llm.suffix_dedup import remove_duplicate_substrings
from tests import brute_force as plain
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    row_multiset,
    edge_case_documents,
    order,
    generate_text,
    with_clashing_columns,
)


def expected_removal_masks(
    rows: list[tuple], window: int, keep_first: bool
) -> list[bytearray]:
    texts = [(text or "").encode() for _, text in rows]
    occurrences_by_hash = defaultdict(list)
    for row_index, data in enumerate(texts):
        for start in range(len(data) - window + 1):
            occurrences_by_hash[hash(data[start : start + window])].append(
                (order(rows[row_index][0]), start, row_index)
            )
    masks = [bytearray(len(data)) for data in texts]
    for occurrences in (
        group for group in occurrences_by_hash.values() if len(group) > 1
    ):
        first_position = min(occurrences)[:2]
        for *position, row_index in occurrences:
            if not keep_first or tuple(position) != first_position:
                masks[row_index][position[1] : position[1] + window] = b"\1" * window
    return masks


def apply_removal_mask(text: str | None, mask: bytearray) -> bytes:
    return bytes(
        byte for byte, is_removed in zip((text or "").encode(), mask) if not is_removed
    )


def repetitive_corpus() -> list[tuple]:
    """Return exact and near duplicates, periodic texts, and one passage repeated in many contexts."""
    passage = generate_text(1, 25)
    base = generate_text(2, 120)
    texts = [
        base,
        base,
        base[:300] + "!" + base[301:],
        "a" * 500,
        "ab" * 200 + "c",
        "ab" * 30,
    ]
    texts += [
        f"{generate_text(10 + n, n % 7)} {passage} {generate_text(50 + n, n % 5)}"
        for n in range(30)
    ]
    texts += [
        f"{generate_text(3, 20)} and again {generate_text(3, 20)}",
        passage[:47],
        passage[:48],
    ]
    return list(enumerate(texts))[::-1]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=70), st.integers(1, 4)
)
def test_suffix_lcp_and_lpf_arrays_match_brute_force(symbols, min_length):
    data = bytes(symbols)
    suffix_array = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )

    def lcp_length(a: int, b: int) -> int:
        return len(os.path.commonprefix([data[a:], data[b:]]))

    lcp_array = build_lcp_array(data, suffix_array)
    assert lcp_array.tolist() == [
        0,
        *map(lcp_length, suffix_array[:-1], suffix_array[1:]),
    ]
    for start, length, source in zip(
        suffix_array,
        *find_longest_previous_factors(suffix_array, lcp_array, min_length),
    ):
        max_lcp = max(
            (lcp_length(start, prev_start) for prev_start in range(start)), default=0
        )
        assert length == (max_lcp if max_lcp >= min_length else 0)
        assert not length or source < start and lcp_length(start, source) == length


@pytest.mark.parametrize("keep_first", [True, False])
def test_matches_brute_force_when_skewed_anchors_are_split(spark, keep_first):
    rows = repetitive_corpus() + [
        row for row in edge_case_documents() if row[0] != 106 or not keep_first
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA).repartition(3)
    )
    result = remove_duplicate_substrings(
        docs, 48, keep_first, whole_characters=False, bucket_pieces=3
    ).cache()
    masks = expected_removal_masks(rows, 48, keep_first)
    expected = Counter(
        (*row, apply_removal_mask(row[1], mask)) for row, mask in zip(rows, masks)
    )
    assert row_multiset(result, "doc_id", "text", "kept") == expected
    assert_columns_preserved(result)


def test_handles_long_texts_and_respects_utf8_boundaries(spark):
    long_text = generate_text(5, 60_000)
    rows = [
        (1, f"é{long_text}é"),
        (2, f"ǩ{long_text}ã and more"),
        (2, generate_text(6, 5)),
    ]
    result = remove_duplicate_substrings(spark.createDataFrame(rows, DOCS_SCHEMA))
    actual = sorted(
        (row.doc_id, row.kept.decode(), len(row.spans)) for row in result.collect()
    )
    assert actual == sorted(
        [(1, rows[0][1], 0), (2, "ǩã and more", 1), (2, rows[2][1], 0)]
    )


def test_empty_input_returns_empty_output(spark):
    result = remove_duplicate_substrings(spark.createDataFrame([], DOCS_SCHEMA))
    assert result.columns == ["doc_id", "text", "spans", "kept"] and result.count() == 0


def test_sample_report_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in plain.read_rows(sample_dir, "documents")
    ]
    expected = Counter(
        (
            doc_id,
            len(mask),
            sum(mask),
            (b"\0" + mask).count(b"\0\1"),
            hashlib.sha256(apply_removal_mask(text, mask)).hexdigest(),
        )
        for (doc_id, text), mask in zip(
            rows, expected_removal_masks(rows, 400, keep_first=False)
        )
    )
    report = queries.repeated_bytes(spark, sample_dir).cache()
    assert (
        row_multiset(report, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )

    expected_keep_first = Counter()
    for (doc_id, text), mask in zip(
        rows, expected_removal_masks(rows, 200, keep_first=True)
    ):
        mask_iter = iter(mask)
        retained_text = "".join(
            c for c in text or "" if not all([next(mask_iter) for _ in c.encode()])
        )
        expected_keep_first[
            doc_id, len(mask) - len(retained_text.encode()), retained_text
        ] += 1
    assert (
        row_multiset(report, "doc_id", "n_later_removed", "kept_text")
        == expected_keep_first
    )
