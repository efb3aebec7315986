"""Tests for tokenization and sequence packing: exact round trips and optimal split points."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfline.llm import packing, queries
from shelfline.llm.packing import (
    TOKENIZER_FILE,
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from shelfline.llm.tokenizing import CachingEncoder
from tests import brute_force as plain
from tests.llm.corpus import (
    DOCS_SCHEMA,
    row_multiset,
    edge_case_documents,
    order,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\r\t\x0b\x1c\xa0\u3000aé한1!'",
    "  ",
    " b",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def tokenizer_file(name: str = TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_encoder(name: str = TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    return CachingEncoder(
        tokenizer_file(request.param).read_text("utf-8")
    ), reference_encoder(request.param)


def assert_gapless(pieces: list, window: int) -> float:
    """Assert that each sequence is contiguous and fits the window, and return the padding ratio."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window
    return 1 - sequence_lengths.total() / (window * len(sequence_lengths))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, encode = encoders
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        encode(text) for text in texts
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_splits_minimize_total_cost(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)])
    costs = [0, *(cost for _, cost in steps)]
    penalties = dict(zip(positions, costs))

    def total_cost(splits) -> float:
        return sum(
            8 - b + a + penalties[b] if b - a <= 8 else np.inf
            for a, b in pairwise(splits)
        )

    interior_subsets = (
        subset
        for n in range(len(positions))
        for subset in combinations(positions[1:-1], n)
    )
    splits = find_optimal_splits(positions, np.array(costs), 8)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert total_cost(splits) == min(
        total_cost([0, *subset, positions[-1]]) for subset in interior_subsets
    )


def test_packs_each_token_once_and_preserves_order(spark):
    rows = [
        *edge_case_documents(),
        (1, generate_text(1, 30_000)),
        (2, "x" * 5000),
        (3, "<|endoftext|>"),
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    packed = pack_documents(docs, sequence_tokens=128).cache()
    pieces = packed.orderBy("sequence_id", "offset").collect()
    encode = reference_encoder()
    documents = []
    for piece in pieces:
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert (
            piece.start == len(documents[-1][2]) and len(piece.ids) == 4 * piece.length
        )
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert Counter((doc_id, size, *ids) for doc_id, size, ids in documents) == Counter(
        (doc_id, len(encode(text)) + 1, *encode(text), 0) for doc_id, text in rows
    )
    assert all(order(a[0]) <= order(b[0]) for a, b in pairwise(documents))
    assert assert_gapless(pieces, 128) < 0.02

    sequences = (
        build_padded_sequences(packed, 128, pad_id=7).orderBy("sequence_id").collect()
    )
    for row in sequences:
        padding = 0 if row.length.bit_count() == 1 else 128 - row.length
        assert row.ids[4 * row.length :] == b"\7\0\0\0" * padding
    stream = b"".join(row.ids[: 4 * row.length] for row in sequences)
    assert stream == b"".join(piece.ids for piece in pieces)


def test_packing_is_independent_of_partitioning_and_batch_size(spark, monkeypatch):
    rows = [
        *edge_case_documents(),
        *((n, generate_text(n, n % 90)) for n in range(200, 400)),
        *[(5, "a")] * 3000,
    ]

    def run_packing(num_partitions: int, batch_size: int, max_tasks: int) -> Counter:
        monkeypatch.setattr(packing, "MAX_TASKS", max_tasks)
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        docs = session.createDataFrame(rows, DOCS_SCHEMA).repartition(num_partitions)
        return row_multiset(
            pack_documents(docs, sequence_tokens=128, stretch_bytes=5000), "*"
        )

    baseline = run_packing(1, 10_000, max_tasks=2)
    assert baseline == run_packing(7, 13, max_tasks=9)
    assert len({piece[4] >> 32 for piece in baseline}) > 10


def test_power_of_two_lengths_are_not_padded(spark):
    rows = [(length, 0, length, bytes(4 * length)) for length in (1, 3, 4, 12, 16)]
    pieces = spark.createDataFrame(rows, ["sequence_id", "offset", "length", "ids"])
    padded_lengths = {
        row.length: len(row.ids) // 4
        for row in build_padded_sequences(pieces, 16).collect()
    }
    assert padded_lengths == {1: 1, 3: 16, 4: 4, 12: 16, 16: 16}


def test_splits_prefer_sentence_boundaries(spark):
    text = " ".join(
        f"This is sentence number {'one ' * (n % 5)}here." for n in range(300)
    )
    docs = spark.createDataFrame([(1, text)], DOCS_SCHEMA)
    pieces = pack_documents(docs, sequence_tokens=64).collect()
    last_token_ids = {int.from_bytes(piece.ids[-4:], "little") for piece in pieces}
    assert last_token_ids == {*reference_encoder()("."), 0}


def test_empty_input_returns_empty_output(spark):
    assert pack_documents(spark.createDataFrame([], DOCS_SCHEMA)).count() == 0


def test_sample_report_matches_reference_tokenizer(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    encode = reference_encoder()
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)
    for row in plain.read_rows(sample_dir, "documents"):
        ids = np.array([*encode(row["text"]), 0], "<u4")
        offset = 0
        for piece in sorted(
            pieces_by_doc[row["doc_id"]], key=lambda piece: piece.start
        ):
            assert (piece.start, piece.doc_tokens) == (offset, len(ids))
            assert piece.ids_crc32 == zlib.crc32(
                ids[offset : offset + piece.length].tobytes()
            )
            offset += piece.length
        assert offset == len(ids)
    assert assert_gapless(pieces, 1024) < 0.015
