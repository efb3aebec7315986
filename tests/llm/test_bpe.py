"""Test byte-pair encoding and decoding against the `tokenizers` library and a naive merge loop."""

from __future__ import annotations

import hashlib
import json
import os
import sys
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfline.llm import queries
from shelfline.llm.arrays import sizes_to_offsets
from shelfline.llm.bpe import Decoder, Encoder, decode_ids, encode_texts
from shelfline.llm.pair_index import MergeTable, apply_bpe_merges
from tests.brute_force import read_rows
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"a A aa the THE 's 'LL n't 12 ½ ! ... é İ ΟΔΟΣ ß 한 中 😀 </w>".split(),
    *"e\u0301 \u0301 \u1112\u1161".split(),
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| |>".split(),
    *" \t\n\r\0\x1f\x85\xa0 \u200b\u3000",
    "  ",
]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def model(request) -> tuple[str, Tokenizer, Encoder, Decoder]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    tokenizer_json = path.read_text(encoding="utf-8")
    return (
        str(path),
        Tokenizer.from_str(tokenizer_json),
        Encoder.of(tokenizer_json),
        Decoder.of(tokenizer_json),
    )


def encode_with_reference(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    encodings = tokenizer.encode_batch_fast(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def encode_with_encoder(encoder: Encoder, texts: list[str]) -> pa.ListArray:
    (ids,) = encoder.encode([pa.array(texts, pa.string())])
    return ids


def naive_bpe_merge(word: list[int], merge_rules: list[tuple]) -> list[int]:
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merge_rules)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], merge_rules[rank][2], *word[pos + 2 :]]
    return word


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.tuples(*[st.text("ab", min_size=1, max_size=3)] * 2), max_size=40),
    st.lists(st.text("ab", max_size=14), max_size=6),
)
def test_merges_match_naive_loop_with_out_of_order_ranks(pairs, words):
    vocab = {"a": 0, "b": 1}
    merge_rules = [
        tuple(vocab.setdefault(t, len(vocab)) for t in (a, b, a + b)) for a, b in pairs
    ]
    symbols = np.array([vocab[letter] for word in words for letter in word])
    merged, offsets = apply_bpe_merges(
        symbols, sizes_to_offsets(list(map(len, words))), MergeTable.of(merge_rules)
    )
    expected = [
        naive_bpe_merge([vocab[letter] for letter in word], merge_rules)
        for word in words
    ]
    assert [merged[a:b].tolist() for a, b in pairwise(offsets)] == expected


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_on_edge_case_texts(model, texts):
    _, tokenizer, encoder, decoder = model
    ids = encode_with_encoder(encoder, texts)
    expected = encode_with_reference(tokenizer, texts)
    assert ids.to_pylist() == expected
    assert decoder.decode(ids).to_pylist() == tokenizer.decode_batch(expected, False)


def test_word_splitting_matches_reference_across_unicode(model):
    _, tokenizer, encoder, _ = model
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 41),
        *range(0xE000, sys.maxunicode, 997),
    ]
    texts = [f"a  {chr(cp)} B{chr(cp)}. {chr(cp)}c.{chr(cp)}" for cp in code_points]
    assert encoder.splits_words
    assert encode_with_encoder(encoder, texts).to_pylist() == encode_with_reference(
        tokenizer, texts
    )


@pytest.mark.parametrize(
    "splitter", [None, pre_tokenizers.Metaspace(), pre_tokenizers.Whitespace()]
)
def test_other_pre_tokenizers_and_unknown_characters_match_reference(splitter):
    merges = [("a", " "), ("a ", "b"), ("▁", "a"), ("b", "b")]
    tokens = ["a", "b", " ", "▁", *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = splitter
    texts = ["a b a bbb", "b?b ?", "", "?"]
    ids = encode_with_encoder(Encoder.of(tokenizer.to_str()), texts)
    assert ids.to_pylist() == encode_with_reference(tokenizer, texts)


def test_rejects_unsupported_tokenizer_config():
    tokenizer_json = Tokenizer(models.BPE({"a": 0}, [], byte_fallback=True)).to_str()
    with pytest.raises(ValueError, match="byte_fallback"):
        Encoder.of(tokenizer_json)
    with pytest.raises(ValueError, match="Fuse"):
        Decoder.of(
            json.dumps({**json.loads(tokenizer_json), "decoder": {"type": "Fuse"}})
        )


def test_handles_edge_case_rows_long_words_and_multiple_indexes_per_partition(
    spark, model
):
    path, tokenizer, *_ = model
    rows = [
        *edge_case_documents(),
        (1, generate_text(1, 200_000)),
        (2, "ab" * 9999 + "a" * 100_001),
        (3, "z"),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    ).withColumn("ids", F.lit("old"))
    result_df = decode_ids(
        encode_texts(docs_df.coalesce(1), path, index_bytes=1000), path
    )
    ids = encode_with_reference(tokenizer, [text for _, text in rows])
    expected = zip(
        [doc_id for doc_id, _ in rows], ids, tokenizer.decode_batch(ids, False)
    )
    assert_rows_equal(result_df.select("doc_id", "ids", "decoded"), expected)
    assert_columns_preserved(result_df)
    assert (
        decode_ids(
            encode_texts(spark.createDataFrame([], DOCS_SCHEMA), path), path
        ).collect()
        == []
    )


def test_decode_handles_null_empty_and_invalid_ids(spark, model):
    path, tokenizer, *_ = model
    id_lists = [None, [], [None, 65, -1, 10**6, 66], [127, 65]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<long>")
    expected = tokenizer.decode_batch([[], [], [65, 66], [127, 65]], False)
    assert [row.decoded for row in decode_ids(ids_df, path).collect()] == expected


def test_round_trip_query_digests_match_reference(spark, sample_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[0]))
    )
    docs = read_rows(sample_dir, "documents")
    encoded = encode_with_reference(tokenizer, [doc["text"] for doc in docs])
    expected = [
        (doc["doc_id"], len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc, ids, text in zip(docs, encoded, tokenizer.decode_batch(encoded, False))
    ]
    assert_rows_equal(queries.token_round_trip(spark, sample_dir), expected)
