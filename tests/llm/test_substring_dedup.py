"""Test block-anchor deduplication of passages from earlier documents against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import queries, substring_dedup
from shelfline.llm.anchor_index import EXTENSION_DTYPE, ExtensionResolver, ProbeResolver
from shelfline.llm.arrays import rolling_minima
from shelfline.llm.substring_dedup import remove_duplicate_passages
from tests import brute_force as plain
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    row_multiset,
    edge_case_documents,
    order,
    generate_text,
    with_clashing_columns,
    split_words,
)


def expected_retained_words(rows: list[tuple], window: int) -> list[list[str]]:
    words_by_doc = [split_words(text) for _, text in rows]
    first_seen = {}
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    for (doc_id, _), ngrams in zip(rows, ngrams_by_doc):
        for ngram in ngrams:
            first_seen[ngram] = min(first_seen.get(ngram, order(None)), order(doc_id))
    retained = []
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        duplicate_starts = (
            i for i, ngram in enumerate(ngrams) if first_seen[ngram] < order(doc_id)
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        retained.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return retained


@pytest.mark.parametrize(("window", "shard_bytes"), [(13, 1500), (4, 10**6)])
def test_matches_brute_force_at_every_alignment(spark, window, shard_bytes):
    rng = random.Random(1)
    passage = generate_text(1, 13)
    texts = [
        f"{generate_text(n, n % 9)}\t{passage}\n{generate_text(n + 40, n % 4)}"
        for n in range(2, 24)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(40)]
    texts += [
        f"{generate_text(70, 20)} {generate_text(70, 20)}",
        passage.upper(),
        passage.rpartition(" ")[0],
    ]
    rows = [*zip(rng.sample(range(100), len(texts)), texts), *edge_case_documents()]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    result = remove_duplicate_passages(docs, window, shard_bytes).cache()
    expected = Counter(
        (
            *row,
            len(split_words(row[1])),
            len(split_words(row[1])) - len(retained),
            tuple(retained),
        )
        for row, retained in zip(rows, expected_retained_words(rows, window))
    )
    actual = Counter(
        (row.doc_id, row.text, row.n_words, row.n_removed, tuple(split_words(row.kept)))
        for row in result.collect()
    )
    assert actual == expected
    assert_columns_preserved(result)


def test_hash_collisions_do_not_cause_false_removals(spark, monkeypatch):
    # Replace the hash with a rolling minimum so that windows with the same minimum word collide.
    monkeypatch.setattr(substring_dedup, "rolling_hashes", rolling_minima)
    rng = random.Random(1)
    words = generate_text(1, 30).split()
    rows = [(n, " ".join(rng.choices(words, k=60))) for n in range(20)]
    rows += [(20, generate_text(2, 13)), (21, generate_text(2, 13))]
    result = remove_duplicate_passages(
        spark.createDataFrame(rows, DOCS_SCHEMA), shard_bytes=3000
    )
    assert row_multiset(result.filter("n_removed > 0"), "doc_id", "n_removed") == {
        (21, 13): 1
    }


def test_shard_fanout_and_hot_key_groups_stay_bounded_at_100_terabytes():
    num_shards = 32_000_000
    probe_resolver = ProbeResolver.among(num_shards)
    extension_resolver = ExtensionResolver.among(num_shards)
    keys = probe_resolver.keys(
        np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)
    )
    messages = probe_resolver.send(keys, keys % 7 == 0, sender=0)
    assert len(messages) <= 2 * 5657 and sorted(
        probe_resolver.receive(messages)[0]
    ) == sorted(keys)

    hot_key_messages = (
        extension_resolver.send(np.array([(7, n, n)], EXTENSION_DTYPE), n)
        for n in range(extension_resolver.fan)
    )
    (forwarded,) = extension_resolver.forward(
        pa.concat_tables(hot_key_messages), relay=0
    )["items"].to_pylist()
    assert len(forwarded) == 2 * EXTENSION_DTYPE.itemsize


def test_long_duplicate_is_removed_as_one_maximal_span(spark):
    long_text = generate_text(5, 80_000)
    docs = spark.createDataFrame(
        [(1, long_text), (2, f"head  {long_text}\n tail")], DOCS_SCHEMA
    )
    first, second = (
        remove_duplicate_passages(docs, shard_bytes=100_000).orderBy("doc_id").collect()
    )
    assert (first.kept, first.spans) == (long_text, [])
    assert (second.kept, second.spans) == (
        "head  \n tail",
        [(6, 6 + len(long_text.encode()))],
    )


def test_empty_input_returns_empty_output(spark):
    assert (
        remove_duplicate_passages(spark.createDataFrame([], DOCS_SCHEMA)).count() == 0
    )


def test_sample_report_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in plain.read_rows(sample_dir, "documents")
    ]
    expected = Counter(
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for (doc_id, text), retained in zip(rows, expected_retained_words(rows, 13))
    )
    report = queries.repeated_words(spark, sample_dir)
    assert (
        row_multiset(report, "doc_id", "n_words", "n_removed", "kept_sha256")
        == expected
    )
