"""Test SimHash fingerprints, the pigeonring filter and near-duplicate groups against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import queries
from shelfline.llm import simhash as simhashing
from shelfline.llm.simhash import (
    PigeonringFilter,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests import brute_force as plain
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    row_multiset,
    edge_case_documents,
    generate_text,
    connected_component_ids,
    with_clashing_columns,
    split_words,
)

UINT64_MASK = 2**64 - 1


def simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [simhash(row[1]) for row in rows]
    component_ids = connected_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    return list(zip(ids, fingerprints, component_ids))


def near_duplicate_documents() -> list[tuple]:
    base = generate_text(1, 600)
    texts = [f"{base} {generate_text(n, n)}" for n in range(12)]
    texts += ["One two", "one\tTWO", "É a b c", "é a b c", generate_text(2, 50_000)]
    return [
        *enumerate(texts),
        *edge_case_documents(),
        (None, generate_text(3, 30)),
        (None, generate_text(3, 30)),
    ]


@settings(max_examples=200, deadline=None)
@given(st.sampled_from([0, 1, 4, 6]), st.integers(1, 4), st.data())
def test_pairs_within_distance_have_viable_chain_and_shared_key(
    distance, chain_length, data
):
    ring = PigeonringFilter(distance)
    flipped_bits = data.draw(st.sets(st.integers(0, 63), max_size=distance))
    difference = sum(1 << bit for bit in flipped_bits)
    starts = np.array(
        [
            s
            for s, mask in ring.keys(min(chain_length, ring.size))
            if not difference & mask
        ]
    )
    assert len(starts) and len(
        ring.viable(np.full(len(starts), difference, np.uint64), starts)
    )


def test_chains_prune_most_pairs_that_share_one_segment():
    ring = PigeonringFilter(4)
    differences = np.random.default_rng(1).integers(0, 2**63, 10_000).astype(np.uint64)
    differences &= np.uint64(UINT64_MASK ^ ring.segment(0))
    assert len(ring.viable(differences, np.zeros(len(differences), int))) < 5


def test_tiling_preserves_connected_components_in_skewed_buckets(spark):
    rng = random.Random(1)
    bit_flips = (rng.sample(range(63), rng.randint(2, 5)) for _ in range(150))
    fingerprints = sorted({sum(1 << bit for bit in bits) for bits in bit_flips})
    nodes = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    edges = {
        frozenset(row)
        for row in build_fingerprint_edges(nodes, 4, tile_rows=16).collect()
    }
    assert connected_component_ids(
        fingerprints,
        lambda i, j: frozenset((fingerprints[i], fingerprints[j])) in edges,
    ) == connected_component_ids(
        fingerprints, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )


def test_compared_rows_scale_linearly_in_skewed_buckets(spark, monkeypatch):
    words = generate_text(1, 300).split()
    row_counts = []
    original_tiled = simhashing.tiled

    def tiled_spy(*args):
        groups = original_tiled(*args)
        row_counts.append(groups.count())
        return groups

    def make_near_duplicate(seed: int) -> bytes:
        edit_positions = random.Random(seed).sample(range(len(words)), 2)
        return " ".join(
            f"w{seed}" if n in edit_positions else w for n, w in enumerate(words)
        ).encode()

    monkeypatch.setattr(simhashing, "tiled", tiled_spy)
    fingerprints = {
        simhashing._simhash(make_near_duplicate(seed), 4) for seed in range(20_000)
    }
    build_fingerprint_edges(
        spark.createDataFrame(zip(fingerprints), "node long"), 4, tile_rows=256
    )
    # Each fingerprint has five keys. Comparing all tile pairs would need over 50 rows per fingerprint.
    assert len(fingerprints) > 5000 and row_counts[0] < 10 * len(fingerprints), (
        len(fingerprints),
        row_counts,
    )


def test_groups_match_brute_force(spark):
    rows = near_duplicate_documents()
    result = find_near_duplicate_groups(
        with_clashing_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    ).cache()
    actual = Counter(
        (r.doc_id, r.fingerprint & UINT64_MASK, r.component_id)
        for r in result.collect()
    )
    assert actual == Counter(brute_force_clusters(rows))
    assert_columns_preserved(result)


def test_keeps_exactly_one_row_per_group(spark):
    rows = [row for row in near_duplicate_documents() if row[0] != 106]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert row_multiset(deduped, "doc_id") == Counter(
        {(component_id,) for _, _, component_id in brute_force_clusters(rows)}
    )


def test_empty_input_returns_empty_output(spark):
    assert (
        find_near_duplicate_groups(spark.createDataFrame([], DOCS_SCHEMA)).count() == 0
    )


def test_rejects_max_distance_too_large_to_segment():
    with pytest.raises(ValueError, match="max_distance"):
        PigeonringFilter(32)


def test_sample_report_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in plain.read_rows(sample_dir, "documents")
    ]
    expected = Counter(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force_clusters(rows)
    )
    report = queries.simhash_groups(spark, sample_dir)
    assert row_multiset(report, "doc_id", "fingerprint", "component_id") == expected
