"""Test E8 lattice decoding, and check near-duplicate vector detection against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfline.llm import queries
from shelfline.llm.crowds import SAMPLE_ROWS, DenseClusters
from shelfline.llm.embedding_dedup import mark_near_duplicate_vectors
from shelfline.llm.grouping import NO_CLUSTER, tiled
from shelfline.llm.lattice import (
    NEIGHBOUR_OFFSETS,
    LatticeTables,
    find_nearest_lattice_points,
    probes_home_cell,
)
from shelfline.llm.vector_codes import VectorQuantizer, may_reach_threshold
from tests.llm.corpus import (
    assert_columns_preserved,
    row_multiset,
    connected_component_ids,
    with_clashing_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(
    cosine: float, count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    base, noise = np.random.default_rng(seed).normal(size=(2, count, 64))
    base = l2_normalize(base)
    orthogonal = l2_normalize(noise - base * (noise * base).sum(axis=1, keepdims=True))
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


def make_vectors_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (500, 8))
    nearest = find_nearest_lattice_points(points)
    assert len(NEIGHBOUR_OFFSETS) == 240 and (nearest.sum(axis=1) % 2 == 0).all()
    assert ((nearest - nearest[:, :1]) % 1 == 0).all()
    assert ((points - nearest) @ NEIGHBOUR_OFFSETS.T <= 1 + 1e-9).all()


def test_lsh_tables_planned_for_large_corpus_maintain_recall():
    tables = LatticeTables.plan(
        64, 100_000, threshold=0.9, recall=0.95, probes=4, seed=0
    )
    unit_vectors, (left, right) = np.vstack(
        make_pairs_with_cosine(0.9, 1000, 2)
    ), np.arange(2000).reshape(2, -1)
    cells = [tables.cells(unit_vectors, table) for table in range(len(tables))]
    assert (
        np.any(
            [
                probes_home_cell(c, left, right) | probes_home_cell(c, right, left)
                for c in cells
            ],
            0,
        ).mean()
        > 0.9
    )
    assert (
        np.any([probes_home_cell(c, left, np.roll(right, 1)) for c in cells], 0).mean()
        < 0.02
    )


def find_candidate_pairs(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    quantizer = VectorQuantizer.draw(unit_vectors.shape[1], seed=0)
    sliced_codes = quantizer.encode(np.vstack((-unit_vectors[:1], unit_vectors)))[1:]
    indices = np.arange(len(unit_vectors))
    return may_reach_threshold(
        *quantizer.decode(sliced_codes), indices, indices, threshold
    )


@pytest.mark.parametrize("dimension", [1, 2, 7, 64, 769])
@pytest.mark.parametrize("threshold", [-1, 0, 0.9, 0.999, 1])
def test_quantized_prefilter_has_no_false_negatives(dimension, threshold):
    rng = np.random.default_rng(dimension)
    # Cover heavy-tailed vectors, a basis vector, and the direction that the quantizer's transform
    # maps onto an axis.
    worst_case = VectorQuantizer.draw(dimension, seed=0).signs[:dimension]
    base_vectors = l2_normalize(
        np.vstack(
            (rng.standard_cauchy((8, dimension)), np.eye(1, dimension), worst_case)
        )
    )
    noise = l2_normalize(rng.normal(size=(400, dimension))) * rng.uniform(
        0, 0.6, (400, 1)
    )
    unit_vectors = l2_normalize(
        np.vstack(
            (base_vectors, base_vectors, np.repeat(base_vectors, 40, axis=0) + noise)
        )
    )
    assert find_candidate_pairs(unit_vectors, threshold)[
        unit_vectors @ unit_vectors.T >= threshold - 1e-12
    ].all()


@pytest.mark.parametrize("tails", ["normal", "standard_cauchy"])
def test_quantized_prefilter_prunes_distant_pairs(tails):
    unit_vectors = l2_normalize(
        getattr(np.random.default_rng(9), tails)(size=(600, 64))
    )
    assert (
        find_candidate_pairs(unit_vectors, 0.9)[
            unit_vectors @ unit_vectors.T < 0.7
        ].mean()
        < 1e-3
    )


def test_colliding_pairs_are_counted_once_regardless_of_pass_count(spark):
    rng = np.random.default_rng(10)
    centres = np.repeat(
        l2_normalize(rng.normal(size=(61, 64))), [300] + [5] * 60, axis=0
    )
    unit_vectors = l2_normalize(centres + rng.normal(0, 0.041, centres.shape))
    tables = LatticeTables.plan(
        64, len(unit_vectors) / 8, threshold=0.9, recall=0.8, probes=4, seed=0
    )
    ids = np.arange(len(unit_vectors))
    collisions = np.any(
        [
            probes_home_cell(tables.cells(unit_vectors, t), ids[:, None], ids)
            for t in range(len(tables))
        ],
        0,
    )
    adjacency = (collisions | collisions.T) & (unit_vectors @ unit_vectors.T >= 0.9)
    component_ids = connected_component_ids(ids.tolist(), lambda i, j: adjacency[i, j])
    assert len(tables) > 1
    for pass_bytes in (1, None):
        result_df = mark_near_duplicate_vectors(
            make_vectors_df(spark, unit_vectors),
            recall=0.8,
            cell_rows=8,
            tile_rows=100,
            pass_bytes=pass_bytes,
        )
        actual = row_multiset(result_df, "vec_id", "n_links", "component_id")
        assert actual == Counter(zip(ids, adjacency.sum(axis=1) - 1, component_ids))


def test_recall_at_threshold_and_no_matches_below_it(spark):
    vectors = np.vstack(
        (
            *make_pairs_with_cosine(0.9001, 600, 3),
            *make_pairs_with_cosine(0.8999, 200, 4),
        )
    )
    result_rows = (
        mark_near_duplicate_vectors(make_vectors_df(spark, vectors), cell_rows=8)
        .orderBy("vec_id")
        .collect()
    )
    link_counts = np.array([row.n_links for row in result_rows])
    assert (
        link_counts.max() == 1
        and link_counts[:1200].mean() >= 0.93
        and not link_counts[1200:].any()
    )


def brute_force_duplicates(vectors: np.ndarray) -> Counter:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    ids = list(range(len(vectors)))
    component_ids = connected_component_ids(ids, lambda i, j: adjacency[i, j])
    return Counter(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, np.equal(ids, component_ids))
    )


@pytest.mark.parametrize("sample_rows", [0, SAMPLE_ROWS])
def test_dense_cluster_is_counted_once_across_tables_and_tiles(spark, sample_rows):
    rng = np.random.default_rng(5)
    centres = np.repeat(l2_normalize(rng.normal(size=(3, 64))), [120, 30, 2], axis=0)
    vectors = np.vstack((centres + rng.normal(0, 0.02, centres.shape), centres[-40:]))
    vectors = np.vstack((vectors, rng.normal(size=(60, 64))))
    vectors_df = make_vectors_df(spark, vectors)
    result_df = mark_near_duplicate_vectors(
        vectors_df, recall=0.9999, tile_rows=25, sample_rows=sample_rows
    )
    assert row_multiset(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == brute_force_duplicates(vectors)


def test_adjacent_dense_clusters_with_outliers_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = np.repeat(
        np.vstack(make_pairs_with_cosine(0.92, 1, 7)), [140, 70], axis=0
    )
    vectors = centres + rng.normal(size=centres.shape) * rng.uniform(0, 0.05, (210, 1))
    cluster_ids = DenseClusters.find(vectors.tolist(), 0.9).numbers(
        pa.array(vectors.tolist())
    )
    assert {NO_CLUSTER, 0, 1} <= set(cluster_ids)
    result_df = mark_near_duplicate_vectors(
        make_vectors_df(spark, vectors), recall=0.999999, tile_rows=25
    )
    assert row_multiset(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == brute_force_duplicates(vectors)


@pytest.mark.parametrize("threshold", [-1, 0, 0.5, 0.9, 0.999])
def test_all_pairs_within_dense_cluster_meet_threshold(threshold):
    vectors = np.random.default_rng(8).normal(size=(1500, 2))
    clusters = DenseClusters.find([*vectors[:500].tolist(), [1.0]], threshold)
    *cluster_ids, wrong_dim_cluster_id = clusters.numbers(
        pa.array([*vectors.tolist(), [*clusters.centres[0], 0.0]])
    )
    same_cluster = np.equal.outer(cluster_ids, cluster_ids) & np.not_equal(
        cluster_ids, NO_CLUSTER
    )
    assert (
        same_cluster.any()
        and (l2_normalize(vectors) @ l2_normalize(vectors).T >= threshold)[
            same_cluster
        ].all()
    )
    assert wrong_dim_cluster_id == NO_CLUSTER


def test_dense_cluster_is_replicated_once_per_tile_of_non_members(spark):
    # Bucket 0 has a 1,000-row dense cluster and five unclustered rows; bucket 1 has only a cluster.
    node = F.col("id")
    bucket = (node >= 1005).cast("long")
    cluster_id = F.when(node < 5, NO_CLUSTER).otherwise(0)
    nodes_df = spark.range(2000).withColumns(
        {"node": node, "bucket": bucket, "crowd": cluster_id}
    )
    replication_counts = row_multiset(
        tiled(nodes_df, 10, "crowd").groupBy("node").count(), "count"
    )
    assert replication_counts == Counter({(1,): 1000, (101,): 5})


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [nan, 1.0],
        [inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1e300, 1e300]),
        (11, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
    ]
    rows += [(12, [1.0, 1.0, 0.0]), (13, [1.0, -1.0]), (13, [1.0, -1.0]), (None, None)]
    result_df = mark_near_duplicate_vectors(
        with_clashing_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(8), 12, None)]
    expected += [(10, 2, 10, True), (11, 2, 10, False), (None, 2, 10, False)]
    expected += [(13, 1, 13, True)] * 2
    assert row_multiset(
        result_df.cache(), "vec_id", "n_links", "component_id", "kept"
    ) == Counter(expected)
    assert_columns_preserved(result_df)


def test_only_equal_vectors_are_treated_as_exact_duplicates(spark):
    vectors = [
        [3.0, 0.0],
        [3.0, -0.0],
        [3.0],
        [3.0, None],
        [3.0, None, 0.0],
        [0.0, 3.0],
    ]
    result_df = mark_near_duplicate_vectors(
        spark.createDataFrame(list(enumerate(vectors)), VECTORS_SCHEMA)
    )
    expected = [(0, 1, 0), (1, 1, 0), *((vec_id, 0, vec_id) for vec_id in range(2, 6))]
    assert row_multiset(result_df, "vec_id", "n_links", "component_id") == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).count()
        == 0
    )


def test_embedding_groups_link_counts_match_brute_force_on_sample_data(
    spark, sample_dir
):
    rows = spark.read.parquet(f"{sample_dir}/embeddings.parquet").collect()
    unit_vectors = l2_normalize(np.array([row.embedding for row in rows]))
    link_counts = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    report_df = queries.embedding_groups(spark, sample_dir)
    assert report_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert row_multiset(report_df, "vec_id", "n_links") == Counter(
        zip((row.vec_id for row in rows), link_counts)
    )
