"""Dense clusters of near-identical vectors, whose links are counted without pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of the same centroid are
linked, so a cluster takes linear rather than quadratic time. Centroids are estimated from a bounded
sample, which captures any cluster with a significant share of the rows. This is only an
optimisation: unclustered vectors go through the regular comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.grouping import NO_CLUSTER
from shelfline.llm.lattice import normalize_vectors

SAMPLE_ROWS = 2048
MIN_CLUSTER_SIZE = 6
#: Well above cosine rounding error, so cluster members still link in floating-point arithmetic.
COSINE_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    """Unit-length cluster centroids and the minimum cosine similarity required for membership."""

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def find(cls, sample: list[list[float]], threshold: float) -> DenseClusters:
        """Find clusters among the sampled vectors of the most common dimension, densest first."""
        dimension = mode(map(len, sample)) if sample else 1
        vectors = pa.array(
            [row for row in sample if len(row) == dimension], pa.list_(pa.float64())
        )
        unit_vectors = normalize_vectors(vectors, dimension)
        min_cosine = np.sqrt((1 + threshold) / 2) + COSINE_MARGIN
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        unassigned = np.ones(len(unit_vectors), bool)
        centroids = []
        for seed in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            neighbours = adjacency[seed] & unassigned
            if not unassigned[seed] or neighbours.sum() < MIN_CLUSTER_SIZE:
                continue
            vector_sum = unit_vectors[neighbours].sum(axis=0)
            centroid = vector_sum / (np.linalg.norm(vector_sum) or 1)
            members = unassigned & (unit_vectors @ centroid >= min_cosine)
            if members.sum() >= MIN_CLUSTER_SIZE:
                centroids.append(centroid)
                unassigned &= ~members
        return cls(np.reshape(centroids, (-1, dimension)), min_cosine)

    def of(self, embedding: Column) -> Column:
        """Return the first matching cluster id for a finite, non-zero vector, or `NO_CLUSTER`."""
        if not len(self.centres):
            return F.lit(NO_CLUSTER)

        def assign_clusters(vectors: pa.Array) -> pa.Array:
            return pa.array(self.numbers(vectors))

        return F.arrow_udf(assign_clusters, "int")(embedding)

    def numbers(self, vectors: pa.Array) -> np.ndarray:
        dimension = self.centres.shape[1]
        cluster_ids = np.full(len(vectors), NO_CLUSTER, np.int32)
        valid_indices = np.flatnonzero(vectors.value_lengths().to_numpy() == dimension)
        is_member = (
            normalize_vectors(vectors.take(valid_indices), dimension) @ self.centres.T
            >= self.min_cosine
        )
        cluster_ids[valid_indices] = np.where(
            is_member.any(axis=1), is_member.argmax(axis=1), NO_CLUSTER
        )
        return cluster_ids


def sample_vectors(
    df: DataFrame, row_count: int, sample_rows: int
) -> list[list[float]]:
    """Collect up to `sample_rows` embeddings, sampled by a hash of `order` and `embedding`."""
    row_hash = F.xxhash64("order", "embedding")
    sampled = df.filter(
        F.pmod(row_hash, row_count // max(1, sample_rows) + 1) == 0
    ).orderBy(row_hash)
    return [
        row.embedding
        for row in sampled.select("embedding").limit(sample_rows).collect()
    ]


def compute_intra_cluster_links(nodes: DataFrame) -> DataFrame:
    """Return each clustered `node` with its `links` count and its cluster's `root`.

    `links` is the total `copies` of the other nodes in the cluster.
    """
    members = nodes.filter(F.col("crowd") != NO_CLUSTER)
    totals = members.groupBy("crowd").agg(
        F.sum("copies").alias("all"), F.min("node").alias("root")
    )
    # Safe to broadcast: there are fewer clusters than sampled vectors.
    joined = members.join(F.broadcast(totals), "crowd")
    return joined.select(
        "node", (F.col("all") - F.col("copies")).alias("links"), "root"
    )
