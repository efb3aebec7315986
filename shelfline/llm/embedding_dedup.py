"""Near-duplicate embedding detection using multi-probe lattice LSH and exact cosine verification.

Identical vectors are deduplicated first. Each distinct vector then probes several cells and is
compared, as a query, with the targets whose home cell it probes. A screening stage shuffles only
compact quantised codes and rules out most probes; full vectors are shuffled only to cells where a
link is still possible. Both stages process a few hash tables per pass and free their shuffle files
between passes, so disk usage does not grow with the number of tables.

A pair is counted only at its first collision, which any task can determine from the two vectors.
Each task therefore returns a link count and a union-find root per vector, and pairs are never
shuffled. Members of a dense cluster are guaranteed to link, so their links are counted directly and
they are compared only with vectors outside the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrays import union_trees, run_start_mask
from shelfline.llm.crowds import (
    SAMPLE_ROWS,
    DenseClusters,
    compute_intra_cluster_links,
    sample_vectors,
)
from shelfline.llm.frames import (
    freeing_shuffles,
    id_to_sort_key,
    map_groups,
    sort_key_to_id,
    materialize,
    unwrap_rows,
)
from shelfline.llm.grouping import NO_CLUSTER, tiled, propagate_component_min
from shelfline.llm.lattice import LatticeTables, normalize_vectors, probes_home_cell
from shelfline.llm.vector_codes import VectorQuantizer, may_reach_threshold
from shelfline.operators.joins import join_aggregate

COSINE_THRESHOLD = 0.9
TARGET_RECALL = 0.98
CELL_ROWS = 96
NUM_PROBES = 4
TILE_ROWS = 768
BATCH_ROWS = 4096
#: Small groups are batched into a single comparison matrix of about this many rows.
BLOCK_ROWS = 256
#: Shuffle overhead per probe, excluding its code or vector.
BYTES_PER_PROBE = 28
#: Each pass shuffles about this multiple of the total vector size, or `MIN_PASS_BYTES` if larger.
PASS_SIZE_FACTOR = 2
MIN_PASS_BYTES = 32 << 20
DIGEST_COLUMNS = ("digest_high", "digest_low")


def mark_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    cell_rows: int = CELL_ROWS,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
    sample_rows: int = SAMPLE_ROWS,
    pass_bytes: int | None = None,
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to a DataFrame of `vec_id` and `embedding`.

    Two rows are linked if their double-precision cosine similarity is at least `threshold`. A pair
    exactly at the threshold is found with probability `recall`, closer pairs more often, and
    identical vectors always. `component_id` is the smallest id in the connected component, and the
    row with that id is `kept`. At most `sample_rows` vectors are collected to find dense cluster
    centroids; every row is indexed. Each pass processes as many hash tables (at least one) as fit
    in about `pass_bytes` of shuffle data, by default twice the total vector size. This trades disk
    usage against the number of Spark jobs and never changes the result.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different lengths. Duplicate rows link to each other, and all rows tied for
    the smallest id, including null, are kept.
    """
    if not -1 <= threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must be a cosine, and recall lie between 0 and 1")
    rows = embeddings.select(
        id_to_sort_key("vec_id").alias("order"), "embedding", F.struct("*").alias("row")
    )
    valid_rows = rows.filter(_is_finite_nonzero(F.col("embedding")))
    clusters = DenseClusters.find(
        sample_vectors(valid_rows, embeddings.count(), sample_rows), threshold
    )
    distinct_vectors = valid_rows.groupBy("embedding").agg(
        F.min("order").alias("first"), F.count("*").alias("copies")
    )
    id_columns = {
        "node": F.monotonically_increasing_id(),
        "crowd": clusters.of(F.col("embedding")),
    }
    nodes = materialize(distinct_vectors.withColumns(id_columns), "vectors")
    node_count, dimension = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    tables = LatticeTables.plan(
        dimension or 1, node_count / cell_rows, threshold, recall, NUM_PROBES, seed
    )
    matcher = _Matcher(tables, VectorQuantizer.draw(dimension or 1, seed), threshold)
    pass_bytes = pass_bytes or max(
        MIN_PASS_BYTES, PASS_SIZE_FACTOR * node_count * matcher.vector_bytes
    )
    candidates = _find_candidates(nodes, node_count, matcher, tile_rows, pass_bytes)
    links = _compute_links(candidates, matcher, tile_rows, pass_bytes).union(
        compute_intra_cluster_links(nodes)
    )

    edges = links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    component_mins = propagate_component_min(nodes.select("node", "first"), edges)
    digests = _with_digest(nodes).select(*DIGEST_COLUMNS, "node", "copies")
    node_stats = digests.join(component_mins, "node").join(degrees, "node", "left")
    component_key = F.coalesce("first", "order")
    return unwrap_rows(
        join_aggregate(_with_digest(rows), node_stats, DIGEST_COLUMNS, "left"),
        n_links=F.coalesce(F.col("copies") - 1, F.lit(0))
        + F.coalesce("links", F.lit(0)),
        component_id=sort_key_to_id(component_key),
        kept=component_key == F.col("order"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _with_digest(df: DataFrame) -> DataFrame:
    """Add a 128-bit hash of `embedding` as a join key. Hashing the size accounts for nulls."""
    hash_inputs = ("embedding", F.size("embedding"))
    return df.withColumns(
        dict(
            zip(
                DIGEST_COLUMNS,
                (F.xxhash64(*hash_inputs), F.xxhash64(*hash_inputs[::-1])),
            )
        )
    )


def _find_candidates(
    nodes: DataFrame,
    node_count: int,
    matcher: _Matcher,
    tile_rows: int,
    pass_bytes: int,
) -> DataFrame:
    """Return the nodes that pass quantised screening, with the `slots` of their passing probes."""

    def encode_vectors(vectors: pa.Array) -> pa.Array:
        return matcher.codes.encode(matcher.units(vectors))

    def screen_probes(tables: range) -> DataFrame:
        groups = _assign_comparison_groups(
            _explode_probes(quantized, matcher, tables), "code", tile_rows
        )
        candidate_probes = map_groups(
            groups, "group", matcher.screen, "node long, slot int", BATCH_ROWS
        )
        return materialize(candidate_probes, "visits")

    quantized = nodes.withColumn(
        "code", F.arrow_udf(encode_vectors, "binary")("embedding")
    )
    total_bytes = (
        node_count
        * len(matcher.tables)
        * NUM_PROBES
        * (matcher.codes.size + BYTES_PER_PROBE)
    )
    passes = _plan_shuffle_passes(len(matcher.tables), total_bytes, pass_bytes)
    candidate_probes = reduce(DataFrame.union, map(screen_probes, passes))
    slots = candidate_probes.groupBy("node").agg(F.collect_set("slot").alias("slots"))
    return materialize(nodes.join(slots, "node"), "suspects")


def _compute_links(
    candidates: DataFrame, matcher: _Matcher, tile_rows: int, pass_bytes: int
) -> DataFrame:
    """Return each linked `node` with its `links` count and union-find `root`, per group."""

    def verify_candidates(tables: range) -> DataFrame:
        probes = _explode_probes(candidates, matcher, tables).filter(
            F.array_contains("slots", F.col("slot"))
        )
        groups = _assign_comparison_groups(probes, "embedding", tile_rows)
        schema = "node long, links long, root long"
        return materialize(
            map_groups(groups, "group", matcher.link, schema, BATCH_ROWS), "links"
        )

    probe_count = candidates.agg(F.sum(F.size("slots"))).first()[0] or 0
    passes = _plan_shuffle_passes(
        len(matcher.tables),
        probe_count * (matcher.vector_bytes + BYTES_PER_PROBE),
        pass_bytes,
    )
    return reduce(DataFrame.union, map(verify_candidates, passes))


def _plan_shuffle_passes(
    table_count: int, total_bytes: int, pass_bytes: int
) -> list[range]:
    """Split table indices into ranges that each shuffle about `pass_bytes` of `total_bytes`."""
    step = max(1, table_count * pass_bytes // max(1, total_bytes))
    return [
        range(start, min(start + step, table_count))
        for start in range(0, table_count, step)
    ]


def _explode_probes(nodes: DataFrame, matcher: _Matcher, tables: range) -> DataFrame:
    """Return one row per node and probed `bucket` in `tables`. `slot` indexes a node's probes."""

    def probe_cells(vectors: pa.Array) -> pa.Array:
        return matcher.probe(vectors, tables)

    cells = F.arrow_udf(probe_cells, "array<long>")("embedding")
    probes = nodes.withColumn("length", F.size("embedding")).select(
        "*", F.posexplode(cells).alias("place", "cell")
    )
    slot = F.col("place") + tables.start * NUM_PROBES
    bucket = F.xxhash64((slot / NUM_PROBES).cast("int"), "cell", "length")
    return probes.withColumns({"slot": slot, "bucket": bucket})


def _assign_comparison_groups(
    probes: DataFrame, payload_col: str, tile_rows: int
) -> DataFrame:
    projected = probes.select("node", "copies", "crowd", "slot", "bucket", payload_col)
    with freeing_shuffles(probes.sparkSession):
        groups = tiled(projected, tile_rows, "crowd")
    is_cross_tile = (F.col("high_tile") != F.col("low_tile")).alias("across")
    is_upper_tile = (F.col("tile") != F.col("low_tile")).alias("upper")
    return groups.select(
        "group",
        "node",
        "copies",
        "crowd",
        "slot",
        is_cross_tile,
        is_upper_tile,
        payload_col,
    )


def _iter_comparison_blocks(
    groups: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query row indices, target row indices, mask of pairs to compare) for complete groups.

    In a group spanning two tiles, each tile's queries are compared only with the other's targets.
    """
    columns = ("group", "slot", "crowd", "across", "upper")
    group, slot, cluster, is_cross_tile, is_upper_tile = (
        groups[name].to_numpy() for name in columns
    )
    own_tile = 2 * np.cumsum(run_start_mask(group), dtype=np.int32) + is_upper_tile
    probed_tile = own_tile ^ is_cross_tile
    all_queries = np.argsort(probed_tile)
    all_targets = np.flatnonzero(slot % NUM_PROBES == 0)
    all_targets = all_targets[np.argsort(own_tile[all_targets])]
    query_tiles = probed_tile[all_queries]
    target_tiles = own_tile[all_targets]
    start = 0
    while start < len(groups):
        last_tile = query_tiles[min(start + BLOCK_ROWS, len(groups)) - 1]
        end = np.searchsorted(query_tiles, last_tile + 1)
        low, high = np.searchsorted(target_tiles, (query_tiles[start], last_tile + 1))
        queries = all_queries[start:end]
        targets = all_targets[low:high]
        pair_mask = (query_tiles[start:end, None] == target_tiles[low:high]) & (
            queries[:, None] != targets
        )
        if (cluster[targets] != NO_CLUSTER).any():
            pair_mask &= (cluster[targets] == NO_CLUSTER) | (
                cluster[queries, None] != cluster[targets]
            )
        yield queries, targets, pair_mask
        start = end


@dataclass(frozen=True)
class _Matcher:
    tables: LatticeTables
    codes: VectorQuantizer
    threshold: float

    @property
    def vector_bytes(self) -> int:
        return 4 * self.tables.projections.shape[1]

    def units(self, vectors: pa.Array) -> np.ndarray:
        return normalize_vectors(vectors, self.tables.projections.shape[1])

    def probe(self, vectors: pa.Array, tables: range) -> pa.Array:
        unit_vectors = self.units(vectors)
        cells = np.hstack([self.tables.cells(unit_vectors, table) for table in tables])
        offsets = np.arange(len(unit_vectors) + 1, dtype=np.int32) * cells.shape[1]
        return pa.ListArray.from_arrays(offsets, cells.ravel())

    def screen(self, rows: pa.Table) -> pa.Table:
        """Return the probes where a node, as query or target, may reach the cosine threshold."""
        approx_vectors, errors = self.codes.decode(rows["code"].combine_chunks())
        is_candidate = np.zeros(len(rows), bool)
        for queries, targets, pair_mask in _iter_comparison_blocks(rows):
            may_link = pair_mask & may_reach_threshold(
                approx_vectors, errors, queries, targets, self.threshold
            )
            is_candidate[queries] |= may_link.any(axis=1)
            is_candidate[targets] |= may_link.any(axis=0)
        return rows.select(["node", "slot"]).filter(is_candidate)

    def link(self, rows: pa.Table) -> pa.Table:
        unit_vectors = self.units(rows["embedding"].combine_chunks())
        nodes, copies, slots = (
            rows[name].to_numpy() for name in ("node", "copies", "slot")
        )
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows), dtype=np.int32)
        for queries, targets, pair_mask in _iter_comparison_blocks(rows):
            is_similar = pair_mask & (
                unit_vectors[queries] @ unit_vectors[targets].T >= self.threshold
            )
            indices = np.concatenate((queries, targets))
            self._keep_first_meetings(
                is_similar,
                unit_vectors[indices],
                nodes[indices],
                slots[queries] // NUM_PROBES,
            )
            if is_similar.any():
                link_counts[queries] += np.einsum(
                    "ij,j->i", is_similar, copies[targets]
                )
                link_counts[targets] += np.einsum(
                    "ij,i->j", is_similar, copies[queries]
                )
                _union_similar_pairs(roots, queries, targets, is_similar)
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[roots]}
        ).filter(link_counts > 0)

    def _keep_first_meetings(
        self,
        is_similar: np.ndarray,
        unit_vectors: np.ndarray,
        nodes: np.ndarray,
        query_tables: np.ndarray,
    ) -> None:
        """Deduplicate pairs by clearing, in place, those in `is_similar` that collided earlier.

        Each table's cells are computed only for unresolved rows. `unit_vectors` and `nodes` hold
        the queries followed by the targets, and `query_tables` holds each query's table index.
        """
        targets = np.arange(len(is_similar), len(unit_vectors))
        cells = np.zeros(
            (len(unit_vectors), NUM_PROBES),
            np.min_scalar_type(len(unit_vectors) * NUM_PROBES),
        )
        for table in range(query_tables.max() + 1):
            unresolved = np.flatnonzero(
                (query_tables >= table) & is_similar.any(axis=1)
            )
            if not len(unresolved):
                break
            active_rows = np.concatenate(
                (unresolved, targets[is_similar[unresolved].any(axis=0)])
            )
            # Map cell keys to narrow integer ranks, which are much faster to compare.
            keys = self.tables.cells(unit_vectors[active_rows], table)
            cells[active_rows] = np.searchsorted(np.sort(keys, axis=None), keys)
            later_queries = unresolved[query_tables[unresolved] > table]
            in_current_table = query_tables == table
            queries = later_queries[:, None]
            is_similar[later_queries] &= ~(
                probes_home_cell(cells, queries, targets)
                | probes_home_cell(cells, targets, queries)
            )
            # If two nodes probe each other's home cell, count only the smaller node id's probe.
            queries = np.argwhere(in_current_table)
            is_similar[in_current_table] &= ~(
                probes_home_cell(cells, targets, queries)
                & (nodes[targets] < nodes[queries])
            )


def _union_similar_pairs(
    roots: np.ndarray, queries: np.ndarray, targets: np.ndarray, is_similar: np.ndarray
) -> None:
    """Union all similar pairs. Merging one link per query first leaves few pairs to enumerate."""
    has_link = is_similar.any(axis=1)
    union_trees(roots, queries[has_link], targets[is_similar.argmax(axis=1)[has_link]])
    left, right = np.nonzero(is_similar & (roots[queries, None] != roots[targets]))
    union_trees(roots, queries[left], targets[right])
