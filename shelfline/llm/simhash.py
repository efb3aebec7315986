"""Near-duplicate detection with SimHash, using pigeonring filtering to prune candidate pairs.

Split the 64 bits into a ring of `m = max_distance + 1` segments. If two fingerprints differ in at
most `max_distance` bits, then from some starting segment, every chain of `l` consecutive segments
differs in at most `l * max_distance / m` bits (Qin and Xiao, "Pigeonring: A Principle for Faster
Thresholded Similarity Search", 2018). The first segments of a chain form the shuffle key, the rest
prune the pairs within a bucket, and only the remaining pairs get the full Hamming distance check.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrays import union_trees
from shelfline.llm.frames import (
    ROW_KEY_COLUMNS,
    wrap_with_row_key,
    map_groups,
    sort_key_to_id,
    materialize,
    text_udf,
    unwrap_rows,
)
from shelfline.llm.grouping import tiled, propagate_component_min
from shelfline.operators.components import connected_components
from shelfline.operators.joins import broadcast_if_small, join_aggregate

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TILE_ROWS = 512
BUCKET_ROWS = 16
MAX_EDGES_PER_KEY = 4
BATCH_ROWS = 20_000
COMPARISON_COLUMNS = ("group", "start", "node")
EDGE_SCHEMA = "a long, b long"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the smallest `doc_id` in its group.

    Documents match if their fingerprints differ in at most `max_distance` bits, and groups are the
    connected components of the matches. No match is missed. Texts without words, including null,
    have fingerprint 0 and are matched like any other. Duplicate rows get the same result, and a
    group whose ids are all null has a null `component_id`.
    """
    keyed_df = wrap_with_row_key(docs)
    groups_df = _cluster_fingerprints(keyed_df, shingle_words, max_distance, tile_rows)
    return unwrap_rows(
        keyed_df.join(groups_df, list(ROW_KEY_COLUMNS)),
        fingerprint=F.col("node"),
        component_id=sort_key_to_id(F.col("first.row_order")),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, one with the smallest id."""
    keyed_df = wrap_with_row_key(docs)
    groups_df = _cluster_fingerprints(keyed_df, shingle_words, max_distance, TILE_ROWS)
    first_keys_df = groups_df.filter(
        F.struct(*ROW_KEY_COLUMNS) == F.col("first")
    ).select(*ROW_KEY_COLUMNS)
    return unwrap_rows(
        keyed_df.dropDuplicates(list(ROW_KEY_COLUMNS)).join(
            first_keys_df, list(ROW_KEY_COLUMNS), "left_semi"
        )
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, counting duplicates. A text shorter than one shingle is
    treated as a single shingle.
    """

    def hash_texts(texts: list[bytes]) -> pa.Array:
        return pa.array(
            np.array([_simhash(text, shingle_words) for text in texts], np.int64)
        )

    return text_udf(hash_texts, "long")(text.cast("string"))


def build_fingerprint_edges(
    nodes_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges (`a`, `b`) between the distinct fingerprints in the `node` column.

    The edges yield the same connected components as the full set of matching pairs. Each task emits
    a spanning forest, so a large cluster of near-duplicates never expands into all of its pairs.
    In buckets with more than `tile_rows` rows, neighbours in sort order are linked first, which
    connects most of a cluster in linear time. Only the remaining fingerprints are then compared
    with the whole bucket, tile by tile.
    """
    ring_filter = PigeonringFilter(max_distance)
    node = F.col("node")
    bucket_keys = [
        F.struct(
            F.xxhash64(
                F.lit(table_index), node.bitwiseAND(F.lit(_to_signed_int64(mask)))
            ).alias("bucket"),
            F.lit(start).alias("start"),
        )
        for table_index, (start, mask) in enumerate(
            ring_filter.keys_for(nodes_df.count())
        )
    ]
    bucketed_df = nodes_df.select("node", F.inline(F.array(*bucket_keys))).withColumn(
        "group", F.col("bucket")
    )
    bucket_sizes_df = bucketed_df.groupBy("bucket").count()
    large_buckets_df = broadcast_if_small(
        bucket_sizes_df.filter(F.col("count") > tile_rows).select("bucket")
    )

    def build_spanning_forests(groups_df: DataFrame) -> DataFrame:
        return map_groups(
            groups_df, "group", ring_filter.spanning_forest, EDGE_SCHEMA, BATCH_ROWS
        )

    if large_buckets_df.isEmpty():
        return build_spanning_forests(bucketed_df.select(*COMPARISON_COLUMNS))
    unskewed_df, skewed_df = (
        bucketed_df.join(large_buckets_df, "bucket", how)
        for how in ("left_anti", "left_semi")
    )
    roots_df = connected_components(
        _find_neighbour_edges(
            skewed_df.select(*COMPARISON_COLUMNS), ring_filter, tile_rows
        )
    )
    clustered_df = skewed_df.join(roots_df, "node", "left").withColumn(
        "crowd", F.coalesce("root", "node")
    )
    groups_df = unskewed_df.select(*COMPARISON_COLUMNS).union(
        tiled(clustered_df, tile_rows, "crowd").select(*COMPARISON_COLUMNS)
    )
    return build_spanning_forests(groups_df).union(roots_df.select("node", "root"))


def _find_neighbour_edges(
    bucketed_df: DataFrame, ring_filter: PigeonringFilter, reach: int
) -> DataFrame:
    """Return edges between matching fingerprints that are close in their bucket's sort order."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from ring_filter.spanning_forest(pa.table(batch), reach).to_batches()

    sorted_df = bucketed_df.repartitionByRange("group", "node").sortWithinPartitions(
        "group", "node"
    )
    return sorted_df.mapInArrow(find_edges, EDGE_SCHEMA)


@dataclass(frozen=True)
class PigeonringFilter:
    """Splits fingerprints into a ring of segments and prunes pairs by their distance per chain."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}"
            )

    @property
    def size(self) -> int:
        return self.max_distance + 1

    def budget(self, links: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `links` segments."""
        return links * self.max_distance // self.size

    def half(self, index: int) -> int:
        """Return the bit mask of one half segment. The index wraps around the ring."""
        index %= 2 * self.size
        low, high = (
            FINGERPRINT_BITS * boundary // (2 * self.size)
            for boundary in (index, index + 1)
        )
        return (1 << high) - (1 << low)

    def segment(self, index: int) -> int:
        return self.half(2 * index) | self.half(2 * index + 1)

    def keys(self, links: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs. Fingerprints with a viable chain are equal under some mask.

        A viable chain differs in at most `budget(links)` half segments, so there is one mask for
        each valid way to exclude that many.
        """
        prefix_lengths = range(1, links + 1)
        exclusions = [
            excluded
            for excluded in combinations(range(2 * links), self.budget(links))
            if all(
                sum(half < 2 * n for half in excluded) <= self.budget(n)
                for n in prefix_lengths
            )
        ]
        return [
            (
                start,
                sum(
                    self.half(2 * start + h)
                    for h in range(2 * links)
                    if h not in excluded
                ),
            )
            for start in range(self.size)
            for excluded in exclusions
        ]

    def keys_for(self, num_fingerprints: int) -> list[tuple[int, int]]:
        """Return the keys of the shortest chain that keeps buckets small. Recall is unaffected."""
        for links in range(1, min(self.size, MAX_EDGES_PER_KEY) + 1):
            keys = self.keys(links)
            if (
                num_fingerprints >> min(mask.bit_count() for _, mask in keys)
                <= BUCKET_ROWS
            ):
                break
        return keys

    def viable(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the XOR differences whose chains from `starts` all fit the budget."""
        segment_masks = np.array(
            [self.segment(index) for index in range(2 * self.size)], np.uint64
        )
        candidates = np.arange(len(differences))
        distances = 0
        for links in range(1, self.size):
            masks = segment_masks[starts[candidates] + links - 1]
            distances = distances + np.bitwise_count(differences[candidates] & masks)
            within_budget = distances <= self.budget(links)
            candidates = candidates[within_budget]
            distances = distances[within_budget]
        return candidates

    def spanning_forest(self, table: pa.Table, reach: int | None = None) -> pa.Table:
        """Compare fingerprints within each group, and return edges to their union-find roots.

        If `reach` is set, only fingerprints fewer than `reach` rows apart are compared.
        """
        groups, starts, fingerprints = (
            table[name].to_numpy() for name in ("group", "start", "node")
        )
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        rows = np.arange(len(table))
        for offset in range(1, reach or len(table)):
            rows = rows[rows + offset < len(table)]
            rows = rows[groups[rows] == groups[rows + offset]]
            if not len(rows):
                break
            differences = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
                np.uint64
            )
            candidates = self.viable(differences, starts[rows])
            matched_rows = rows[
                candidates[
                    np.bitwise_count(differences[candidates]) <= self.max_distance
                ]
            ]
            union_trees(
                roots, node_indices[matched_rows], node_indices[matched_rows + offset]
            )
        has_parent = roots != np.arange(len(nodes))
        return pa.table({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _cluster_fingerprints(
    keyed_df: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each distinct row key with its fingerprint (`node`) and smallest group key (`first`)."""
    hashed_df = keyed_df.select(
        *ROW_KEY_COLUMNS, fingerprint(F.col("row.text"), shingle_words).alias("node")
    )
    fingerprints_df = materialize(hashed_df.distinct(), "fingerprints")
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(
            F.min(F.struct(*ROW_KEY_COLUMNS)).alias("first")
        ),
        "nodes",
    )
    edges_df = build_fingerprint_edges(nodes_df, max_distance, tile_rows)
    return join_aggregate(
        fingerprints_df, propagate_component_min(nodes_df, edges_df), ["node"]
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
    majority = 2 * bits.sum(axis=0, dtype=np.int32) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def _to_signed_int64(value: int) -> int:
    return value - (value >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
