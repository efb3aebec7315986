"""Jaccard similarity self-join that avoids an all-pairs comparison.

Identical sets are deduplicated before comparison. Two distinct sets become candidates if their five
smallest item hashes match under any of several hash functions (a bottom-k sketch, Broder 1997).
Every candidate is then verified exactly, so there are no false positives. The false negative rate
is below 1 in 5,000 at a similarity of 0.8, and lower at higher similarities.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import join_aggregate
from shelfline.session import checkpoint_dataframe

ITEMS_PER_SKETCH = 5
NUM_SKETCHES = 48
MIN_SIMILARITY = 0.8
# Target maximum number of bucket members paired in a single unit of work.
TILE_SIZE = 256
# Sets that appear in more candidate pairs than this are verified in blocks.
FEW_PAIRS_THRESHOLD = 8


def find_similar_sets(
    sets: DataFrame, threshold: float = MIN_SIMILARITY, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return one row per pair of sets with a Jaccard similarity of at least `threshold`.

    Input rows must have a unique `name` and sorted, distinct `items`. The output has `name_a` <
    `name_b`, the number of `shared` items and the `similarity`. Sets with fewer than five items
    are excluded.
    """
    if threshold < MIN_SIMILARITY:
        raise ValueError(
            f"the sketches are sized for thresholds of at least {MIN_SIMILARITY}"
        )
    content_hash = F.unhex(F.md5(F.to_json("items")))
    named_sets = checkpoint_dataframe(
        sets.filter(F.size("items") >= ITEMS_PER_SKETCH).withColumn("id", content_hash)
    )
    distinct_sets = checkpoint_dataframe(named_sets.drop("name").dropDuplicates(["id"]))

    candidates = _join_pair_items(
        _generate_candidate_pairs(distinct_sets, threshold, tile_size),
        distinct_sets,
        tile_size,
    )
    shared_count = F.size(F.array_intersect("items_a", "items_b"))
    similarity = F.col("shared") / (
        F.size("items_a") + F.size("items_b") - F.col("shared")
    )
    scored = candidates.withColumn("shared", shared_count).withColumn(
        "similarity", similarity
    )
    matches = scored.filter(F.col("similarity") >= threshold).drop("items_a", "items_b")
    near_duplicates = _join_pair_column(matches, named_sets, "name").select(
        F.least("name_a", "name_b").alias("name_a"),
        F.greatest("name_a", "name_b").alias("name_b"),
        "shared",
        "similarity",
    )

    bucket_key = F.struct("id", F.size("items").alias("shared"))
    exact_duplicates = _with_bucket_size(
        named_sets.select(bucket_key.alias("bucket"), F.col("name").alias("id"))
    )
    return near_duplicates.union(
        _generate_tiled_pairs(exact_duplicates, tile_size).select(
            "a", "b", "bucket.shared", F.lit(1.0)
        )
    )


def _join_pair_column(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Add `<column>_a` and `<column>_b` by joining `sets` on the ids `a` and `b`."""
    for side in "ab":
        pairs = join_aggregate(
            pairs, sets.select("id", column).toDF(side, f"{column}_{side}"), [side]
        )
    return pairs


def _join_pair_items(pairs: DataFrame, sets: DataFrame, tile_size: int) -> DataFrame:
    """Add `items_a` and `items_b` without shuffling a set's items once per pair.

    High-degree sets `b` are grouped into blocks of about `tile_size`, and each set `a` is shuffled
    once per block.
    """
    pairs = checkpoint_dataframe(pairs)
    is_high_degree = F.col("count") > FEW_PAIRS_THRESHOLD
    degrees = checkpoint_dataframe(pairs.groupBy("b").count())
    num_blocks = max(ceil(degrees.filter(is_high_degree).count() / tile_size), 1)
    block_id = F.when(
        is_high_degree, F.pmod(F.xxhash64("b"), F.lit(num_blocks))
    ).otherwise(F.xxhash64("b"))
    block_assignments = degrees.select("b", block_id.alias("block"))

    block_members = block_assignments.join(
        sets.select("id", "items").toDF("b", "items"), "b"
    )
    items_by_id = F.map_from_entries(F.collect_list(F.struct("b", "items")))
    block_lookup = block_members.groupBy("block").agg(items_by_id.alias("sets"))
    probes = (
        pairs.join(block_assignments, "b")
        .groupBy("a", "block")
        .agg(F.collect_list("b").alias("others"))
    )
    probes_with_items = probes.join(
        sets.select("id", "items").toDF("a", "items_a"), "a"
    )
    joined = join_aggregate(probes_with_items, block_lookup, ["block"]).withColumn(
        "b", F.explode("others")
    )
    return joined.select(
        "a", "b", "items_a", F.col("sets")[F.col("b")].alias("items_b")
    )


def _sketch_keys(items: Column) -> Column:
    def sketch_key(seed: Column) -> Column:
        hashes = F.sort_array(F.transform(items, lambda item: F.xxhash64(seed, item)))
        return F.xxhash64(F.slice(hashes, 1, ITEMS_PER_SKETCH))

    return F.transform(F.sequence(F.lit(1), F.lit(NUM_SKETCHES)), sketch_key)


def _with_bucket_size(members: DataFrame) -> DataFrame:
    """Add each member's bucket `size` and drop single-member buckets."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    return join_aggregate(members, sizes.filter(F.col("size") > 1), ["bucket"])


def _generate_candidate_pairs(
    sets: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    bucketed = sets.select(
        "id", F.explode(_sketch_keys(F.col("items"))).alias("bucket")
    )
    members = checkpoint_dataframe(_with_bucket_size(bucketed))
    oversized = members.filter(F.col("size") > tile_size)
    if not oversized.isEmpty():
        # Buckets become skewed when many sets share common items. Similar sets must also share one
        # of their rarest items (prefix filtering), so splitting on those items loses no pairs.
        rebucketed = oversized.join(_select_prefix_items(sets, threshold), "id")
        rebucketed = rebucketed.select(
            F.xxhash64("bucket", "item").alias("bucket"), "id"
        )
        members = members.filter(F.col("size") <= tile_size).unionByName(
            _with_bucket_size(rebucketed)
        )
    return _generate_tiled_pairs(members, tile_size).select("a", "b").distinct()


def _select_prefix_items(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix: enough of its rarest items that similar sets' prefixes overlap."""
    set_items = sets.select("id", F.explode("items").alias("item"))
    sorted_by_frequency = (
        join_aggregate(set_items, set_items.groupBy("item").count(), ["item"])
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "item")))["item"].alias(
                "items"
            )
        )
    )
    max_mismatches = F.floor(F.size("items") * (1 - threshold) + 1e-9).cast("int")
    return sorted_by_frequency.select(
        "id", F.explode(F.slice("items", 1, max_mismatches + 1)).alias("item")
    )


def _generate_tiled_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Return all id pairs `a` < `b` per bucket, tiling large buckets to spread them over tasks."""
    num_blocks = F.ceil(F.col("size") / tile_size)
    blocked = members.withColumns(
        {"blocks": num_blocks, "block": F.pmod(F.xxhash64("id"), num_blocks)}
    )
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = blocked.select("bucket", "id", "block", other_block).toDF(
        "bucket", "a", "row", "column"
    )
    right = blocked.select("bucket", "id", "block", other_block).toDF(
        "bucket", "b", "column", "row"
    )
    return left.join(right, ["bucket", "row", "column"]).filter(F.col("a") < F.col("b"))
