"""Size-bounded comparison groups and connected components for the near-duplicate operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.components import connected_components
from shelfline.operators.joins import broadcast_if_small, join_aggregate

NO_CLUSTER = -1


def tiled(
    rows: DataFrame, tile_rows: int, crowd_column: str | None = None
) -> DataFrame:
    """Split each `bucket` into size-bounded groups so that every pair of its `node`s shares a group.

    The nodes of a bucket larger than `tile_rows` are hash-partitioned into tiles, and every pair of
    tiles becomes a `group`. Two nodes are compared in the group whose `low_tile` and `high_tile`
    match their own `tile` values. A small bucket has one tile and one group.

    Nodes with the same cluster id in `crowd_column`, other than `NO_CLUSTER`, need not be compared.
    The largest cluster of a large bucket gets dedicated tiles, which are paired only with the tiles
    of the remaining nodes.
    """
    cluster_id = F.col(crowd_column) if crowd_column else F.lit(NO_CLUSTER)
    tile_counts = _count_tiles(
        rows.select("bucket", cluster_id.alias("crowd")), tile_rows
    )
    in_largest_cluster = F.coalesce(cluster_id == F.col("largest_crowd"), F.lit(False))
    rest_tiles = F.coalesce("rest_tiles", F.lit(1))
    cluster_tiles = F.coalesce("crowd_tiles", F.lit(0))
    node_hash = F.xxhash64("node")
    partner_count = F.when(in_largest_cluster, rest_tiles).otherwise(
        rest_tiles + cluster_tiles
    )
    tile = F.when(
        in_largest_cluster, rest_tiles + F.pmod(node_hash, cluster_tiles)
    ).otherwise(F.pmod(node_hash, rest_tiles))
    replicated_df = rows.join(broadcast_if_small(tile_counts), "bucket", "left").select(
        *rows.columns,
        tile.cast("int").alias("tile"),
        F.explode(
            F.when(partner_count > 0, F.sequence(F.lit(0), partner_count - 1))
        ).alias("partner"),
    )
    low_tile = F.least("tile", "partner")
    high_tile = F.greatest("tile", "partner")
    group_key = F.xxhash64("bucket", low_tile, high_tile)
    return replicated_df.withColumns(
        {"low_tile": low_tile, "high_tile": high_tile, "group": group_key}
    ).drop("partner")


def _count_tiles(rows: DataFrame, tile_rows: int) -> DataFrame:
    """Return each oversized `bucket`'s largest cluster and the tile counts for it and the rest."""
    size_and_cluster = F.when(F.col("crowd") != NO_CLUSTER, F.struct("count", "crowd"))
    cluster_sizes = rows.groupBy("bucket", "crowd").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"), F.max(size_and_cluster).alias("most")
    )
    max_cluster_size = F.coalesce("most.count", F.lit(0))
    return bucket_stats.filter(F.col("size") > tile_rows).select(
        "bucket",
        F.col("most.crowd").alias("largest_crowd"),
        F.ceil(max_cluster_size / tile_rows).cast("int").alias("crowd_tiles"),
        F.ceil((F.col("size") - max_cluster_size) / tile_rows)
        .cast("int")
        .alias("rest_tiles"),
    )


def propagate_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Set each `node`'s `first` to the minimum in its connected component, given edges `a`-`b`."""
    roots = connected_components(edges)
    nodes_with_root = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_mins = nodes_with_root.groupBy("root").agg(F.min("first").alias("first"))
    return join_aggregate(nodes_with_root.drop("first"), component_mins, ["root"]).drop(
        "root"
    )
