"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows only logarithmically with component size. Each step is a grouped minimum and a
join, so the neighbours of a high-degree node are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import join_aggregate
from shelfline.session import checkpoint_dataframe


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given edges from `a` to `b`.

    Root nodes and nodes with no edge to another node are omitted.
    """
    oriented_df = edges_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    links_df = checkpoint_dataframe(
        oriented_df.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _has_converged(links_df):
        links_df = checkpoint_dataframe(_small_star(_large_star(links_df)))
    return links_df


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = links_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined_df = join_aggregate(links_df, min_neighbour_df, ["root"], "left")
    return joined_df.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = links_df.groupBy("node").agg(F.min("root").alias("smallest"))
    child_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_aggregate(links_df, min_neighbour_df, ["node"])
    return joined_df.select(
        child_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _has_converged(links_df: DataFrame) -> bool:
    """Return whether every node links to a single root and no root has a parent."""
    endpoints = F.array(
        F.struct(
            F.col("node").alias("id"),
            F.lit(1).alias("parents"),
            F.lit(0).alias("children"),
        ),
        F.struct(
            F.col("root").alias("id"),
            F.lit(0).alias("parents"),
            F.lit(1).alias("children"),
        ),
    )
    nodes_df = (
        links_df.select(F.inline(endpoints))
        .groupBy("id")
        .agg(F.sum("parents").alias("parents"), F.max("children").alias("children"))
    )
    return nodes_df.filter(F.col("parents") + F.col("children") > 1).isEmpty()
