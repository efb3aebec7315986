"""Level-wise (Apriori-style) mining of frequent item pairs and triples.

Each level extends only the frequent itemsets of the previous level. FP-growth is not used because
it would continue past triples and enumerate every subset of a list shared by a few products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import broadcast_if_small, join_aggregate
from shelfline.session import checkpoint_dataframe


def explode_item_pairs(
    df: DataFrame, items_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode an array into one row per pair of elements, with the earlier one in `first_col`."""
    other_cols = [name for name in df.columns if name != items_col]
    exploded_df = df.select("*", F.posexplode(items_col).alias("_index", first_col))
    remaining_items = F.slice(items_col, F.col("_index") + 2, F.size(items_col))
    return exploded_df.select(
        *other_cols, first_col, F.explode(remaining_items).alias(second_col)
    )


def _count_itemsets(
    itemsets_df: DataFrame, item_cols: list[str], min_count: int
) -> DataFrame:
    counts_df = itemsets_df.groupBy(*item_cols).agg(F.sum("weight").alias("count"))
    return counts_df.filter(F.col("count") >= min_count)


def find_frequent_itemsets(baskets_df: DataFrame, min_count: int) -> DataFrame:
    """Return sorted `items` and `count` for each pair and triple in at least `min_count` baskets.

    `baskets_df` has a `basket` ID, distinct `items`, and a `weight` giving the number of baskets
    that the row represents.
    """
    basket_items_df = baskets_df.select(
        "basket", "weight", F.explode("items").alias("item")
    )
    # Sort rarest first so that common items prefix few pairs, which limits the candidate triples.
    items_by_frequency = F.sort_array(F.collect_list(F.struct("count", "item")))["item"]
    pruned_df = checkpoint_dataframe(
        join_aggregate(
            basket_items_df,
            _count_itemsets(basket_items_df, ["item"], min_count),
            ["item"],
        )
        .groupBy("basket", "weight")
        .agg(items_by_frequency.alias("items"))
        .drop("basket")
    )
    pairs_df = checkpoint_dataframe(
        _count_itemsets(
            explode_item_pairs(pruned_df, "items", "a", "b"), ["a", "b"], min_count
        )
    )

    pair_lookup_df = broadcast_if_small(
        pairs_df.groupBy("a").agg(F.collect_list("b").alias("partners"))
    )
    candidates_df = join_aggregate(
        pruned_df.withColumn("a", F.explode("items")), pair_lookup_df, ["a"]
    ).select("weight", "a", F.array_intersect("items", "partners").alias("later"))
    triples_df = _count_itemsets(
        explode_item_pairs(candidates_df, "later", "b", "c"), ["a", "b", "c"], min_count
    )

    def to_itemsets(counts_df: DataFrame, *item_cols: str) -> DataFrame:
        return counts_df.select(
            F.sort_array(F.array(*item_cols)).alias("items"), "count"
        )

    return to_itemsets(pairs_df, "a", "b").union(to_itemsets(triples_df, "a", "b", "c"))
