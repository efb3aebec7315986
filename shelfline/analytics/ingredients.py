"""Ingredient reports. A product's formula is the ingredient set of its latest listing."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.analytics.facts import (
    LISTED_PRODUCT_KEYS,
    get_latest_formulas,
    filter_by_feed,
)
from shelfline.config import RANK_FEED
from shelfline.operators.itemsets import find_frequent_itemsets
from shelfline.operators.similarity import find_similar_sets
from shelfline.session import checkpoint_dataframe


def compute_ingredient_lift(products: DataFrame) -> DataFrame:
    """Compute the share of products containing each ingredient, and its lift, per ranking category.

    `lift` is the ingredient's share within the category divided by its share across all categories.
    """
    category_products = (
        filter_by_feed(products, RANK_FEED).select(*LISTED_PRODUCT_KEYS).distinct()
    )
    category_formulas = checkpoint_dataframe(
        category_products.join(get_latest_formulas(products), "goodsname")
    )
    product_formulas = category_formulas.drop("source_group").dropDuplicates(
        ["goodsname"]
    )

    def group_by_ingredient(df: DataFrame, *keys: str) -> DataFrame:
        return df.select(*keys, F.explode("items").alias("ingredient")).groupBy(
            *keys, "ingredient"
        )

    category_counts = group_by_ingredient(category_formulas, "source_group").agg(
        F.count("*").alias("names")
    )
    category_sizes = category_formulas.groupBy("source_group").agg(
        F.count("*").alias("group_names")
    )
    overall_counts = group_by_ingredient(product_formulas).agg(
        F.count("*").alias("all_holders")
    )
    total_products = category_formulas.agg(F.count_distinct("goodsname")).scalar()
    share = F.col("names") / F.col("group_names")
    lift = share / (F.col("all_holders") / total_products)
    return (
        category_counts.join(category_sizes, "source_group")
        .join(overall_counts, "ingredient")
        .select(
            "source_group",
            "ingredient",
            "names",
            share.alias("share"),
            lift.alias("lift"),
        )
    )


def find_similar_products(products: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find product pairs with formula similarity >= `threshold` and five or more items each."""
    return find_similar_sets(
        get_latest_formulas(products).withColumnRenamed("goodsname", "name"), threshold
    )


def find_frequent_ingredient_sets(
    products: DataFrame, min_products: int = 5, min_support: float = 0.005
) -> DataFrame:
    """Find the ingredient pairs and triples that meet both `min_products` and `min_support`."""
    formula_counts = (
        get_latest_formulas(products).groupBy("items").agg(F.count("*").alias("weight"))
    )
    baskets = checkpoint_dataframe(
        formula_counts.withColumn("basket", F.md5(F.array_join("items", ",")))
    )
    total_products = baskets.agg(F.sum("weight")).first()[0] or 0
    min_count = max(
        min_products, math.ceil(total_products * Fraction(str(min_support)))
    )
    return find_frequent_itemsets(baskets, min_count).select(
        F.array_join("items", ",").alias("items"),
        F.size("items").alias("size"),
        F.col("count").alias("names"),
        (F.col("count") / total_products).alias("support"),
    )
