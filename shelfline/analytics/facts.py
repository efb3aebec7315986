"""Row filters and daily fact tables shared by multiple reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.config import RANK_FEED
from shelfline.operators.groups import first_per_group
from shelfline.operators.sequences import filter_dated_rows

LISTED_PRODUCT_KEYS = ["source_group", "goodsname"]
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def valid_sale_price() -> Column:
    """Return the sale price if positive, else null; cleaning stores unparseable prices as 0."""
    return F.when(F.col("saleprice") > 0, F.col("saleprice"))


def filter_by_feed(df: DataFrame, feed: str) -> DataFrame:
    return df.filter(F.col("feed") == feed)


def filter_priced_rows(products: DataFrame) -> DataFrame:
    """Return product rows with a valid timestamp and a positive sale price."""
    return filter_dated_rows(products.filter(F.col("saleprice") > 0))


def filter_ranked_rows(products: DataFrame) -> DataFrame:
    """Return ranking feed rows with a valid timestamp and a positive rank."""
    return filter_dated_rows(
        filter_by_feed(products, RANK_FEED).filter(F.col("rank") > 0)
    )


def filter_valid_flags(flags: DataFrame) -> DataFrame:
    """Return rows with a valid timestamp and a non-blank `flagname`, trimmed into `flag`."""
    return filter_dated_rows(
        flags.withColumn("flag", F.trim("flagname")).filter(F.col("flag") != "")
    )


def get_daily_ranks(products: DataFrame) -> DataFrame:
    """Return each product's best `rank` per category and day."""
    return (
        filter_ranked_rows(products)
        .groupBy(*LISTED_PRODUCT_KEYS, "day")
        .agg(F.min("rank").alias("rank"))
    )


def get_daily_ranking_prices(products: DataFrame) -> DataFrame:
    """Return each product's lowest `price` per ranking category and day."""
    priced_rows = filter_priced_rows(filter_by_feed(products, RANK_FEED))
    return priced_rows.groupBy(*LISTED_PRODUCT_KEYS, "day").agg(
        F.min("saleprice").alias("price")
    )


def _get_latest_ingredient_candidates(products: DataFrame) -> DataFrame:
    """Return the latest well-formed `createdat`, plus any malformed ones, per name and ingredients.

    Spark uses sort aggregation for the max of a string but hash aggregation for the max of a
    number. Well-formed timestamps are therefore encoded as integers, which preserves their order.
    """
    created_at = F.col("createdat")
    is_well_formed = created_at.rlike(TIMESTAMP_PATTERN)
    numeric_ts = F.when(
        is_well_formed, F.translate(created_at, "-: ", "").cast("bigint")
    )
    group_keys = (
        "goodsname",
        "ingredients",
        F.when(~is_well_formed, created_at).alias("odd"),
    )
    latest = products.groupBy(*group_keys).agg(F.max(numeric_ts).alias("digits"))
    padded_ts = F.lpad(F.col("digits").cast("string"), 14, "0")
    formatted_ts = F.regexp_replace(
        padded_ts, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return latest.select(
        "goodsname", F.coalesce("odd", formatted_ts).alias("createdat"), "ingredients"
    )


def get_latest_formulas(products: DataFrame) -> DataFrame:
    """Return each product's latest non-empty ingredient list as sorted, distinct `items`."""
    candidates = _get_latest_ingredient_candidates(
        products.filter(F.col("ingredients") != "")
    )
    latest = first_per_group(
        candidates, ["goodsname"], F.desc("createdat"), "ingredients"
    )
    items = F.transform(F.split("ingredients", ","), lambda item: F.trim(item))
    return latest.filter(F.col("ingredients").rlike("[^, ]")).select(
        "goodsname",
        F.sort_array(F.array_distinct(F.array_remove(items, ""))).alias("items"),
    )
