"""Reports on promotion flags and marketing tags: duration, co-occurrence and effect on rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.analytics.facts import (
    filter_valid_flags,
    filter_by_feed,
    filter_ranked_rows,
)
from shelfline.config import RANK_FEED
from shelfline.functions.names import extract_square_bracket_tags
from shelfline.operators.itemsets import explode_item_pairs
from shelfline.operators.sequences import find_day_streaks


def find_promotion_periods(flags: DataFrame) -> DataFrame:
    """Find the periods of consecutive days on which a product had a given flag."""
    keys = ["goodsname", "flag"]
    daily_flags = (
        filter_valid_flags(flags)
        .groupBy(*keys, "day")
        .agg(F.count_distinct("createdat").alias("sightings"))
    )
    return find_day_streaks(daily_flags, keys, F.sum("sightings").alias("sightings"))


def compare_rank_by_flag(products: DataFrame, flags: DataFrame) -> DataFrame:
    """Compare the mean rank of the same products on days with and without each flag."""
    daily_ranks = (
        filter_ranked_rows(products)
        .groupBy("goodsname", "day")
        .agg(F.min("rank").alias("rank"))
    )
    daily_flags = (
        filter_valid_flags(filter_by_feed(flags, RANK_FEED))
        .select("goodsname", "day", "flag")
        .distinct()
    )
    # Subtract flagged days from the product totals to avoid materializing the unflagged days.
    product_window = Window.partitionBy("goodsname")
    daily_ranks = daily_ranks.withColumns(
        {
            "days": F.count("*").over(product_window),
            "ranks": F.sum("rank").over(product_window),
        }
    )
    flag_stats = (
        daily_flags.join(daily_ranks, ["goodsname", "day"])
        .groupBy("goodsname", "flag", "days", "ranks")
        .agg(F.count("*").alias("flag_days"), F.sum("rank").alias("flag_ranks"))
    )
    flagged_rank = F.col("flag_ranks") / F.col("flag_days")
    unflagged_rank = (F.col("ranks") - F.col("flag_ranks")) / (
        F.col("days") - F.col("flag_days")
    )
    comparable_stats = flag_stats.filter(F.col("flag_days") < F.col("days"))
    return comparable_stats.groupBy("flag").agg(
        F.count("*").alias("names"),
        F.avg(flagged_rank).alias("rank_with"),
        F.avg(unflagged_rank).alias("rank_without"),
        F.count_if(flagged_rank < unflagged_rank).alias("improved"),
    )


def compute_flag_lift(flags: DataFrame) -> DataFrame:
    """Compute the lift of each pair of flags that co-occur on a listing, per feed.

    Listings are pre-aggregated by flag set, which has low cardinality.
    """
    listings = (
        filter_valid_flags(flags)
        .groupBy("feed", "goodsname", "createdat")
        .agg(F.sort_array(F.collect_set("flag")).alias("flags"))
    )
    flag_set_counts = listings.groupBy("feed", "flags").count()
    grouped_pairs = explode_item_pairs(
        flag_set_counts, "flags", "flag_a", "flag_b"
    ).groupBy("feed", "flag_a", "flag_b")
    flag_counts = (
        flag_set_counts.withColumn("flag", F.explode("flags"))
        .groupBy("feed", "flag")
        .agg(F.sum("count").alias("listings"))
    )
    pair_counts = grouped_pairs.agg(F.sum("count").alias("together"))
    for side in "ab":
        side_counts = flag_counts.withColumnsRenamed(
            {"flag": f"flag_{side}", "listings": f"listings_{side}"}
        )
        pair_counts = pair_counts.join(side_counts, ["feed", f"flag_{side}"])
    feed_totals = flag_set_counts.groupBy("feed").agg(
        F.sum("count").cast("double").alias("listings")
    )
    marginal_product = F.col("listings_a").cast("double") * F.col("listings_b")
    lift = F.col("together") * F.col("listings") / marginal_product
    return pair_counts.join(feed_totals, "feed").select(
        "feed",
        "flag_a",
        "flag_b",
        "together",
        "listings_a",
        "listings_b",
        lift.alias("lift"),
    )


def count_tag_usage(records: DataFrame) -> DataFrame:
    """Count the raw records and files that contain each square-bracket tag, per feed."""
    tagged_records = records.filter(F.col("goodsname").contains("[")).withColumn(
        "tag", F.explode(extract_square_bracket_tags(F.col("goodsname")))
    )
    tag_counts = tagged_records.groupBy("feed", "tag").agg(
        F.count("*").alias("records"), F.count_distinct("source_path").alias("files")
    )
    feed_totals = records.groupBy("feed").count()
    share = F.col("records") / F.col("count")
    return tag_counts.join(feed_totals, "feed").select(
        "feed", "tag", "records", "files", share.alias("share")
    )
