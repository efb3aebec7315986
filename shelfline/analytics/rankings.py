"""Category ranking reports: rank changes, streaks, retention and market share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.analytics.facts import (
    LISTED_PRODUCT_KEYS,
    get_daily_ranks,
    valid_sale_price,
    filter_ranked_rows,
)
from shelfline.config import BRAND_FEED, RANK_FEED
from shelfline.functions.times import SECONDS_PER_HOUR, epoch_seconds, seconds_between
from shelfline.operators.groups import top_n_per_group
from shelfline.operators.sequences import (
    filter_dated_rows,
    find_day_streaks,
    with_previous_day,
)
from shelfline.session import checkpoint_dataframe

TOP_RANK_CUTOFF = 10


def join_latest_rank(products: DataFrame, max_age_hours: int = 48) -> DataFrame:
    """Join each brand listing to the product's latest ranking within the past `max_age_hours`.

    This as-of join runs as a single sorted pass over both feeds. Rows are assigned to time buckets
    of `max_age_hours` and each ranking is replicated into the next bucket, so a window partition
    holds at most two buckets of data for a product.
    """
    max_age_seconds = max_age_hours * SECONDS_PER_HOUR
    is_listing = F.col("feed") == BRAND_FEED
    is_ranking = (F.col("feed") == RANK_FEED) & (F.col("rank") > 0)
    ranking = F.struct(
        F.col("createdat").alias("ranked_at"),
        "rank",
        F.col("source_group").alias("rank_group"),
    )
    events = (
        filter_dated_rows(products.filter(is_listing | is_ranking))
        .groupBy("goodsname", "createdat")
        .agg(
            F.bool_or(is_listing).alias("listed"),
            F.min(F.when(is_ranking, ranking)).alias("ranking"),
        )
    )
    event_bucket = F.floor(epoch_seconds(F.col("createdat")) / max_age_seconds)
    target_buckets = F.sequence(
        event_bucket, event_bucket + F.col("ranking").isNotNull().cast("int")
    )
    asof_window = (
        Window.partitionBy("goodsname", "span")
        .orderBy("createdat")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    listings = (
        events.withColumn("span", F.explode(target_buckets))
        .withColumn("latest", F.last("ranking", ignorenulls=True).over(asof_window))
        .filter(F.col("listed") & (F.col("span") == event_bucket))
    )
    age_seconds = seconds_between(F.col("latest.ranked_at"), F.col("createdat"))
    enriched_listings = listings.withColumn(
        "latest", F.when(age_seconds <= max_age_seconds, F.col("latest"))
    )
    return enriched_listings.select("goodsname", "createdat", "latest.*")


def find_rank_movers(products: DataFrame, top_n: int = 5) -> DataFrame:
    """Find each category's `top_n` rank gains and drops between consecutive calendar days."""
    rank_gain = F.col("previous_rank") - F.col("rank")
    rank_changes = (
        with_previous_day(get_daily_ranks(products), LISTED_PRODUCT_KEYS, "rank")
        .filter(rank_gain != 0)
        .withColumns(
            {
                "direction": F.when(rank_gain > 0, "up").otherwise("down"),
                "places_moved": F.abs(rank_gain),
            }
        )
    )
    keys = ["source_group", "day", "direction"]
    top_movers = top_n_per_group(
        rank_changes, keys, [F.desc("places_moved"), "rank", "goodsname"], top_n
    )
    return top_movers.select(
        *keys, "place", "goodsname", "previous_rank", "rank", "places_moved"
    )


def compute_top_rank_streaks(
    products: DataFrame, rank_cutoff: int = TOP_RANK_CUTOFF
) -> DataFrame:
    """Summarize the days and consecutive-day streaks within `rank_cutoff`, per category and product."""
    top_daily_ranks = get_daily_ranks(products.filter(F.col("rank") <= rank_cutoff))
    streaks = find_day_streaks(
        top_daily_ranks, LISTED_PRODUCT_KEYS, F.min("rank").alias("best_rank")
    )
    return streaks.groupBy(*LISTED_PRODUCT_KEYS).agg(
        F.sum("days").cast("int").alias("top_days"),
        F.min("best_rank").alias("best_rank"),
        F.count("*").cast("int").alias("streaks"),
        F.max("days").alias("longest_days"),
        F.min(F.struct(-F.col("days"), "first_day"))["first_day"].alias(
            "longest_start"
        ),
    )


def compute_private_brand_share(products: DataFrame) -> DataFrame:
    """Compare private-brand and other products by count and mean price, per category and day."""
    daily_products = (
        filter_ranked_rows(products)
        .groupBy(*LISTED_PRODUCT_KEYS, "day")
        .agg(
            F.min("rank").alias("rank"),
            F.min(valid_sale_price()).alias("price"),
            F.bool_or(F.col("ispb") != 0).alias("private"),
        )
    )
    is_private_brand = F.col("private")
    return daily_products.groupBy("source_group", "day").agg(
        F.count("*").alias("names"),
        F.count_if(is_private_brand).alias("private_names"),
        (F.count_if(is_private_brand) / F.count("*")).alias("private_share"),
        F.count_if(is_private_brand & (F.col("rank") <= TOP_RANK_CUTOFF)).alias(
            "private_top_ten"
        ),
        F.avg(F.when(is_private_brand, F.col("price"))).alias("private_price"),
        F.avg(F.when(~is_private_brand, F.col("price"))).alias("other_price"),
    )


def compute_weekly_brand_concentration(products: DataFrame) -> DataFrame:
    """Compute the Herfindahl index of brand shares and the top brand per category and week.

    A brand's share is its fraction of the slots, where a slot is one product ranked on one day.
    """
    branded_rows = (
        filter_ranked_rows(products)
        .withColumn("brand", F.trim("brandname"))
        .filter(F.col("brand") != "")
    )
    brand_counts = (
        branded_rows.select(*LISTED_PRODUCT_KEYS, "day", "brand")
        .distinct()
        .groupBy("source_group", F.trunc("day", "week").alias("week_start"), "brand")
        .count()
    )
    total_slots = F.sum("count")
    return brand_counts.groupBy("source_group", "week_start").agg(
        total_slots.alias("slots"),
        F.count("*").alias("brands"),
        (F.sum(F.pow("count", 2)) / F.pow(total_slots, 2)).alias("concentration"),
        F.min(F.struct(-F.col("count"), "brand"))["brand"].alias("top_brand"),
        (F.max("count") / total_slots).alias("top_share"),
    )


def compute_cohort_retention(products: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of products first ranked in a category on the same day."""
    cohort_keys = ["source_group", "entry_day"]
    ranked_days = (
        filter_ranked_rows(products).select(*LISTED_PRODUCT_KEYS, "day").distinct()
    )
    entry_day = F.min("day").over(Window.partitionBy(*LISTED_PRODUCT_KEYS))
    cohort_counts = checkpoint_dataframe(
        ranked_days.withColumn("entry_day", entry_day)
        .groupBy(*cohort_keys, "day")
        .count()
    )
    last_day = cohort_counts.agg(F.max("day")).scalar()

    # Fill date gaps: each day with retained products also emits the zero-count days that follow it.
    cohort_window = Window.partitionBy(*cohort_keys).orderBy("day")
    span_end = F.coalesce(F.lead("day").over(cohort_window), F.date_add("last_day", 1))
    spans = cohort_counts.withColumn("last_day", last_day).withColumns(
        {
            "cohort_size": F.first("count").over(cohort_window),
            "span": F.datediff(span_end, "day"),
        }
    )
    cohort_days = spans.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    retained_count = F.when(F.col("offset") == 0, F.col("count")).otherwise(0)
    return cohort_days.select(
        *cohort_keys,
        (F.datediff("day", "entry_day") + F.col("offset")).alias("age"),
        "cohort_size",
        retained_count.alias("still_ranked"),
        (retained_count / F.col("cohort_size")).alias("retention"),
    )
