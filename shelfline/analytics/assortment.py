"""Assortment reports: listing changes, availability, entity resolution and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.analytics.facts import (
    LISTED_PRODUCT_KEYS,
    valid_sale_price,
    filter_by_feed,
)
from shelfline.config import BRAND_FEED
from shelfline.functions.times import SECONDS_PER_HOUR, seconds_between
from shelfline.operators.components import connected_components
from shelfline.operators.joins import join_aggregate
from shelfline.operators.normalize import clean_names
from shelfline.operators.sequences import filter_dated_rows, find_value_runs
from shelfline.session import checkpoint_dataframe

# Theta sketches retain the 2 ** 14 smallest name hashes. Counts are exact below that size and have
# a standard error of 0.8% above it.
SKETCH_LG_CONFIG_K = 14
GROUP_DAY_KEYS = ["feed", "source_group", "day"]


def detect_listing_changes(products: DataFrame) -> DataFrame:
    """Detect products `added`, `removed` or `repriced` since their brand's previous capture day."""
    brand_rows = filter_dated_rows(filter_by_feed(products, BRAND_FEED))
    daily_prices = brand_rows.groupBy(*LISTED_PRODUCT_KEYS, "day").agg(
        F.min(valid_sale_price()).alias("price")
    )
    brand_window = Window.partitionBy("source_group").orderBy("day")
    capture_days = (
        brand_rows.select("source_group", "day")
        .distinct()
        .withColumns(
            {
                "day_before": F.lag("day").over(brand_window),
                "day_after": F.lead("day").over(brand_window),
            }
        )
    )
    product_window = Window.partitionBy(*LISTED_PRODUCT_KEYS).orderBy("day")
    day, prev_day, next_day, price = (
        F.col(c) for c in ("day", "day_before", "day_after", "price")
    )
    listing_history = join_aggregate(
        daily_prices, capture_days, ["source_group", "day"]
    ).withColumns(
        {
            "was_there": F.lag("day").over(product_window).eqNullSafe(prev_day),
            "stays": F.lead("day").over(product_window).eqNullSafe(next_day),
            "price_before": F.lag("price").over(product_window),
        }
    )

    def build_change(change_type: str, condition, *values):
        field_names = ("day", "previous_day", "old_price", "new_price")
        fields = (
            value.alias(field_name) for field_name, value in zip(field_names, values)
        )
        return F.when(condition, F.struct(F.lit(change_type).alias("change"), *fields))

    null_price = F.lit(None).cast("int")
    prev_price = F.col("price_before")
    changes = F.array(
        build_change("added", ~F.col("was_there"), day, prev_day, null_price, price),
        build_change(
            "repriced",
            F.col("was_there") & (prev_price != price),
            day,
            prev_day,
            prev_price,
            price,
        ),
        build_change("removed", ~F.col("stays"), next_day, day, price, null_price),
    )
    return listing_history.select(
        *LISTED_PRODUCT_KEYS, F.inline(F.array_compact(changes))
    ).select(
        "source_group",
        "day",
        "goodsname",
        "change",
        "previous_day",
        "old_price",
        "new_price",
    )


def build_product_wide_view(
    products: DataFrame, flags: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per feed, product and capture time with its flags and review metrics.

    Each table is aggregated by the join key first, so duplicate keys cannot cause join fan-out.
    """
    join_keys = ["feed", "goodsname", "createdat"]
    listings = products.groupBy(*join_keys).agg(
        F.count("*").alias("product_rows"), F.min(valid_sale_price()).alias("saleprice")
    )
    listing_flags = (
        flags.withColumn("flag", F.trim("flagname"))
        .filter(F.col("flag") != "")
        .groupBy(*join_keys)
    )
    listing_flags = listing_flags.agg(
        F.array_join(F.sort_array(F.collect_set("flag")), "|").alias("flags")
    )
    review_stats = reviews.groupBy(*join_keys).agg(
        F.count("*").alias("review_rows"), F.avg("gauge").alias("mean_gauge")
    )
    joined = listings.join(listing_flags, join_keys, "left").join(
        review_stats, join_keys, "left"
    )
    return filter_dated_rows(joined).drop("day").fillna({"flags": "", "review_rows": 0})


def find_soldout_periods(products: DataFrame) -> DataFrame:
    """Find the periods in which none of a product's offers were in stock, with restock times."""
    observations = (
        filter_dated_rows(products)
        .groupBy("goodsname", "createdat")
        .agg(F.bool_and(~F.col("issoldout").eqNullSafe(0)).alias("sold_out"))
    )
    soldout_periods = find_value_runs(
        observations, ["goodsname"], "createdat", "sold_out"
    ).filter("sold_out")
    duration_hours = (
        seconds_between(F.col("started_at"), F.col("ended_at")) / SECONDS_PER_HOUR
    )
    return soldout_periods.select(
        "goodsname",
        "started_at",
        F.col("ended_at").alias("restocked_at"),
        "observations",
        duration_hours.alias("hours"),
    )


def resolve_product_identities(records: DataFrame) -> DataFrame:
    """Group cleaned names transitively by shared URL, labelling each group by its minimum name."""
    link = F.nullif(F.col("link"), F.lit("")).alias("link")
    name_links = checkpoint_dataframe(
        clean_names(records.select("goodsname", link).distinct()).distinct()
    )
    non_null_links = name_links.filter(F.col("link").isNotNull())
    # Connect all names for a URL to a single anchor name, which needs only one edge per name.
    link_anchors = non_null_links.groupBy("link").agg(
        F.min("goodsname").alias("anchor")
    )
    edges = (
        join_aggregate(non_null_links, link_anchors, ["link"])
        .select("goodsname", "anchor")
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "goodsname")

    link_counts = link_anchors.groupBy(F.col("anchor").alias("goodsname")).agg(
        F.count("*").alias("links")
    )
    resolved_names = (
        name_links.select("goodsname")
        .distinct()
        .join(link_counts, "goodsname", "left")
        .join(components, "goodsname", "left")
        .withColumn("group_name", F.coalesce("root", "goodsname"))
    )
    group_stats = resolved_names.groupBy("group_name").agg(
        F.count("*").alias("group_names"),
        F.coalesce(F.sum("links"), F.lit(0)).alias("group_links"),
    )
    return join_aggregate(resolved_names, group_stats, ["group_name"]).select(
        "goodsname", "group_name", "group_names", "group_links"
    )


def build_name_sketches(products: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size Theta sketch of product names per feed, group and day."""
    sketch = F.theta_sketch_agg(F.xxhash64("goodsname"), SKETCH_LG_CONFIG_K)
    return (
        filter_dated_rows(products).groupBy(*GROUP_DAY_KEYS).agg(sketch.alias("sketch"))
    )


def estimate_distinct_names(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct names per day and over the trailing `window_days` days from sketches.

    A day may have multiple sketches, for example one per load.
    """
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    same_day_sketch = F.when(F.col("age") == 0, F.col("sketch"))
    estimates = (
        exploded.withColumn("day", F.date_add("day", "age"))
        .groupBy(*GROUP_DAY_KEYS)
        .agg(
            F.min("age").alias("age"),
            F.theta_sketch_estimate(
                F.theta_union_agg(same_day_sketch, SKETCH_LG_CONFIG_K)
            ).alias("names_day"),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", SKETCH_LG_CONFIG_K)
            ).alias(f"names_{window_days}d"),
        )
    )
    return estimates.filter(F.col("age") == 0).drop("age")
