"""Price reports over time and across categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.analytics.facts import (
    LISTED_PRODUCT_KEYS,
    get_daily_ranking_prices,
    filter_priced_rows,
)
from shelfline.functions.times import epoch_seconds
from shelfline.operators.groups import exact_median, top_n_per_group
from shelfline.operators.sequences import find_value_runs, with_previous_day
from shelfline.session import checkpoint_dataframe

DEFAULT_PERCENTILES = (10, 25, 50, 75, 90, 99)


def _fill_null_category(df: DataFrame) -> DataFrame:
    return df.withColumn("category", F.coalesce("category", F.lit("")))


def build_price_history(products: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's lowest price per feed, numbered by `version`."""
    keys = ["feed", "goodsname"]
    observations = (
        filter_priced_rows(products)
        .groupBy(*keys, "createdat")
        .agg(F.min("saleprice").alias("saleprice"))
    )
    return find_value_runs(observations, keys, "createdat", "saleprice").select(
        *keys,
        F.col("run").cast("int").alias("version"),
        "saleprice",
        F.col("started_at").alias("valid_from"),
        F.col("ended_at").alias("valid_to"),
        "observations",
    )


def build_daily_price_panel(products: DataFrame, window_days: int = 7) -> DataFrame:
    """Forward-fill daily prices over each product's observed date range and add a rolling low."""
    daily_prices = (
        filter_priced_rows(products)
        .groupBy("goodsname", "day")
        .agg(F.min("saleprice").alias("saleprice"))
    )
    next_day = F.lead("day").over(Window.partitionBy("goodsname").orderBy("day"))
    price_spans = daily_prices.withColumn(
        "span", F.coalesce(F.datediff(next_day, "day"), F.lit(1))
    )
    panel = price_spans.withColumn(
        "days_stale", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    panel = panel.withColumn("day", F.date_add("day", "days_stale"))
    trailing_window = (
        Window.partitionBy("goodsname").orderBy("day").rowsBetween(1 - window_days, 0)
    )
    rolling_low = F.min("saleprice").over(trailing_window).alias(f"low_{window_days}d")
    return panel.select("goodsname", "day", "saleprice", "days_stale", rolling_low)


def build_price_rollup(products: DataFrame) -> DataFrame:
    """Roll up price and discount metrics by feed, category and day, with subtotals and a total.

    `level` is the number of grouping columns. The input is pre-aggregated into a price histogram
    and distinct product names before being exploded across rollup levels. The median is exact.
    """
    dimensions = ["feed", "category", "day"]
    priced_rows = _fill_null_category(filter_priced_rows(products))
    discount = F.when(
        F.col("originalprice") > F.col("saleprice"),
        1 - F.col("saleprice") / F.col("originalprice"),
    )

    def explode_rollup_levels(df: DataFrame) -> DataFrame:
        rollup_keys = [
            F.struct(
                F.lit(level).alias("level"),
                *(
                    F.when(F.lit(i < level), F.col(name)).alias(name)
                    for i, name in enumerate(dimensions)
                ),
            )
            for level in range(len(dimensions) + 1)
        ]
        return df.withColumn("cell", F.explode(F.array(*rollup_keys)))

    measures = ["rows", "discounted_rows", "discounts"]
    price_counts = priced_rows.groupBy(*dimensions, "saleprice").agg(
        F.count("*").alias("rows"),
        F.count(discount).alias("discounted_rows"),
        F.sum(discount).alias("discounts"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    histogram = checkpoint_dataframe(
        explode_rollup_levels(price_counts).groupBy("cell", "saleprice").agg(*sum_exprs)
    )
    totals = histogram.groupBy("cell").agg(
        F.sum(F.col("saleprice").cast("double") * F.col("rows")).alias("prices"),
        *sum_exprs,
    )
    name_counts = (
        explode_rollup_levels(priced_rows.select(*dimensions, "goodsname").distinct())
        .groupBy("cell")
        .agg(F.count_distinct("goodsname").alias("names"))
    )
    medians = exact_median(histogram, "cell", "saleprice", "rows")
    return (
        totals.join(name_counts, "cell")
        .join(medians, "cell")
        .select(
            "cell.*",
            F.col("rows").alias("row_count"),
            "names",
            (F.col("prices") / F.col("rows")).alias("mean_price"),
            F.col("median").alias("median_price"),
            "discounted_rows",
            F.try_divide("discounts", "discounted_rows").alias("mean_discount"),
        )
    )


def find_cheapest_per_unit(products: DataFrame, top_n: int = 10) -> DataFrame:
    """Find each category's `top_n` cheapest products per 100 ml or g, using their latest offer."""
    valid_offers = filter_priced_rows(
        products.filter((F.col("capacity") > 0) & (F.col("category") != ""))
    )
    sort_key = F.struct(
        epoch_seconds(F.col("createdat")), -F.col("saleprice"), "capacity", "saleprice"
    )
    offers = valid_offers.groupBy("category", "goodsname").agg(
        F.max(sort_key).alias("offer")
    )
    offers = offers.select("category", "goodsname", "offer.saleprice", "offer.capacity")
    offers = offers.withColumn(
        "unit_price", 100.0 * F.col("saleprice") / F.col("capacity")
    )
    cheapest = top_n_per_group(offers, ["category"], ["unit_price", "goodsname"], top_n)
    return cheapest.select(
        "category", "place", "goodsname", "saleprice", "capacity", "unit_price"
    )


def detect_inflated_discounts(products: DataFrame) -> DataFrame:
    """Detect sales that start with a list price increase, with advertised and actual discounts."""
    priced_rows = filter_priced_rows(products.filter(F.col("originalprice") > 0))
    cheapest_offer = F.min(
        F.struct("saleprice", -F.col("originalprice"), "originalprice")
    )
    offers = priced_rows.groupBy("goodsname", "day").agg(cheapest_offer.alias("offer"))
    offers = offers.select("goodsname", "day", "offer.saleprice", "offer.originalprice")
    sale_price = F.col("saleprice")
    list_price = F.col("originalprice")
    prev_sale_price = F.col("previous_saleprice")
    prev_list_price = F.col("previous_originalprice")
    return (
        with_previous_day(offers, ["goodsname"], "saleprice", "originalprice")
        .filter(
            (list_price > sale_price)
            & (prev_list_price <= prev_sale_price)
            & (prev_list_price < list_price)
        )
        .select(
            "goodsname",
            "day",
            prev_sale_price.alias("previous_price"),
            sale_price,
            list_price,
            (1 - sale_price / list_price).alias("advertised_cut"),
            (1 - sale_price / prev_sale_price).alias("real_cut"),
        )
    )


def compute_chained_price_index(products: DataFrame) -> DataFrame:
    """Compute a chained daily price index (base 100) per ranking category.

    Each link is the geometric mean price ratio of the products that were also priced on the
    category's previous observed day, so assortment changes do not affect the index.
    """
    product_window = Window.partitionBy(*LISTED_PRODUCT_KEYS).orderBy("day")
    price_changes = get_daily_ranking_prices(products).select(
        "source_group",
        "day",
        F.lag("day").over(product_window).alias("since"),
        F.log(F.col("price") / F.lag("price").over(product_window)).alias("log_ratio"),
    )
    candidate_links = price_changes.groupBy("source_group", "day", "since").agg(
        F.count("log_ratio").alias("matched"), F.avg("log_ratio").alias("log_link")
    )
    # Only the group with the latest `since` date can match the category's previous observed day.
    daily_candidates = candidate_links.groupBy("source_group", "day").agg(
        F.max(F.struct("since", "matched", "log_link")).alias("nearest")
    )
    category_window = Window.partitionBy("source_group").orderBy("day")
    matches_prev_day = F.col("nearest.since") == F.lag("day").over(category_window)
    chain_links = daily_candidates.withColumns(
        {
            "matched": F.when(matches_prev_day, F.col("nearest.matched")).otherwise(0),
            "log_link": F.when(matches_prev_day, F.col("nearest.log_link")).otherwise(
                0.0
            ),
        }
    )
    return chain_links.select(
        "source_group",
        "day",
        "matched",
        F.exp("log_link").alias("link"),
        (100 * F.exp(F.sum("log_link").over(category_window))).alias("price_index"),
    )


def estimate_price_quantiles(
    products: DataFrame,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate price percentiles per feed and category, with relative rank error <= 1 / `accuracy`."""
    priced_rows = _fill_null_category(products.filter(F.col("saleprice") > 0))
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = priced_rows.groupBy("feed", "category").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx("saleprice", probabilities, accuracy).alias("price"),
    )
    percentile_prices = F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "price")
    return summary.select(
        "feed", "category", "row_count", F.inline(percentile_prices)
    ).select("feed", "category", "percent", "row_count", "price")
