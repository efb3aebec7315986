"""Entry points that run each report on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.analytics import (
    assortment,
    ingredients,
    prices,
    promotions,
    rankings,
    reviews,
)
from shelfline.config import FLAG_KIND, REVIEW_KIND
from shelfline.session import new_work_dir
from shelfline.sinks.parquet import write_table
from shelfline.sources.tables import read_all_listings, read_staged, read_staged_tables


def price_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price history, with one version per period of unchanged price."""
    price_history = prices.build_price_history(read_staged(spark, data_dir))
    return write_table(price_history, new_work_dir(spark, "price_history"))


def daily_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily price series per product, with a seven-day rolling low."""
    return prices.build_daily_price_panel(read_staged(spark, data_dir))


def category_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices and discounts by feed, category and day, with subtotals and a grand total."""
    return prices.build_price_rollup(read_staged(spark, data_dir))


def unit_price_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cheapest products in each category per 100 millilitres or grams."""
    return prices.find_cheapest_per_unit(read_staged(spark, data_dir))


def inflated_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose advertised discount is based on a list price raised the same day."""
    return prices.detect_inflated_discounts(read_staged(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a chained daily price index for each ranking category."""
    return prices.compute_chained_price_index(read_staged(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles per feed and category."""
    return prices.estimate_price_quantiles(read_staged(spark, data_dir))


def brand_listing_latest_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each private-brand listing with its latest rank as of the capture time."""
    return rankings.join_latest_rank(read_staged(spark, data_dir))


def daily_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest rank gains and drops per category and day."""
    return rankings.find_rank_movers(read_staged(spark, data_dir))


def top_ten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on how long products stay in their category's top ten."""
    return rankings.compute_top_rank_streaks(read_staged(spark, data_dir))


def private_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare private and other brands by ranking share and price, per category and day."""
    return rankings.compute_private_brand_share(read_staged(spark, data_dir))


def brand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly brand concentration (Herfindahl index) of each ranking category."""
    return rankings.compute_weekly_brand_concentration(read_staged(spark, data_dir))


def ranking_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily retention for cohorts of products that entered a ranking on the same day."""
    return rankings.compute_cohort_retention(read_staged(spark, data_dir))


def promotion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each product had each promotion flag."""
    return promotions.find_promotion_periods(read_staged(spark, data_dir, FLAG_KIND))


def flag_effect_on_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ranks of the same products on days with and without each flag."""
    products = read_staged(spark, data_dir)
    flags = read_staged(spark, data_dir, FLAG_KIND)
    return promotions.compare_rank_by_flag(products, flags)


def flag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts and lift for pairs of flags on the same listing."""
    return promotions.compute_flag_lift(read_staged(spark, data_dir, FLAG_KIND))


def name_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of the square-bracket tags that cleaning strips from product names."""
    return promotions.count_tag_usage(
        read_all_listings(spark, data_dir, "source_path", "goodsname")
    )


def review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's average daily growth in review count."""
    return reviews.compute_review_count_growth(read_staged(spark, data_dir))


def review_gauge_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of top review answers per category and aspect."""
    return reviews.count_top_review_answers(read_staged(spark, data_dir, REVIEW_KIND))


def daily_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand feed's change log of added, removed and repriced products."""
    return assortment.detect_listing_changes(read_staged(spark, data_dir))


def product_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize products, flags and reviews into one row per feed, product and capture time."""
    return assortment.build_product_wide_view(
        *read_staged_tables(spark, data_dir).values()
    )


def soldout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each product was sold out, with the time to restock."""
    return assortment.find_soldout_periods(read_staged(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cleaned name to a product identity that is stable across renames and relistings."""
    return assortment.resolve_product_identities(
        read_all_listings(spark, data_dir, "goodsname", "link")
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily name sketches and estimate each group's daily and seven-day distinct products."""
    sketches = assortment.build_name_sketches(read_staged(spark, data_dir))
    return assortment.estimate_distinct_names(
        write_table(sketches, new_work_dir(spark, "name_sketches"))
    )


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share and lift of each ingredient per ranking category."""
    return ingredients.compute_ingredient_lift(read_staged(spark, data_dir))


def similar_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products with near-duplicate ingredient lists."""
    return ingredients.find_similar_products(read_staged(spark, data_dir))


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingredient pairs and triples that occur frequently across products."""
    return ingredients.find_frequent_ingredient_sets(read_staged(spark, data_dir))
