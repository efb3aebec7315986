"""Query entry points that fit each model on the staged tables in a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfline.models import (
    categories,
    fair_price,
    forecast,
    matching,
    price_levels,
    segments,
)
from shelfline.sources.tables import read_staged


def product_adjusted_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranking category's daily price level, adjusted for changes in product mix."""
    return price_levels.compute_adjusted_price_levels(read_staged(spark, data_dir))


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into eight segments by price, discounting, availability and review volume."""
    return segments.segment_products(read_staged(spark, data_dir))


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each private-brand product that has no label in the rankings."""
    return categories.predict_categories(read_staged(spark, data_dir))


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's list price with the price predicted for its size and category."""
    return fair_price.estimate_fair_prices(read_staged(spark, data_dir))


def forecast_next_day_rank(
    spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2025, 6, 23)
) -> DataFrame:
    """Forecast ranks one day ahead from `first_day` on, using a model trained on earlier days."""
    return forecast.forecast_ranks(read_staged(spark, data_dir), first_day)


def match_products_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each private-brand name to the ranking entry for the same product."""
    return matching.match_listings(read_staged(spark, data_dir))
