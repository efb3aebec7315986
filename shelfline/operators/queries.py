"""Queries that each apply one group of cleaning steps to every raw record in a data directory.

Rows are keyed by `feed` and `record_id`, so an unexpected value can be traced to its raw record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import functions as fn
from shelfline.config import (
    BRAND_FEED,
    COUNT_FIELDS,
    INDICATOR_FIELDS,
    STAR_SHARE_FIELDS,
)
from shelfline.operators import categories, columns, normalize
from shelfline.sources import tables

RECORD_KEY = ["feed", "record_id"]


def clean_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's cleaned name, dropping records where it is blank."""
    return normalize.clean_names(
        tables.read_all_listings(spark, data_dir, "record_id", "goodsname")
    )


def restamp_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's capture time, combining its date with the time in its file name."""
    listings_df = tables.read_all_listings(
        spark, data_dir, "record_id", "source_path", "createdat"
    )
    file_name = fn.file_name(F.col("source_path"))
    return normalize.restamp(listings_df).select(
        *RECORD_KEY,
        fn.source_stem(file_name).alias("stem"),
        fn.snapshot_time(file_name).alias("snapshot_time"),
        "createdat",
    )


def assign_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's category and the rule that assigned it."""
    listings_df = tables.read_all_listings(
        spark, data_dir, "record_id", "source_path", "category"
    )
    categorized_df = categories.explain_categories(
        listings_df, tables.category_rules(spark, data_dir)
    )
    return categorized_df.select(*RECORD_KEY, "category", "decided_by")


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's sale and list prices as integers."""
    listings_df = tables.read_all_listings(
        spark, data_dir, "record_id", "saleprice", "originalprice"
    )
    return normalize.parse_prices(listings_df)


def total_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's total capacity and the number of quantities summed."""
    raw_capacity = F.col("capacity")
    quantities = fn.extract_quantities(fn.first_option_segment(raw_capacity))
    return tables.read_all_listings(spark, data_dir, "record_id", "capacity").select(
        *RECORD_KEY,
        F.array_size(quantities).alias("tokens"),
        fn.total_capacity(raw_capacity).alias("capacity"),
    )


def parse_counts_and_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's parsed indicators, rank, review count, star shares and mean rating."""
    fields = [*INDICATOR_FIELDS, *COUNT_FIELDS, *STAR_SHARE_FIELDS, "avgreview"]

    def parse_numeric_fields(raw_df: DataFrame) -> DataFrame:
        selected_df = raw_df.select(
            *RECORD_KEY, *columns.existing_columns(raw_df, fields)
        )
        return normalize.parse_counts_and_ratings(selected_df)

    return tables.transform_and_union_feeds(
        spark, data_dir, parse_numeric_fields
    ).select(*RECORD_KEY, *fields)


def unify_field_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve schema drift in the brand feed by merging aliases and filling missing strings."""
    unified_df = normalize.unify_fields(
        tables.read_listings(spark, data_dir, BRAND_FEED)
    )
    filled_df = columns.fill_nulls_by_type(
        columns.add_missing_columns(normalize.parse_reviews(unified_df))
    )
    review_item_count = F.size("reviewdetail").alias("review_items")
    return filled_df.select(
        "record_id",
        "ingredients",
        "totalcomment",
        review_item_count,
        "brandname",
        "detail",
        "origin",
    )
