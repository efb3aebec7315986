"""Readers for the tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfline.config import (
    BRAND_FEED,
    FLAG_KIND,
    TABLE_KINDS,
    PRODUCT_KIND,
    RANK_FEED,
    REVIEW_KIND,
    CategoryRule,
    FeedGroup,
)
from shelfline.operators.normalize import union_all
from shelfline.session import collect_bounded
from shelfline.sinks.layouts import CURATED_DIR, DatedTables
from shelfline.storage import Storage, join_path

LISTING_TABLES = {RANK_FEED: "rank_listings", BRAND_FEED: "brand_listings"}
NIGHT_LISTINGS = "night_listings"
STAGED_TABLES = {
    PRODUCT_KIND: "staged_products",
    FLAG_KIND: "staged_flags",
    REVIEW_KIND: "staged_reviews",
}


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw files as rows of `path`, `landed_at` and `body`."""
    return read_table(spark, data_dir, "snapshot_files")


def read_listings(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the raw records of one feed and add a `feed` column."""
    return read_table(spark, data_dir, LISTING_TABLES[feed]).select(
        F.lit(feed).alias("feed"), "*"
    )


def read_listing_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read each feed's raw records into a separate DataFrame, since their column types differ."""
    return [read_listings(spark, data_dir, feed) for feed in LISTING_TABLES]


def transform_and_union_feeds(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to each feed's raw records and union the results."""
    return union_all(transform(df) for df in read_listing_feeds(spark, data_dir))


def read_all_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `feed` and `columns` from all raw records. Column types must match across feeds."""
    return transform_and_union_feeds(
        spark, data_dir, lambda df: df.select("feed", *columns)
    )


def read_staged(
    spark: SparkSession, data_dir: str, kind: str = PRODUCT_KIND
) -> DataFrame:
    """Read the cleaned rows of one kind, with `feed`, `source_group`, `folder` and `written_at`.

    If `data_dir` is a lake root, its date-partitioned tables are used as the staged tables.
    """
    if Storage(spark, data_dir).exists(join_path(data_dir, CURATED_DIR)):
        return DatedTables.in_lake(spark, data_dir).read_known(kind)
    return read_table(spark, data_dir, STAGED_TABLES[kind])


def read_staged_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {kind: read_staged(spark, data_dir, kind) for kind in TABLE_KINDS}


def _read_config_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> list[Row]:
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return sorted(collect_bounded(df, f"rows in {name}"))


def feed_groups(spark: SparkSession, data_dir: str) -> list[FeedGroup]:
    """Read the feed groups, which define the input directories for the daily jobs."""
    schema = "feed string, source_group string, raw_dir string"
    return [
        FeedGroup(*row)
        for row in _read_config_table(spark, data_dir, "feed_groups", schema)
    ]


def category_rules(spark: SparkSession, data_dir: str) -> list[CategoryRule]:
    """Read the rules that map path keywords to categories."""
    schema = "priority bigint, keyword string, label string, overrides boolean"
    return [
        CategoryRule(*row)
        for row in _read_config_table(spark, data_dir, "category_rules", schema)
    ]
