"""Entry points that run the batch jobs against the tables in a data directory.

Each run writes to its own location in the shared directory and returns the stored output.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import FLAG_KIND, PRODUCT_KIND, REVIEW_KIND, get_feed_names
from shelfline.functions.times import timestamp_ntz_literal
from shelfline.operators.normalize import normalize_feeds, union_table_kinds, union_all
from shelfline.operators.repair import repair_files
from shelfline.plans import brand_summary, catalog, cleaning, results
from shelfline.plans.rejections import reload_rejected
from shelfline.schemas import WarehouseTable, column_names
from shelfline.session import new_id, run_concurrently, new_work_dir
from shelfline.sinks.batches import BatchStore
from shelfline.sinks.jdbc import get_trial_warehouse
from shelfline.sinks.layouts import DatedTables, matches_feed_groups
from shelfline.sinks.parquet import sink_parquet_append, write_table
from shelfline.sources import tables
from shelfline.sources.curated import scan_parquet
from shelfline.storage import join_path


def create_temp_store(spark: SparkSession, label: str) -> BatchStore:
    return BatchStore(spark, new_work_dir(spark, label))


def build_cleaned_listings(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Build the cleaned table of the given `kind` from the raw records of both feeds."""
    feeds = tables.read_listing_feeds(spark, data_dir)
    return normalize_feeds(feeds, tables.category_rules(spark, data_dir), [kind])[kind]


def _build_table(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    cleaned = build_cleaned_listings(spark, data_dir, kind)
    output_path = sink_parquet_append(cleaned, new_work_dir(spark, "tables"), kind)
    stored = spark.read.schema(cleaned.schema).parquet(output_path)
    return stored.select("feed", "record_id", *column_names(kind))


def build_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed, null-filled product table for both feeds.

    The stored table retains unknown fields.
    """
    return _build_table(spark, data_dir, PRODUCT_KIND)


def build_flag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per record and promotion label from arrays and comma-separated strings."""
    return _build_table(spark, data_dir, FLAG_KIND)


def build_review_detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per record and review aspect, with a numeric gauge and the product category."""
    return _build_table(spark, data_dir, REVIEW_KIND)


def normalize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the cleaning and count the rows each file would add to the three tables."""
    cleaned = normalize_feeds(
        tables.read_listing_feeds(spark, data_dir),
        tables.category_rules(spark, data_dir),
    )
    return results.count_rows_by_kind(cleaned, ["feed", "source_path"])


def rerun_day_replacing_output(
    spark: SparkSession,
    data_dir: str,
    run_date: str = "20250707",
    first_run_at: str = "2025-07-08",
) -> DataFrame:
    """Clean records that landed before `first_run_at`, then reprocess `run_date` with late files.

    Return the stored row counts per file.
    """
    feeds = {
        feed: tables.read_listings(spark, data_dir, feed)
        for feed in tables.LISTING_TABLES
    }
    rules = tables.category_rules(spark, data_dir)
    output = DatedTables(spark, new_work_dir(spark, "curated"))
    before_first_run = F.col("landed_at") < timestamp_ntz_literal(first_run_at)
    cleaning.clean_listings(
        (records.filter(before_first_run) for records in feeds.values()), output, rules
    )
    cleaning.reclean_listings_of_day(feeds, output, run_date, rules)
    return results.count_rows_by_kind(output.read_all(), ["feed", "source_path"])


def quarantine_corrupt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list the archived files that are unparseable or contain no product names."""
    files = tables.snapshot_files(spark, data_dir)
    quarantined = cleaning.quarantine_files(files, new_work_dir(spark, "quarantine"))
    return quarantined.select(
        "path", "reason", F.octet_length("body").cast("bigint").alias("body_bytes")
    )


def recover_damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write repaired copies of truncated and JSON Lines files and report the records recovered."""
    repaired = repair_files(tables.snapshot_files(spark, data_dir))
    stored = write_table(repaired, new_work_dir(spark, "repaired_files"))
    return stored.select("path", "records_read", "records")


def append_staged_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged flags to a Parquet table partitioned by feed and read them back."""
    flags = tables.read_staged(spark, data_dir, FLAG_KIND)
    output_path = sink_parquet_append(flags, new_work_dir(spark, "tables"), FLAG_KIND)
    return spark.read.schema(flags.schema).parquet(output_path).select(*flags.columns)


def scan_staged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged reviews as a load job does, merging the schemas of all files."""
    return scan_parquet(
        spark, tables.table_path(data_dir, tables.STAGED_TABLES[REVIEW_KIND])
    )


def upsert_current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from the staged history, then upsert the newly cleaned records."""
    store = create_temp_store(spark, "catalog")
    catalog.upsert_catalog(store, tables.read_staged(spark, data_dir))
    return catalog.upsert_catalog(
        store, build_cleaned_listings(spark, data_dir, PRODUCT_KIND)
    )


def incremental_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily brand summary by merging the staged products in arrival order."""
    return brand_summary.backfill_summary(
        create_temp_store(spark, "summary"), tables.read_staged(spark, data_dir)
    )
