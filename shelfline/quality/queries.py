"""Entry points that run the data quality checks on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.normalize import union_all
from shelfline.quality import anomalies, files, records, staged
from shelfline.sources import tables

CRAWL_COLUMNS = ("source_path", "landed_at", "goodsname", "saleprice", "createdat")


def profile_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count and fields of each raw file before cleaning."""
    return files.profile_files(tables.snapshot_files(spark, data_dir))


def infer_snapshot_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's schema, preferring decimals, and list its unknown fields."""
    return files.infer_file_schemas(tables.snapshot_files(spark, data_dir))


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields, spellings and JSON types per raw directory to detect crawler changes."""
    return files.detect_schema_drift(tables.snapshot_files(spark, data_dir))


def missed_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw files that only a backfill will process, with the reason for each."""
    groups = tables.feed_groups(spark, data_dir)
    return files.find_missed_files(tables.snapshot_files(spark, data_dir), groups)


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw numeric values that cleaning silently truncates or defaults to zero."""
    return records.count_cleaning_losses(
        tables.read_all_listings(spark, data_dir, *records.NUMERIC_FIELDS)
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find different products in a snapshot whose names collide once tags are removed."""
    listings_df = tables.read_all_listings(
        spark, data_dir, "source_path", "goodsname", "link"
    )
    return records.find_name_collisions(listings_df)


def unread_capacity_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the capacity strings that fail to parse, with their frequency."""
    return records.find_unparsed_capacities(
        tables.read_all_listings(spark, data_dir, "source_path", "capacity")
    )


def detect_broken_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivery of the three crawls, flagging outliers against each list's baseline."""
    crawl_dfs = (
        tables.read_table(spark, data_dir, name).select(
            F.lit(name).alias("source"), *CRAWL_COLUMNS
        )
        for name in (*tables.LISTING_TABLES.values(), tables.NIGHT_LISTINGS)
    )
    return anomalies.flag_anomalous_deliveries(union_all(crawl_dfs))


def snapshot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each snapshot against its list's baseline size, price level and null rates."""
    return anomalies.score_snapshots(
        tables.read_all_listings(spark, data_dir, *CRAWL_COLUMNS)
    )


def warehouse_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each staged string column against its warehouse column width."""
    return staged.find_width_violations(tables.read_staged_tables(spark, data_dir))


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged flags and reviews with no product, left by a run that stopped between writes."""
    return staged.find_orphan_rows(tables.read_staged_tables(spark, data_dir))


def ranking_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each staged ranking for missing ranks, duplicate ranks and repeated appends."""
    return staged.find_ranking_gaps(tables.read_staged(spark, data_dir))


def missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a configured category or brand has no snapshot."""
    groups_df = tables.read_table(spark, data_dir, "feed_groups")
    return staged.find_missing_days(tables.read_staged(spark, data_dir), groups_df)


def rating_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate star shares and average ratings, which cleaning does not check."""
    return staged.count_rating_violations(tables.read_staged(spark, data_dir))
