"""Before-and-after previews of individual cleaning steps on the full tables of a data directory.

Use these to inspect a single step's effect on the data when reviewing or changing a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import functions as fn
from shelfline.config import BRAND_FEED, INDICATOR_FIELDS, RANK_FEED, STAR_SHARE_FIELDS
from shelfline.operators import categories, children, columns, normalize, profile
from shelfline.sources import tables

RECORD_KEY = ["feed", "record_id"]


def _preview_with_inputs(
    spark: SparkSession, data_dir: str, inputs: list[str], result: Column
) -> DataFrame:
    return tables.read_all_listings(spark, data_dir, "record_id", *inputs).withColumn(
        "result", result
    )


def _file_name() -> Column:
    return fn.file_name(F.col("source_path"))


def strip_bracket_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each raw name before and after removing bracketed tags."""
    return _preview_with_inputs(
        spark, data_dir, ["goodsname"], fn.strip_bracket_tags(F.col("goodsname"))
    )


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each raw name before and after collapsing whitespace."""
    return _preview_with_inputs(
        spark, data_dir, ["goodsname"], fn.collapse_whitespace(F.col("goodsname"))
    )


def first_option_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each capacity string with the option segment used for parsing."""
    return _preview_with_inputs(
        spark, data_dir, ["capacity"], fn.first_option_segment(F.col("capacity"))
    )


def extract_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each capacity string with its extracted quantities, joined by `|`."""
    quantities = F.array_join(fn.extract_quantities(F.col("capacity")), "|")
    return _preview_with_inputs(spark, data_dir, ["capacity"], quantities)


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each raw sale price with its parsed value, or null if invalid."""
    return _preview_with_inputs(
        spark, data_dir, ["saleprice"], fn.parse_price(F.col("saleprice"))
    )


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each record's five raw star shares with their parsed values, or null if invalid."""
    shares_df = tables.read_all_listings(
        spark, data_dir, "record_id", *STAR_SHARE_FIELDS
    )
    return shares_df.withColumns(
        {f"{name}_result": fn.parse_percent(F.col(name)) for name in STAR_SHARE_FIELDS}
    )


def fallback_original_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview both raw prices with the resulting list price."""
    sale_price, original_price = (
        fn.parse_price(F.col(name)) for name in ("saleprice", "originalprice")
    )
    result = fn.fallback_original_price(original_price, sale_price)
    return _preview_with_inputs(spark, data_dir, ["saleprice", "originalprice"], result)


def coerce_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each raw mean rating with its numeric value."""
    return _preview_with_inputs(
        spark, data_dir, ["avgreview"], fn.coerce_rating(F.col("avgreview"))
    )


def snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each record's source path with the time of day parsed from it."""
    return _preview_with_inputs(
        spark, data_dir, ["source_path"], fn.snapshot_time(_file_name())
    )


def source_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each record's source path with the stem used to name its output directories."""
    return _preview_with_inputs(
        spark, data_dir, ["source_path"], fn.source_stem(_file_name())
    )


def drop_blank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw and cleaned names of records whose cleaned name is not blank."""
    cleaned_df = _preview_with_inputs(
        spark, data_dir, ["goodsname"], fn.clean_name(F.col("goodsname"))
    )
    return columns.drop_blank_names(cleaned_df, "result")


def default_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each record's category after filling missing values from the source path."""
    listings_df = tables.read_all_listings(
        spark, data_dir, "record_id", "source_path", "category"
    )
    rules = tables.category_rules(spark, data_dir)
    return categories.default_category(listings_df, F.col("source_path"), rules)


def override_rank_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each record's category after applying ranking file overrides."""
    listings_df = tables.read_all_listings(
        spark, data_dir, "record_id", "source_path", "category"
    )
    rules = tables.category_rules(spark, data_dir)
    stem = fn.source_stem(_file_name())
    return categories.override_rank_category(
        listings_df, F.col("source_path"), stem, rules
    )


def rename_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview both feeds' three aliased fields under their canonical names, including nulls."""
    fields = [
        "ingredients",
        "totalcomment",
        F.array_size("reviewdetail").alias("review_items"),
    ]
    return tables.transform_and_union_feeds(
        spark,
        data_dir,
        lambda raw_df: columns.rename_aliases(raw_df).select(*RECORD_KEY, *fields),
    )


def drop_unwanted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the brand feed's flat fields after dropping unwanted columns."""
    listings_df = tables.read_listings(spark, data_dir, BRAND_FEED).drop(
        "reviewdetail", "review_detail"
    )
    return columns.drop_unwanted_columns(listings_df)


def add_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview both feeds' optional fields after merging aliases and adding missing columns."""

    def select_optional_fields(raw_df: DataFrame) -> DataFrame:
        listings_df = columns.add_missing_columns(columns.rename_aliases(raw_df))
        return listings_df.select(*RECORD_KEY, "capacity", "detail", "ingredients")

    return tables.transform_and_union_feeds(spark, data_dir, select_optional_fields)


def encode_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the indicators (boolean in one feed, numeric in the other) as small integers."""
    return tables.transform_and_union_feeds(
        spark,
        data_dir,
        lambda raw_df: columns.encode_indicators(
            raw_df.select(*RECORD_KEY, *INDICATOR_FIELDS)
        ),
    )


def coerce_int_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview both feeds' indicators, rank, review count and star shares as ints (0 if invalid)."""

    def parse_int_fields(raw_df: DataFrame) -> DataFrame:
        share_exprs = {
            name: fn.parse_percent(F.col(name)) for name in STAR_SHARE_FIELDS
        }
        encoded_df = columns.encode_indicators(raw_df.withColumns(share_exprs))
        return columns.coerce_int_columns(encoded_df).select(
            *RECORD_KEY, *columns.existing_columns(raw_df, columns.INT_FIELDS)
        )

    return tables.transform_and_union_feeds(spark, data_dir, parse_int_fields)


def fill_nulls_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the staged products with nulls filled in string and integer columns only."""
    return columns.fill_nulls_by_type(tables.read_staged(spark, data_dir))


def project_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ranking feed's raw records without their flag and review arrays."""
    return columns.project_product(tables.read_listings(spark, data_dir, RANK_FEED))


def narrow_indicators_for_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the staged indicators cast to their warehouse type."""
    products_df = tables.read_staged(spark, data_dir).select(
        "folder", "goodsname", *INDICATOR_FIELDS
    )
    return columns.narrow_indicators_for_load(products_df)


def explode_flag_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ranking feed's label arrays exploded into rows, before any cleaning."""
    return children.explode_flag_array(tables.read_listings(spark, data_dir, RANK_FEED))


def explode_flag_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the brand feed's comma-separated labels exploded into rows, before any cleaning."""
    return children.explode_flag_csv(tables.read_listings(spark, data_dir, BRAND_FEED))


def clean_review_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each ranking record's gauges in array order, joined by `|`, with `?` if invalid."""
    gauges = fn.clean_review_gauges(F.col("reviewdetail"))["gauge"].cast(
        "array<string>"
    )
    listings_df = tables.read_listings(spark, data_dir, RANK_FEED)
    return listings_df.select(
        *RECORD_KEY, F.array_join(gauges, "|", "?").alias("gauges")
    )


def flatten_review_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ranking feed's flattened reviews with the raw name, timestamp and category."""
    listings_df = normalize.parse_reviews(
        tables.read_listings(spark, data_dir, RANK_FEED)
    )
    return children.flatten_review_details(listings_df)


def halve_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the staged products coalesced to half as many partitions."""
    return profile.halve_partitions(tables.read_staged(spark, data_dir))


def profile_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, partition count and schema of each raw and staged table."""
    table_names = [
        "snapshot_files",
        *tables.LISTING_TABLES.values(),
        *tables.STAGED_TABLES.values(),
    ]
    profiles = {
        name: profile.profile_input(tables.read_table(spark, data_dir, name))
        for name in table_names
    }
    return normalize.union_all(
        profile_df.select(F.lit(name).alias("table_name"), "*")
        for name, profile_df in profiles.items()
    )
