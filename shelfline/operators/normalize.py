"""Cleaning pipeline that turns raw listing records into product, flag and review tables.

Every step operates on a single record, so the pipeline needs no shuffle or Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfline.config import (
    BRAND_FEED,
    CATEGORY_RULES,
    FLAG_KIND,
    TABLE_KINDS,
    KNOWN_FIELDS,
    LINEAGE_COLUMNS,
    PRODUCT_KIND,
    REQUIRED_FIELDS,
    REVIEW_KIND,
    STAR_SHARE_FIELDS,
    CategoryRule,
)
from shelfline.functions import (
    clean_name,
    clean_review_gauges,
    coerce_rating,
    fallback_original_price,
    file_name,
    parse_percent,
    parse_price,
    restamp_created_at,
    snapshot_time,
    total_capacity,
)
from shelfline.functions.json import parse_review_items
from shelfline.functions.reviews import RAW_REVIEWS_SCHEMA
from shelfline.operators import columns as steps
from shelfline.operators.categories import assign_categories
from shelfline.operators.children import explode_flags, flatten_review_details
from shelfline.operators.columns import (
    applied,
    get_column_types,
    existing_columns,
    get_review_fields,
    with_column_no_pushdown,
)

Tables = dict[str, DataFrame]


def unify_fields(raw: DataFrame) -> DataFrame:
    """Standardize known field names and drop unwanted fields. Unknown fields are preserved."""
    known_names = {
        name: name.lower() for name in raw.columns if name.lower() in KNOWN_FIELDS
    }
    renamed_df = raw.withColumnsRenamed(
        {old: new for old, new in known_names.items() if old != new}
    )
    return steps.rename_aliases(steps.drop_unwanted_columns(renamed_df))


def clean_names(frame: DataFrame) -> DataFrame:
    """Clean `goodsname` and drop records whose cleaned name is blank."""
    cleaned_df = with_column_no_pushdown(
        frame, "goodsname", applied(clean_name, "goodsname")
    )
    return steps.drop_blank_names(cleaned_df)


def restamp(frame: DataFrame) -> DataFrame:
    """Set the time of day in `createdat` from the record's source file name."""
    with_time_df = frame.withColumn(
        "_time", snapshot_time(file_name(F.col("source_path")))
    )
    created_at = restamp_created_at(F.col("createdat"), F.col("_time"))
    return with_time_df.withColumn("createdat", created_at).drop("_time")


def parse_prices(frame: DataFrame) -> DataFrame:
    """Parse both prices as integers (0 if invalid). A missing list price becomes the sale price."""
    parsed_df = frame.withColumn(
        "saleprice", F.coalesce(applied(parse_price, "saleprice"), F.lit(0))
    )
    original_price = fallback_original_price(
        applied(parse_price, "originalprice"), F.col("saleprice")
    )
    return parsed_df.withColumn("originalprice", original_price)


def parse_capacity(frame: DataFrame) -> DataFrame:
    """Replace the `capacity` string with the total size, if the column exists."""
    capacity_exprs = {
        name: applied(total_capacity, name)
        for name in existing_columns(frame, ["capacity"])
    }
    return frame.withColumns(capacity_exprs)


def parse_counts_and_ratings(frame: DataFrame) -> DataFrame:
    """Parse the mean rating, and the indicators, rank, review count and star shares (0 if invalid).

    Brand listings are unranked, so a missing rank stays null for that feed only.
    """
    share_exprs = {
        name: applied(parse_percent, name)
        for name in existing_columns(frame, STAR_SHARE_FIELDS)
    }
    rating_exprs = {
        name: applied(coerce_rating, name)
        for name in existing_columns(frame, ["avgreview"])
    }
    parsed_df = steps.encode_indicators(
        frame.withColumns({**share_exprs, **rating_exprs})
    )
    if len(existing_columns(frame, ["feed", "rank"])) < 2:
        return steps.coerce_int_columns(parsed_df)
    is_unranked = F.col("feed").eqNullSafe(BRAND_FEED) & F.col("rank").isNull()
    coerced_df = steps.coerce_int_columns(
        parsed_df.withColumn("_unranked", is_unranked)
    )
    return coerced_df.withColumn(
        "rank", F.when(~F.col("_unranked"), F.col("rank"))
    ).drop("_unranked")


def parse_reviews(frame: DataFrame) -> DataFrame:
    """Clean `reviewdetail`, which may be an array of structs or a JSON string."""
    data_type = get_column_types(frame).get("reviewdetail")
    if data_type is None:
        return frame
    review_fields = get_review_fields(data_type)
    if review_fields is not None:
        cleaned_reviews = applied(
            clean_review_gauges, "reviewdetail", tuple(review_fields)
        )
    elif isinstance(data_type, StringType):
        cleaned_reviews = clean_review_gauges(parse_review_items(F.col("reviewdetail")))
    else:
        # Schema inference yields array<string> when every review array in a file is empty.
        cleaned_reviews = clean_review_gauges(F.array().cast(RAW_REVIEWS_SCHEMA))
    return frame.withColumn("reviewdetail", cleaned_reviews)


def clean_records(
    raw: DataFrame, rules: Sequence[CategoryRule] = CATEGORY_RULES
) -> DataFrame:
    """Apply the cleaning steps shared by all three tables.

    `raw` must contain the required fields and `source_path`.
    """
    steps.require_columns(raw, (*REQUIRED_FIELDS, "source_path"))
    return (
        raw.transform(unify_fields)
        .transform(clean_names)
        .transform(restamp)
        .transform(assign_categories, rules)
    )


def product_table(records: DataFrame) -> DataFrame:
    """Build one typed row per cleaned record, filling null strings with '' and integers with 0."""
    return (
        records.transform(steps.project_product)
        .transform(parse_capacity)
        .transform(parse_prices)
        .transform(parse_counts_and_ratings)
        .transform(steps.add_missing_columns)
        .transform(steps.fill_nulls_by_type, skip=(*LINEAGE_COLUMNS, "rank"))
    )


def flag_table(records: DataFrame) -> DataFrame:
    """Build one row per cleaned record and promotion label."""
    return explode_flags(records)


def review_table(records: DataFrame) -> DataFrame:
    """Build one row per cleaned record and review aspect."""
    return flatten_review_details(parse_reviews(records))


TABLE_BUILDERS = {
    PRODUCT_KIND: product_table,
    FLAG_KIND: flag_table,
    REVIEW_KIND: review_table,
}


def normalize_snapshots(
    raw: DataFrame,
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
    kinds: Iterable[str] = TABLE_KINDS,
) -> Tables:
    """Clean raw records and split them into product, flag and review tables, keyed by kind."""
    cleaned_df = clean_records(raw, rules)
    return {kind: TABLE_BUILDERS[kind](cleaned_df) for kind in kinds}


def normalize_feeds(
    feeds: Iterable[DataFrame],
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
    kinds: Sequence[str] = TABLE_KINDS,
) -> Tables:
    """Clean feeds with differing raw schemas and union their tables by column name."""
    feed_tables: list[Mapping[str, DataFrame]] = [
        normalize_snapshots(df, rules, kinds) for df in feeds
    ]
    return {kind: union_all(tables[kind] for tables in feed_tables) for kind in kinds}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_table_kinds(
    tables: Mapping[str, DataFrame], *columns: str | Column
) -> DataFrame:
    """Union the given columns of several tables, tagging each row with its source table's `kind`."""
    return union_all(
        df.select(F.lit(kind).alias("kind"), *columns) for kind, df in tables.items()
    )
