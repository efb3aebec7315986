"""Flatten cleaned records into the flag and review child tables.

Each child row references its product by `goodsname` and `createdat` and keeps the lineage columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfline.config import LINEAGE_COLUMNS
from shelfline.functions.reviews import CLEAN_REVIEWS_SCHEMA
from shelfline.operators.columns import (
    add_missing_columns,
    get_column_types,
    existing_columns,
)


def _parent_columns(df: DataFrame) -> list[str]:
    return [*existing_columns(df, LINEAGE_COLUMNS), "goodsname", "createdat"]


def _explode_flag_labels(df: DataFrame, labels: Column) -> DataFrame:
    return df.select(*_parent_columns(df), F.explode(labels).alias("flagname"))


def explode_flag_array(df: DataFrame) -> DataFrame:
    """Explode the `flaglist` array into one row per element, keeping duplicates and nulls."""
    return _explode_flag_labels(df, F.col("flaglist").cast("array<string>"))


def explode_flag_csv(df: DataFrame) -> DataFrame:
    """Split `flaglist` on commas into one row per untrimmed value; '' yields one empty label."""
    return _explode_flag_labels(df, F.split(F.col("flaglist").cast("string"), ","))


def explode_flags(df: DataFrame) -> DataFrame:
    """Build the flag table from an array or CSV `flaglist`; it is empty if the column is missing."""
    df = add_missing_columns(df, {"flaglist": F.lit(None).cast("array<string>")})
    is_array = isinstance(get_column_types(df)["flaglist"], ArrayType)
    return explode_flag_array(df) if is_array else explode_flag_csv(df)


def flatten_review_details(df: DataFrame) -> DataFrame:
    """Return one row per cleaned review item, with its product's category. Nulls are not filled."""
    df = add_missing_columns(
        df,
        {
            "reviewdetail": F.array().cast(CLEAN_REVIEWS_SCHEMA),
            "category": F.lit(None).cast("string"),
        },
    )
    parent_cols = _parent_columns(df)
    # The coalesce keeps Catalyst from adding a size filter, which would clean every array twice.
    reviews = F.coalesce("reviewdetail", F.array().cast(CLEAN_REVIEWS_SCHEMA))
    exploded_df = df.select(*parent_cols, "category", F.inline(reviews))
    return exploded_df.select(*parent_cols, "type", "value", "gauge", "category")
