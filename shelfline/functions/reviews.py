"""Cleaning of review summaries, which hold each aspect's top answer and its share of reviews."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.numbers import strict_int, remove_symbol

REVIEW_FIELDS = ("type", "value", "gauge")
RAW_REVIEWS_SCHEMA = "array<struct<type:string,value:string,gauge:string>>"
CLEAN_REVIEWS_SCHEMA = "array<struct<gauge:int,type:string,value:string>>"


def clean_review_gauges(
    reviews: Column, fields: Collection[str] = REVIEW_FIELDS
) -> Column:
    """Parse each item's `gauge` as an integer: `72%` is 72; `72.5%` and invalid values are null.

    Null items are dropped and a null array becomes an empty array. `fields` lists the fields
    present in the input schema; the others are set to null.
    """

    def clean_item(item: Column) -> Column:
        aspect, answer, gauge = (
            (item[name] if name in fields else F.lit(None)).cast("string")
            for name in REVIEW_FIELDS
        )
        gauge = strict_int(remove_symbol(gauge, "%"))
        return F.struct(
            gauge.alias("gauge"), aspect.alias("type"), answer.alias("value")
        )

    return F.coalesce(
        F.transform(F.array_compact(reviews), clean_item),
        F.array().cast(CLEAN_REVIEWS_SCHEMA),
    )
