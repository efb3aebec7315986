"""Data quality checks for raw records: data loss and name collisions caused by cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.config import STAR_SHARE_FIELDS
from shelfline.functions import lenient_int, total_capacity
from shelfline.functions.capacity import sum_quantities
from shelfline.functions.numbers import remove_symbol
from shelfline.operators.normalize import clean_names

# Maps each numeric field to the symbol stripped from it before parsing.
NUMERIC_FIELDS = {
    "saleprice": ",",
    "originalprice": ",",
    "numofreviews": ",",
    **dict.fromkeys(STAR_SHARE_FIELDS, "%"),
}
OUTCOMES = ("missing", "unreadable", "truncated", "intact")


def count_cleaning_losses(records_df: DataFrame) -> DataFrame:
    """Count missing, unreadable, truncated and intact values per feed and numeric field."""
    field_structs = (
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).cast("string").alias("raw"),
            remove_symbol(F.col(name), symbol).alias("text"),
        )
        for name, symbol in NUMERIC_FIELDS.items()
    )
    outcome = (
        F.when(F.coalesce("raw", F.lit("")) == "", "missing")
        .when(lenient_int(F.col("text")).isNull(), "unreadable")
        .when(F.col("text").rlike(r"\.[0-9]*[1-9]"), "truncated")
        .otherwise("intact")
    )
    outcomes_df = records_df.select(
        "feed", F.inline(F.array(*field_structs))
    ).withColumn("outcome", outcome)
    counts = (F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES)
    return outcomes_df.groupBy("feed", "field").agg(*counts)


def find_name_collisions(records_df: DataFrame) -> DataFrame:
    """Find cleaned names that multiple distinct raw names in the same file map to."""
    cleaned_df = clean_names(records_df.withColumn("raw_name", F.col("goodsname")))
    name_counts_df = cleaned_df.groupBy("feed", "source_path", "goodsname").agg(
        F.count("*").alias("records"),
        F.count_distinct("raw_name").alias("raw_names"),
        F.count_distinct(F.when(F.col("link") != "", F.col("link"))).alias("links"),
        F.min("raw_name").alias("first_raw_name"),
    )
    return name_counts_df.filter(F.col("raw_names") > 1)


def find_unparsed_capacities(records_df: DataFrame) -> DataFrame:
    """Find capacity strings that contain a digit but parse to 0.

    `reason` is `option_cut` if the quantity lies outside the parsed option, else `no_amount`.
    """
    text = F.col("capacity_text")
    renamed_df = records_df.withColumnRenamed("capacity", "capacity_text")
    unparsed_df = renamed_df.filter(text.rlike("[0-9]") & (total_capacity(text) == 0))
    counts_df = unparsed_df.groupBy(text).agg(
        F.count("*").alias("records"), F.count_distinct("source_path").alias("files")
    )
    reason = F.when(sum_quantities(text) > 0, "option_cut").otherwise("no_amount")
    return counts_df.select(text, reason.alias("reason"), "records", "files")
