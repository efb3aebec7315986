"""Daily brand summary, updated incrementally with each batch instead of being recomputed."""

from __future__ import annotations

import datetime as dt
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.times import timestamp_ntz_literal
from shelfline.operators.sequences import filter_dated_rows
from shelfline.sinks.batches import BatchStore

SUMMARY_TABLE = "brand_summary"
KEY_COLUMNS = ["feed", "brand", "day"]
SUM_COLUMNS = ["row_count", "soldout_rows", "priced_rows", "price_sum"]


def aggregate_brand_summary(products: DataFrame) -> DataFrame:
    """Compute mergeable row counts and price aggregates per feed, brand and day."""
    price = F.when(F.col("saleprice") > 0, F.col("saleprice"))
    with_brand = filter_dated_rows(products).withColumn(
        "brand", F.coalesce(F.trim("brandname"), F.lit(""))
    )
    return with_brand.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("issoldout") != 0).alias("soldout_rows"),
        F.count(price).alias("priced_rows"),
        F.coalesce(F.sum(price), F.lit(0)).alias("price_sum"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def _merge_summaries(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return (
        stored.unionByName(batch)
        .groupBy(*KEY_COLUMNS)
        .agg(
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def apply_batch(store: BatchStore, batch_key: str, products: DataFrame) -> bool:
    """Merge new rows into their day partitions. Return False if the batch was already applied."""
    return store.merge(
        SUMMARY_TABLE,
        aggregate_brand_summary(products),
        "day",
        _merge_summaries,
        batch_key,
    )


def backfill_summary(
    store: BatchStore, products: DataFrame, num_batches: int = 3
) -> DataFrame:
    """Backfill an empty summary from a fixed history in equal `written_at` intervals and return it.

    If interrupted, a rerun skips the intervals that were already applied.
    """
    min_written_at, max_written_at = products.agg(
        F.min("written_at"), F.max("written_at")
    ).first()
    if min_written_at is not None:
        interval = (max_written_at - min_written_at) / num_batches + dt.timedelta(
            seconds=1
        )
        written_at = F.col("written_at")
        for start, end in pairwise(
            min_written_at + interval * i for i in range(num_batches + 1)
        ):
            batch = products.filter(
                (written_at >= timestamp_ntz_literal(start))
                & (written_at < timestamp_ntz_literal(end))
            )
            apply_batch(store, f"{start:%Y%m%dT%H%M%S}-{end:%Y%m%dT%H%M%S}", batch)
    return store.read(SUMMARY_TABLE, schema=aggregate_brand_summary(products).schema)
