"""Tables updated on every micro-batch: hourly record volume and each product's current rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.analytics.facts import filter_ranked_rows
from shelfline.functions import strict_timestamp
from shelfline.functions.times import epoch_seconds
from shelfline.operators.columns import with_column_no_pushdown
from shelfline.sinks.batches import BatchStore
from shelfline.streaming.runner import start_foreach_batch

HOURLY_VOLUME = "hourly_volume"
HOURLY_VOLUME_SCHEMA = (
    "feed string, hour_start timestamp_ntz, records bigint, late_records bigint, no_price bigint, "
    "last_landed timestamp_ntz"
)
RANK_BOARD = "rank_board"
RANK_BOARD_SCHEMA = (
    "source_group string, goodsname string, last_seen timestamp_ntz, rank int, saleprice int, "
    "best_rank int, best_at timestamp_ntz"
)


def start_hourly_volume(
    records: DataFrame, store: BatchStore, interval: str | None = None
) -> StreamingQuery:
    """Count total, late and missing-price raw records per feed and capture hour.

    No watermark is set, so late records are always counted. State is one small row per feed and
    hour.
    """
    captured_at = F.col("captured")
    timestamped_df = with_column_no_pushdown(
        records, "captured", strict_timestamp(F.col("createdat"))
    )
    hour = F.concat(F.substring("createdat", 1, 13), F.lit(":00:00")).try_cast(
        "timestamp_ntz"
    )
    counts_df = (
        timestamped_df.filter(captured_at.isNotNull())
        .groupBy("feed", hour.alias("hour_start"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(
                F.col("landed_at") > captured_at + F.expr("INTERVAL 1 HOUR")
            ).alias("late_records"),
            F.count_if(F.coalesce("saleprice", F.lit("")) == "").alias("no_price"),
            F.max("landed_at").alias("last_landed"),
        )
        .withColumn("month", F.trunc(F.col("hour_start").cast("date"), "month"))
    )

    def upsert(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return stored_df.join(
            updates_df, ["feed", "hour_start"], "left_anti"
        ).unionByName(updates_df)

    def process_batch(updates_df: DataFrame, batch_key: str) -> None:
        store.merge(HOURLY_VOLUME, updates_df, "month", upsert, batch_key)

    return start_foreach_batch(counts_df, store, process_batch, interval, stateful=True)


def read_hourly_volume(store: BatchStore) -> DataFrame:
    return store.read(HOURLY_VOLUME, schema=HOURLY_VOLUME_SCHEMA).drop("month")


def _merge_board_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one row per source group and product, ignoring order and duplicates."""
    newest_first = F.struct(
        -epoch_seconds(F.col("last_seen")), "rank", "saleprice", "last_seen"
    )
    board_df = entries.groupBy("source_group", "goodsname").agg(
        F.min(newest_first).alias("latest"),
        F.min(F.struct("best_rank", "best_at")).alias("best"),
    )
    latest_columns = ("latest.last_seen", "latest.rank", "latest.saleprice")
    return board_df.select("source_group", "goodsname", *latest_columns, "best.*")


def start_rank_board(
    products: DataFrame, store: BatchStore, interval: str | None = None
) -> StreamingQuery:
    """Track each product's latest and best rank per category. Late rows never replace newer ones.

    Each batch appends one entry per product without reading existing data. `read_rank_board`
    merges the entries on read, and they are compacted every few batches.
    """
    entries_df = filter_ranked_rows(products).select(
        "source_group",
        "goodsname",
        F.col("createdat").alias("last_seen"),
        "rank",
        "saleprice",
        F.col("rank").alias("best_rank"),
        F.col("createdat").alias("best_at"),
    )

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        store.commit({RANK_BOARD: _merge_board_entries(batch_df)}, batch_key)
        store.tidy(RANK_BOARD, fold=_merge_board_entries)

    return start_foreach_batch(entries_df, store, process_batch, interval)


def read_rank_board(store: BatchStore) -> DataFrame:
    return _merge_board_entries(store.read(RANK_BOARD, schema=RANK_BOARD_SCHEMA))
