"""Streaming versions of the batch jobs for deduplication, cleaning and loading."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.config import CATEGORY_RULES, CategoryRule, FeedGroup, get_feed_names
from shelfline.functions.paths import file_name, run_dates
from shelfline.plans.cleaning import (
    clean_files,
    clean_pending_files,
    get_file_dates,
    find_pending_files,
)
from shelfline.plans.loading import load_feeds
from shelfline.schemas import feed_table
from shelfline.session import cached, get_shared_dir, new_work_dir
from shelfline.sinks.batches import BatchStore, build_partition_filter
from shelfline.sinks.layouts import DatedTables, matches_feed_groups
from shelfline.sinks.warehouse import Warehouse, create_tables
from shelfline.sources.raw import list_snapshots
from shelfline.storage import Storage
from shelfline.streaming.runner import start_foreach_batch, with_trigger

FIRST_DELIVERIES = "first_deliveries"
DEDUP_KEY = ("source_path", "goodsname", "createdat", "rank", "saleprice")


def start_file_ingestion(
    spark: SparkSession,
    root: str,
    groups: Sequence[FeedGroup],
    tables: DatedTables,
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Clean files as they arrive in the groups' directories, regardless of name, size or age.

    Spark's file source skips empty and hidden files and tracks every file name on the driver, so
    a rate source drives polling instead. On each trigger, the executors list the directories and
    check the `files` table for what is new. That table is the only state, so each file is stored
    exactly once across restarts. Files must appear atomically, as on an object store or by rename.
    """
    shared_dir = get_shared_dir(spark)

    def ingest_new_files(*_: object) -> None:
        with Storage(spark, shared_dir).scratch(shared_dir, "listing") as scratch_dir:
            listing = list_snapshots(spark, root, groups, scratch=scratch_dir)
            clean_pending_files(listing, tables, rules, files_per_batch=max_files)

    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = with_trigger(rate_df.writeStream.foreachBatch(ingest_new_files), interval)
    return writer.option("checkpointLocation", new_work_dir(spark, "ticks")).start()


def start_cleaning(
    files_df: DataFrame,
    tables: DatedTables,
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean a stream of whole files (`path`, `body`) into the product, flag and review tables.

    Files already ingested by a backfill or daily run are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        pending_files = find_pending_files(batch_df, tables, get_file_dates(batch_df))
        clean_files(pending_files, partial(tables.append, key=batch_key), rules)

    return start_foreach_batch(files_df, tables.store, process_batch, interval)


def start_loading(
    staged_df: DataFrame,
    kind: str,
    groups: Sequence[FeedGroup],
    warehouse: Warehouse,
    journal: BatchStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream of the given groups' staged rows to their feeds' warehouse tables.

    The batch key is used as the load ID, so retrying a partially loaded batch is idempotent.
    """
    feeds = get_feed_names(groups)
    create_tables(warehouse, [feed_table(feed, kind) for feed in feeds])

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        load_feeds(batch_df, kind, warehouse, journal, batch_key, feeds)

    return start_foreach_batch(
        staged_df.filter(matches_feed_groups(groups)), journal, process_batch, interval
    )


def start_dropping_redeliveries(
    records: DataFrame, store: BatchStore, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate raw records into `first_deliveries`, no matter how late duplicates arrive.

    Duplicates share a file name, so each batch reads only the partitions for its own file dates.
    """
    keys_df = records.select(*DEDUP_KEY)

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        file_date = run_dates(file_name(F.col("source_path")))
        with cached(
            batch_df.distinct().withColumn("file_date", file_date)
        ) as incoming_df:
            stored_df = store.read(
                FIRST_DELIVERIES,
                build_partition_filter(incoming_df, "file_date"),
                incoming_df.schema,
            )
            join_condition = [
                incoming_df[name].eqNullSafe(stored_df[name]) for name in DEDUP_KEY
            ]
            store.commit(
                {
                    FIRST_DELIVERIES: incoming_df.join(
                        stored_df, join_condition, "left_anti"
                    )
                },
                batch_key,
                ["file_date"],
            )

    return start_foreach_batch(keys_df, store, process_batch, interval)


def read_first_deliveries(store: BatchStore) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in DEDUP_KEY)
    return store.read(FIRST_DELIVERIES, schema=schema).select(*DEDUP_KEY)
