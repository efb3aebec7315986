"""Clean an entire data lake and record each file's outcome in an audit ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import CATEGORY_RULES, CategoryRule, FeedGroup
from shelfline.operators.snapshots import CORRUPT
from shelfline.plans.cleaning import clean_pending_files
from shelfline.plans.results import ROW_COUNT_COLUMNS, count_rows_by_kind
from shelfline.quality.files import skip_reason
from shelfline.sinks.batches import every_partition
from shelfline.sinks.layouts import DatedTables
from shelfline.sources.listing import ListingOptions, list_files
from shelfline.sources.raw import filter_files_by_group
from shelfline.storage import Storage

LEDGER = "ledger"
EMPTY, CLEANED = "empty", "cleaned"


def clean_and_audit_lake(
    spark: SparkSession,
    root: str,
    groups: Sequence[FeedGroup],
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
    tables: DatedTables | None = None,
    skipped: Sequence[str] = (),
) -> DataFrame:
    """Clean the groups' unprocessed dated files, then write and return the ledger.

    A single recursive listing finds every file under `root`, regardless of name or size, excluding
    the output tables' directory and the `skipped` directories. The ledger is overwritten on each
    run, so the job is safe to rerun or interrupt.
    """
    tables = tables or DatedTables.in_lake(spark, root)
    tables_dir = tables.store.root.removeprefix(
        f"{Storage(spark, root).qualified(root).rstrip('/')}/"
    )
    listing = list_files(
        spark,
        root,
        search=ListingOptions(work_files=True, skipped=(tables_dir, *skipped)),
    )
    eligible_files = filter_files_by_group(
        listing.files.filter(skip_reason(groups).isNull()), groups
    )
    clean_pending_files(listing.narrowed(eligible_files), tables, rules)
    ledger = {LEDGER: build_file_ledger(listing.files, groups, tables)}
    tables.store.commit(ledger, replace={LEDGER: every_partition})
    return tables.store.read(LEDGER)


def build_file_ledger(
    files: DataFrame, groups: Sequence[FeedGroup], tables: DatedTables
) -> DataFrame:
    """Return each listed file's `outcome`, `records` count and row count in each output table.

    The outcome is `unlisted_directory` or `no_date` for skipped files, and `empty`, `corrupt` or
    `cleaned` for processed files. Row counts come from the stored tables, and `dropped` is the
    number of records that produced no product row.
    """
    row_counts = count_rows_by_kind(tables.read_all(), ["source_path"])
    processed_files = (
        tables.files()
        .groupBy("source_path")
        .agg(
            F.sum("records").alias("records"),
            F.bool_and(F.col("reason").eqNullSafe(CORRUPT)).alias("corrupt"),
        )
    )
    file_stats = processed_files.join(
        row_counts, "source_path", "left"
    ).withColumnRenamed("source_path", "path")
    outcome = (
        F.when(F.col("corrupt").isNull(), skip_reason(groups))
        .when(F.col("bytes") == 0, EMPTY)
        .when(F.col("corrupt"), CORRUPT)
        .otherwise(CLEANED)
    )
    entries = files.join(file_stats, "path", "left").fillna(
        0, ["records", *ROW_COUNT_COLUMNS.values()]
    )
    return entries.select(
        "path",
        "bytes",
        outcome.alias("outcome"),
        "records",
        (F.col("records") - F.col("product_rows")).alias("dropped"),
        *ROW_COUNT_COLUMNS.values(),
    )
