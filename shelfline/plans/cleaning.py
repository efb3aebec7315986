"""Cleaning jobs. Each job lists and reads its raw files once, regardless of the file count."""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import (
    CATEGORY_RULES,
    CURATED_AREA,
    RAW_AREA,
    CategoryRule,
    FeedGroup,
    filter_groups_by_feed,
)
from shelfline.functions.paths import (
    directory_of,
    extract_feed,
    file_name,
    name_date,
    run_dates,
)
from shelfline.operators import snapshots
from shelfline.operators.normalize import Tables, normalize_feeds, normalize_snapshots
from shelfline.session import cached, collect_bounded, small_arrow_batches
from shelfline.sinks.batches import MAX_PARTITIONS
from shelfline.sinks.layouts import FILES_TABLE, DatedTables, Layout, SnapshotFolders
from shelfline.sources import raw
from shelfline.sources.listing import FileListing
from shelfline.storage import Storage, escape_glob

log = logging.getLogger(__name__)

MAX_RECORDS_PER_TASK = 100_000
DATES_PER_BATCH = 7


@dataclass(frozen=True)
class CleaningReport:
    """Input counts for a run. `records` is counted before filtering; see `files` table for details."""

    files: int = 0
    records: int = 0
    corrupt_files: int = 0
    nameless_files: int = 0

    def __add__(self, other: CleaningReport) -> CleaningReport:
        return CleaningReport(*(a + b for a, b in zip(astuple(self), astuple(other))))


def clean_files(
    files: DataFrame,
    store: Callable[[Tables], None],
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
) -> CleaningReport:
    """Clean whole files (`path`, `body`) and pass the three cleaned tables and `files` to `store`.

    Unusable files are quarantined in the `files` table and do not block other files. Any number of
    unknown fields is supported: types are inferred per file, and both layouts store them as columns.
    """
    with small_arrow_batches(files.sparkSession), cached(
        snapshots.explode_file_records(files)
    ) as exploded:
        file_summary = snapshots.summarize_files(exploded)
        max_file_records, *counts = file_summary.agg(
            F.coalesce(F.max("records"), F.lit(0)),
            F.count("*"),
            F.coalesce(F.sum("records"), F.lit(0)),
            F.count_if(F.col("reason") == snapshots.CORRUPT),
            F.count_if(F.col("reason") == snapshots.NO_NAMES),
        ).first()
        report = CleaningReport(*counts)
        records = snapshots.select_records(exploded)
        if max_file_records > MAX_RECORDS_PER_TASK:
            # A JSON file must be parsed by one task; rebalance to clean and write it in parallel.
            records = records.hint("rebalance", "source_path", "record_id")
        tables = normalize_snapshots(records, rules)
        store({**tables, FILES_TABLE: file_summary})
    level = (
        logging.WARNING
        if report.corrupt_files or report.nameless_files
        else logging.INFO
    )
    log.log(level, "%s", report)
    return report


def clean_snapshot_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
) -> CleaningReport:
    """Clean a snapshot file or directory tree into `pp_<stem>_<kind>` folders in `output_dir`.

    Input subdirectories are mirrored, with a leading `raw_data` replaced by `preprocessed_data`.
    Category rules match the path starting at `raw_data`, or otherwise relative to the input folder,
    so a bucket or home directory name cannot trigger a rule.
    """
    storage = Storage(spark, input_path)
    path = storage.qualified(input_path)
    directory = path if storage.is_directory(path) else path.rpartition("/")[0]
    raw_area_match = re.fullmatch(rf"(.*)/({RAW_AREA}(?:/.*)?)", directory)
    root, source_dir = raw_area_match.groups() if raw_area_match else (directory, "")
    # Skip the curated area because the input and output may both be the lake root.
    files = raw.scan_files(
        spark, f"{root}/", [escape_glob(path)], skipped=[CURATED_AREA]
    )
    layout = SnapshotFolders(spark, output_dir, source_dir)
    source_group = file_name(directory_of(F.col("path")))
    tagged_files = files.withColumns(
        {"feed": extract_feed(F.col("path")), "source_group": source_group}
    )
    return clean_files(tagged_files, layout.append, rules)


def run_daily_cleaning(
    spark: SparkSession,
    root: str,
    feed: str,
    run_date: str | dt.date,
    groups: Sequence[FeedGroup],
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
    layout: Layout | None = None,
) -> CleaningReport:
    """Clean a feed's files for one date and append the result, by default to `DatedTables`.

    Not idempotent: a rerun duplicates the day's rows. Use `reclean_day` for safe reruns.
    """
    files = raw.scan_snapshots_for_date(
        spark, root, filter_groups_by_feed(feed, groups), run_date
    )
    layout = layout or DatedTables.in_lake(spark, root)
    return clean_files(files, layout.append, rules)


def clean_all_dates(
    spark: SparkSession,
    root: str,
    groups: Sequence[FeedGroup],
    layout: Layout,
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
    dates_per_batch: int | None = None,
) -> CleaningReport:
    """Clean and append all of the groups' dated files, including late arrivals; skip undated ones.

    All dates are read in one scan, or in sequential batches if `dates_per_batch` is set. Unlike
    `backfill_cleaning`, this supports both layouts but does not skip already processed files.
    """
    listing = raw.list_snapshots(spark, root, groups)
    file_date = name_date(file_name(F.col("path")))
    batch_filters = [file_date.isNotNull()]
    if dates_per_batch:
        distinct_dates = (
            listing.files.select(file_date.cast("string")).dropna().distinct()
        )
        dates = sorted(
            date
            for (date,) in collect_bounded(distinct_dates, "file dates", MAX_PARTITIONS)
        )
        batch_filters = [
            file_date.cast("string").isin(*batch_dates)
            for batch_dates in batched(dates, dates_per_batch)
        ]
    scans = (
        listing.narrowed(listing.files.filter(batch_filter)).read()
        for batch_filter in batch_filters
    )
    return sum(
        (clean_files(files, layout.append, rules) for files in scans), CleaningReport()
    )


def reclean_day(
    spark: SparkSession,
    root: str,
    feed: str,
    run_date: str | dt.date,
    groups: Sequence[FeedGroup],
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
    tables: DatedTables | None = None,
) -> CleaningReport:
    """Reprocess a feed's files for one date, overwriting all its stored rows for that date."""
    files = raw.scan_snapshots_for_date(
        spark, root, filter_groups_by_feed(feed, groups), run_date
    )
    tables = tables or DatedTables.in_lake(spark, root)
    return clean_files(
        files, partial(tables.replace_day, feeds=[feed], run_date=run_date), rules
    )


def backfill_cleaning(
    spark: SparkSession,
    root: str,
    groups: Sequence[FeedGroup],
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
    tables: DatedTables | None = None,
    dates_per_batch: int = DATES_PER_BATCH,
) -> CleaningReport:
    """Clean all of the groups' unprocessed files in batches of dates.

    Each batch commits its rows and its file list atomically, so the job can be interrupted and
    restarted at any point. It loses at most the in-progress batch and never writes a file twice.
    """
    tables = tables or DatedTables.in_lake(spark, root)
    return clean_pending_files(
        raw.list_snapshots(spark, root, groups), tables, rules, dates_per_batch
    )


def clean_pending_files(
    listing: FileListing,
    tables: DatedTables,
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
    dates_per_batch: int = DATES_PER_BATCH,
    files_per_batch: int | None = None,
) -> CleaningReport:
    """Clean the listed files that are not yet in `tables`, without opening any other files.

    Each batch covers at most `dates_per_batch` dates and, if set, about `files_per_batch` files.
    """
    report = CleaningReport()
    for dates in batched(
        get_file_dates(find_pending_files(listing.files, tables)), dates_per_batch
    ):
        files_for_dates = listing.files.filter(_file_date().isin(*dates))
        pending = listing.narrowed(find_pending_files(files_for_dates, tables, dates))
        num_batches = ceil(pending.count / files_per_batch) if files_per_batch else 1
        for batch_index in range(num_batches):
            files = pending.read().filter(
                F.pmod(F.xxhash64("path"), num_batches) == batch_index
            )
            report += clean_files(files, tables.append, rules)
    return report


def _file_date() -> Column:
    return run_dates(file_name(F.col("path")))


def get_file_dates(files: DataFrame) -> list[str]:
    """Return the sorted `file_date` partition values of the files, reading only their paths."""
    dates = collect_bounded(
        files.select(_file_date()).distinct(), "file dates", MAX_PARTITIONS
    )
    return sorted(date for (date,) in dates)


def find_pending_files(
    files: DataFrame, tables: DatedTables, dates: Sequence[str] | None = None
) -> DataFrame:
    """Return the files not yet recorded in `tables`. Pass their `dates` to prune partitions."""
    processed = tables.files(dates).select(F.col("source_path").alias("path"))
    return files.join(processed, "path", "left_anti")


def clean_listings(
    feeds: Iterable[DataFrame],
    tables: DatedTables,
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
) -> None:
    """Clean raw records already extracted from their files and append them to `tables`."""
    tables.append(normalize_feeds(feeds, rules))


def reclean_listings_of_day(
    feeds: dict[str, DataFrame],
    tables: DatedTables,
    run_date: str | dt.date,
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
) -> None:
    """Reprocess records whose file name contains `run_date` and overwrite their stored rows.

    All three tables are updated atomically. The operation is idempotent and leaves other dates
    unchanged.
    """
    matches_run_date = file_name(F.col("source_path")).contains(
        raw.format_run_date(run_date)
    )
    cleaned = normalize_feeds(
        (records.filter(matches_run_date) for records in feeds.values()), rules
    )
    tables.replace_day(cleaned, list(feeds), run_date)


def quarantine_files(files: DataFrame, path: str) -> DataFrame:
    """Append unusable files, with their reason and body, to the table at `path` and return it."""
    unusable = snapshots.get_unusable_files(files)
    unusable.write.mode("append").parquet(path)
    return files.sparkSession.read.schema(unusable.schema).parquet(path)
