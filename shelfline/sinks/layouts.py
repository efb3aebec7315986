"""Two storage layouts for cleaned tables. The daily jobs support both.

Besides the three table kinds, both store a `files` table: one row per raw file with its record
count and, if it was rejected, the reason and its text. Both store unknown fields as typed columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.config import (
    CURATED_AREA,
    FEED_FOLDERS,
    TABLE_KINDS,
    PRODUCT_KIND,
    FeedGroup,
    get_feed_names,
    filter_groups_by_feed,
)
from shelfline.datatypes import FIELD
from shelfline.functions import paths
from shelfline.functions.times import timestamp_ntz_literal
from shelfline.operators.columns import add_missing_columns, column
from shelfline.operators.normalize import union_all
from shelfline.sinks.batches import NULL_PARTITION, BatchStore, PartitionFilter
from shelfline.sinks.drafts import PendingFileCommitter
from shelfline.sinks.parquet import write_pending_files
from shelfline.sinks.typed_fields import UnknownFields
from shelfline.sources.curated import scan_curated_for_date, scan_folders, stored_schema
from shelfline.sources.raw import format_run_date
from shelfline.storage import join_path

FILES_TABLE = "files"
FILES_SCHEMA = (
    "source_path string, feed string, source_group string, reason string, records int"
)
CURATED_DIR = "curated"


class Layout(Protocol):
    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append cleaned rows, deriving each row's destination from its `source_path`."""

    def read_day(
        self, kind: str, groups: Sequence[FeedGroup], run_date: str | dt.date
    ) -> DataFrame:
        """Read the groups' rows from files whose name contains the run date, adding `folder`."""

    def read_appends(self, kind: str) -> DataFrame:
        """Read all rows of a kind, with the columns `first_appends` uses to find duplicate runs."""


class DatedTables:
    """One table per kind, partitioned by `feed` and `file_date` and committed in atomic batches.

    Suited to large volumes: it writes a few large files and keeps the three tables consistent.
    The product schema evolves by adding a column for each new field and widening types as needed.
    A column's type reflects all of the field's raw values, regardless of ingestion order.
    """

    PARTITIONS = ("feed", "file_date")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = BatchStore(spark, root)

    @classmethod
    def in_lake(cls, spark: SparkSession, root: str) -> DatedTables:
        """Open the tables at their default location under the data lake root."""
        return cls(spark, join_path(root, CURATED_DIR))

    def append(self, tables: Mapping[str, DataFrame], key: str | None = None) -> None:
        """Append to all tables atomically. A batch whose `key` is already committed is skipped."""
        self.store.commit(self._completed(tables), key, self.PARTITIONS)

    def replace_day(
        self,
        tables: Mapping[str, DataFrame],
        feeds: Collection[str],
        run_date: str | dt.date,
    ) -> None:
        """Overwrite the feeds' rows from files whose name contains the run date."""
        partition_filter = self._day_filter(feeds, run_date)
        overwrite_filters = dict.fromkeys((*TABLE_KINDS, FILES_TABLE), partition_filter)
        self.store.commit(
            self._completed(tables), None, self.PARTITIONS, overwrite_filters
        )

    def read(self, kind: str) -> DataFrame:
        """Read all rows of a kind, using the merged schema of all batches."""
        return self._with_folder(
            self.store.read(kind, schema=self._empty_schema(kind)), kind
        )

    def read_known(self, kind: str) -> DataFrame:
        """Like `read`, but drop unknown fields, whose names could collide with a job's columns."""
        df = self.read(kind)
        return df.select(
            *(column(f.name) for f in df.schema if FIELD not in f.metadata)
        )

    def read_all(self) -> dict[str, DataFrame]:
        return {kind: self.read(kind) for kind in TABLE_KINDS}

    def read_day(
        self, kind: str, groups: Sequence[FeedGroup], run_date: str | dt.date
    ) -> DataFrame:
        partition_filter = self._day_filter(get_feed_names(groups), run_date)
        df = self.store.read(kind, partition_filter, self._empty_schema(kind))
        return self._with_folder(df.filter(matches_feed_groups(groups)), kind)

    def read_appends(self, kind: str) -> DataFrame:
        # Two files can share a stem, and therefore a folder name, without being a duplicate run.
        return self.read_known(kind).withColumn("folder", F.col("source_path"))

    def files(self, file_dates: Collection[str] | None = None) -> DataFrame:
        """Return the processed raw files, optionally only from the given `file_date` partitions."""
        return self.store.read(
            FILES_TABLE,
            lambda part: file_dates is None or part["file_date"] in file_dates,
            FILES_SCHEMA,
        )

    @staticmethod
    def _day_filter(feeds: Collection[str], run_date: str | dt.date) -> PartitionFilter:
        date = format_run_date(run_date)
        return (
            lambda partition: partition["feed"] in feeds
            and date in partition["file_date"]
        )

    def _completed(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Add partition and audit columns to all tables, and unknown-field columns to products."""
        if PRODUCT_KIND in tables:
            fields = UnknownFields.of(tables.get(FILES_TABLE))
            current_schema = self.store.schema(PRODUCT_KIND)
            tables = {
                **tables,
                PRODUCT_KIND: fields.as_table_columns(
                    tables[PRODUCT_KIND], current_schema
                ),
            }
        path = F.col("source_path")
        time_columns = {
            "file_date": paths.run_dates(paths.file_name(path)),
            "written_at": timestamp_ntz_literal(dt.datetime.now()),
        }
        lineage_columns = {
            "feed": paths.extract_feed(path),
            "source_group": paths.file_name(paths.directory_of(path)),
        }
        return {
            table: add_missing_columns(df, lineage_columns).withColumns(time_columns)
            for table, df in tables.items()
        }

    @staticmethod
    def _empty_schema(kind: str) -> StructType:
        schema = stored_schema(kind)
        for name in ("feed", "source_group", "source_path"):
            schema.add(name, "string")
        return schema.add("written_at", "timestamp_ntz")

    @staticmethod
    def _with_folder(rows: DataFrame, kind: str) -> DataFrame:
        return rows.withColumn(
            "folder", paths.build_snapshot_folder_name(F.col("source_path"), kind)
        )


class SnapshotFolders:
    """One Parquet folder per snapshot and kind, in a directory tree that mirrors the raw data.

    Use this layout when downstream consumers expect these folders. Rows from the raw directory
    `source_dir` are stored directly under `root`. Unknown field types are inferred per file.
    Folders from other writers can also be read, even if their column types vary between files.

    No rows are visible until all tables are written. If a run is interrupted during the commit,
    rerunning it or calling `drafts.resume` completes the commit without creating duplicates.
    """

    def __init__(self, spark: SparkSession, root: str, source_dir: str = ""):
        self.spark = spark
        self.root = root
        self.source_dir = source_dir
        self.drafts = PendingFileCommitter(spark, root)

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        fields = UnknownFields.of(tables.get(FILES_TABLE))
        self.drafts.publish(
            union_all(self._draft(*item, fields) for item in tables.items())
        )

    def read_day(
        self, kind: str, groups: Sequence[FeedGroup], run_date: str | dt.date
    ) -> DataFrame:
        return scan_curated_for_date(self.spark, self.root, groups, kind, run_date)

    def read_appends(self, kind: str) -> DataFrame:
        schema = stored_schema(kind).add("source_path", "string")
        pattern = f"{CURATED_AREA}/*/*/*_{kind}"
        df = scan_folders(self.spark, self.root, [pattern], schema, with_appends=True)
        _, area, group = (F.split("folder", "/")[level] for level in range(3))
        feed_cases = (
            F.when(area == folder, feed) for feed, folder in FEED_FOLDERS.items()
        )
        lineage_columns = {"feed": F.coalesce(*feed_cases, area), "source_group": group}
        return df.withColumns(
            {**lineage_columns, "folder": F.coalesce("source_path", "folder")}
        )

    def _draft(self, table: str, rows: DataFrame, fields: UnknownFields) -> DataFrame:
        if table == FILES_TABLE:
            area = (
                FILES_TABLE if self.source_dir else join_path(CURATED_AREA, FILES_TABLE)
            )
            folder = F.concat(
                F.lit(f"{area}/feed="), F.coalesce("feed", F.lit(NULL_PARTITION))
            )
            return write_pending_files(
                rows.hint("rebalance"), self.root, folder, reshape=_drop_feed_column
            )
        path = F.col("source_path")
        relative_path = (
            F.substr(path, F.lit(len(self.source_dir) + 2)) if self.source_dir else path
        )
        directory = F.nullif(
            paths.curated_directory(paths.directory_of(relative_path)), F.lit("")
        )
        folder = F.concat_ws(
            "/", directory, paths.build_snapshot_folder_name(path, table)
        )
        rows, reshape = (
            fields.as_file_columns(rows) if table == PRODUCT_KIND else (rows, None)
        )
        return write_pending_files(rows, self.root, folder, path, reshape)


def _drop_feed_column(rows: pa.RecordBatch) -> pa.RecordBatch:
    return rows.drop_columns(["feed"])


def matches_feed_groups(groups: Sequence[FeedGroup]) -> Column:
    """Build a predicate for rows whose `feed` and `source_group` match one of the groups."""
    predicate = F.lit(False)
    for feed in get_feed_names(groups):
        group_names = [group.name for group in filter_groups_by_feed(feed, groups)]
        predicate |= (F.col("feed") == feed) & F.col("source_group").isin(group_names)
    return predicate
