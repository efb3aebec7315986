"""Parquet tables with atomic, multi-table batch commits.

A job writes each batch to its own directories, then publishes it with a single commit log entry:

    <root>/<table>/batch=<id>-<schema id>/<partition>=<value>/part-*.parquet
    <root>/_log/

Readers see only published directories. A job that fails between writes therefore exposes no partial
data, retries are deduplicated by batch key, and replacing a partition never overwrites a file.

Schema evolution is supported: a batch may add columns or change types. The table schema is the union
of all columns, with types widened to fit every batch, and older files are converted on read.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from shelfline.operators.evolution import (
    group_by_compatible_types,
    align_to_schema,
    merge_schemas,
)
from shelfline.operators.normalize import union_all
from shelfline.session import cached, collect_bounded, new_id, run_concurrently
from shelfline.sinks.commit_log import CommitLog
from shelfline.storage import Storage, escape_glob, join_path

PartitionFilter = Callable[[Mapping[str, str]], bool]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_PARTITIONS = 100_000
MAX_LOOSE_BATCHES = 16


def every_partition(_: Mapping[str, str]) -> bool:
    return True


def parse_partition_values(folder: str) -> dict[str, str]:
    """Parse a relative partition path like `batch=1/feed=pb`. Null and empty values become ''."""
    pairs = (segment.split("=", 1) for segment in folder.split("/"))
    return {
        name: "" if value == NULL_PARTITION else unquote(value) for name, value in pairs
    }


def build_partition_filter(df: DataFrame, column: str) -> PartitionFilter:
    """Return a filter matching the partitions whose `column` value occurs in `df`."""
    values_df = df.select(
        F.coalesce(F.col(column).cast("string"), F.lit(""))
    ).distinct()
    values = {
        value
        for (value,) in collect_bounded(
            values_df, f"values of {column}", MAX_PARTITIONS
        )
    }
    return lambda partition: partition[column] in values


class BatchStore:
    """Tables under one root. Appends may run concurrently; replacing requires a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._storage = Storage(spark, root)
        self.root = self._storage.qualified(root)
        self._log = CommitLog(self._storage, join_path(self.root, "_log"))

    def has(self, key: str) -> bool:
        """Return whether a batch was published under this key."""
        return self._log.has(key)

    def keys(self) -> list[str]:
        return self._log.keys()

    def commit(
        self,
        tables: Mapping[str, DataFrame],
        key: str | None = None,
        partition_by: Sequence[str] = (),
        replace: Mapping[str, PartitionFilter] | None = None,
    ) -> bool:
        """Atomically add rows to several tables, unless `key` is already published.

        Each table is partitioned by the `partition_by` columns it contains. `replace` selects, per
        table, the existing partitions that the new rows replace. Returns whether anything was
        published.
        """
        return self.publish(self.prepare(tables, key, partition_by, replace))

    def prepare(
        self,
        tables: Mapping[str, DataFrame],
        key: str | None = None,
        partition_by: Sequence[str] = (),
        replace: Mapping[str, PartitionFilter] | None = None,
        rebalance: bool = True,
    ) -> dict | None:
        """Run the first phase of `commit`: write the rows without making them visible to readers.

        Returns the log entry to `publish`, or None if `key` is already published. `rebalance`
        triggers a full shuffle and can be disabled if the input partitions are evenly sized.
        """
        key = key or new_id()
        if self.has(key):
            return None
        retired = {
            table: self.folders(table, where)
            for table, where in (replace or {}).items()
        }
        batch_id, writes, fields = new_id(), [], {}
        for table, df in tables.items():
            schema = df.schema.toNullable()
            schema_id = hashlib.sha1(schema.json().encode()).hexdigest()[:12]
            fields[table] = {schema_id: schema.jsonValue()["fields"]}
            folder = f"batch={batch_id}-{schema_id}"
            partition_cols = [name for name in partition_by if name in df.columns]
            # Rebalancing coalesces small partitions and splits skewed ones, for evenly sized files.
            output_df = df.hint("rebalance", *partition_cols) if rebalance else df
            writes.append(partial(self.write, table, folder, output_df, partition_cols))
        return {
            "key": key,
            "added": dict(zip(tables, run_concurrently(self.spark, writes))),
            "retired": retired,
            "fields": fields,
        }

    def publish(self, entry: dict | None) -> bool:
        """Publish a prepared batch unless its key already exists. Return whether it was published."""
        return entry is not None and self._log.append(entry)

    def merge(
        self,
        table: str,
        changes_df: DataFrame,
        partition_col: str,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        key: str | None = None,
    ) -> bool:
        """Replace the partitions affected by `changes_df` with `combine(existing rows, changes_df)`.

        Other partitions are neither read nor written. This is a no-op if `key` is already published.
        """
        if key and self.has(key):
            return False
        with cached(changes_df):
            is_affected = build_partition_filter(changes_df, partition_col)
            merged_df = combine(
                self.read(table, is_affected, changes_df.schema), changes_df
            )
            return self.commit(
                {table: merged_df}, key, [partition_col], {table: is_affected}
            )

    def compact(
        self,
        table: str,
        partition_by: Sequence[str] = (),
        where: PartitionFilter = every_partition,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the small batches in the selected partitions into a single batch.

        The new files use the table's current types. `fold` may merge rows that would otherwise be
        merged on read. Batches appended concurrently are left unchanged.
        """
        batch_ids = {
            parse_partition_values(folder)["batch"]
            for folder in self.folders(table, where)
        }

        def is_selected(partition: Mapping[str, str]) -> bool:
            return partition["batch"] in batch_ids and where(partition)

        self.commit(
            {table: fold(self.read(table, is_selected))},
            None,
            partition_by,
            {table: is_selected},
        )

    def tidy(
        self,
        table: str,
        partition_by: Sequence[str] = (),
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact only the partitions that contain more than `MAX_LOOSE_BATCHES` batches."""

        def get_partition_key(partition: Mapping[str, str]) -> tuple[str, ...]:
            return tuple(partition[name] for name in partition_by)

        batch_counts = Counter(
            get_partition_key(parse_partition_values(folder))
            for folder in self.folders(table)
        )
        if fragmented := {
            values
            for values, count in batch_counts.items()
            if count > MAX_LOOSE_BATCHES
        }:
            self.compact(
                table,
                partition_by,
                lambda partition: get_partition_key(partition) in fragmented,
                fold,
            )

    def write(
        self, table: str, batch_dir: str, df: DataFrame, partition_by: Sequence[str]
    ) -> list[str]:
        """Write one table's rows for a batch without publishing them, and return the directories."""
        base_path = join_path(self.root, table)
        df.write.partitionBy(*partition_by).parquet(join_path(base_path, batch_dir))
        folders = [batch_dir]
        for _ in partition_by:
            folders = [
                f"{f}/{n}"
                for f in folders
                for n in self._storage.names(join_path(base_path, f))
            ]
        return folders

    def folders(
        self, table: str, where: PartitionFilter = every_partition
    ) -> list[str]:
        """Return the active (published and not replaced) directories, relative to the table path."""
        active_folders = self._log.folders(table)
        return sorted(
            folder for folder in active_folders if where(parse_partition_values(folder))
        )

    def replaced_folders(self, table: str) -> list[str]:
        """Return the paths that readers no longer need, for a retention job to expire."""
        return [
            join_path(self.root, table, folder)
            for folder in sorted(self._log.retired(table))
        ]

    def read(
        self,
        table: str,
        where: PartitionFilter = every_partition,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the selected partitions. If `schema` is given, the table need not exist yet."""
        paths_by_schema = defaultdict(list)
        base_path = join_path(self.root, table)
        for folder in self.folders(table, where):
            schema_id = parse_partition_values(folder)["batch"].partition("-")[2]
            paths_by_schema[schema_id].append(escape_glob(join_path(base_path, folder)))
        batch_schemas = self._schemas(table)
        schema = merge_schemas(batch_schemas.values()) or schema
        if schema is None:
            raise LookupError(
                f"nothing is published in table {table!r} under {self.root}"
            )
        if not paths_by_schema:
            return self.spark.createDataFrame([], schema).limit(0)

        def read_schema_group(
            types: Mapping[str, DataType], schema_ids: list[str]
        ) -> DataFrame:
            read_fields = [
                StructField(f.name, types.get(f.name.lower(), f.dataType))
                for f in schema
            ]
            # Declare the batch id as a string so that Spark does not infer a numeric or date type.
            reader = self.spark.read.schema(
                StructType(read_fields).add("batch", "string")
            )
            paths = (
                path for schema_id in schema_ids for path in paths_by_schema[schema_id]
            )
            df = reader.option("basePath", base_path).parquet(*paths)
            return df.select(*align_to_schema(df, schema))

        types_by_schema = {
            key: {f.name.lower(): f.dataType for f in batch_schemas[key]}
            for key in paths_by_schema
        }
        return union_all(
            read_schema_group(*group)
            for group in group_by_compatible_types(types_by_schema)
        )

    def schema(self, table: str) -> StructType:
        """Return the merged schema: every column ever written, widened to fit all of its values."""
        return merge_schemas(self._schemas(table).values())

    def _schemas(self, table: str) -> dict[str, StructType]:
        schema_entries = self._log.fields(table).items()
        return {
            key: StructType.fromJson({"fields": fields})
            for key, fields in schema_entries
        }
