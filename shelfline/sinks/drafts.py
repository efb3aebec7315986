"""Resumable commit protocol that renames hidden pending files to their final names.

    <root>/_drafts/<manifest>/        Parquet manifest of one run's pending files
    <root>/_drafts/<manifest>.ready   all pending files are written, so renaming may begin
    <root>/_drafts/<manifest>.done    the manifest needs no further processing

A run that fails before its manifest is ready exposes no output. A later failure leaves a manifest
that is ready but not done. Rerunning the job or calling `resume` then publishes each row exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfline.operators.profile import observe_profile
from shelfline.session import checkpoint_dataframe, new_id
from shelfline.storage import (
    Storage,
    ExecutorPath,
    escape_glob,
    join_path,
    safe_join_path,
    get_executor_path,
)

PENDING_FILES_DIR = "_drafts"
RENAMES_PER_TASK = 2000
PENDING_FILE_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ("run", "folder", "source", "draft", "name")
    ]
    + [StructField(name, LongType()) for name in ("rows", "checksum")]
)
#: An append is the data that one run writes to one directory from one source.
APPEND_KEY = ["folder", "source"]


class PendingFileCommitter:
    """Commits pending files and tracks their manifests under one output root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._target = get_executor_path(spark, root)
        self._storage = Storage(spark, root)
        self._area = join_path(root, PENDING_FILES_DIR)

    def unfinished(self) -> list[str]:
        """Return the names of the manifests that are marked ready but not done."""
        names = set(self._storage.names(self._area))
        ready = (
            name.removesuffix(".ready") for name in names if name.endswith(".ready")
        )
        return sorted(name for name in ready if f"{name}.done" not in names)

    def publish(self, manifest_df: DataFrame) -> int:
        """Write a manifest, rename its pending files and return their total row count.

        An append with the same folder, source and rows as one in an unfinished manifest is treated
        as a retry, and the earlier attempt's files are published instead.
        """
        original_name, file_count = self._store(manifest_df)
        name = reduce(self._take_over, self.unfinished(), original_name)
        self._mark(name, "ready")
        if name != original_name:
            self._discard(
                self._read(original_name).join(self._read(name), "draft", "left_anti")
            )
        return self._rename(name, file_count)

    def resume(self) -> int:
        """Commit all unfinished manifests without a rerun and return their total row count."""
        return sum(
            self._rename(name, self._read(name).count()) for name in self.unfinished()
        )

    def _take_over(self, name: str, unfinished_name: str) -> str:
        """Reconcile manifest `name` with an unfinished one and return the manifest to commit.

        Appends present in both manifests reuse the pending files of `unfinished_name`.
        """
        current_df = self._read(name)
        previous_df = self._read(unfinished_name)
        retried_df = checkpoint_dataframe(
            _fingerprint_appends(current_df)
            .intersect(_fingerprint_appends(previous_df))
            .select(*APPEND_KEY)
        )
        if retried_df.isEmpty():
            return name
        reused_df = previous_df.join(retried_df, APPEND_KEY, "left_semi")
        merged_name, _ = self._store(
            current_df.join(retried_df, APPEND_KEY, "left_anti").unionByName(reused_df)
        )
        remaining_name, remaining_count = self._store(
            previous_df.join(retried_df, APPEND_KEY, "left_anti")
        )
        self._mark(merged_name, "ready")
        if remaining_count:
            self._mark(remaining_name, "ready")
        for superseded_name in (unfinished_name, name):
            self._mark(superseded_name, "done")
        return merged_name

    def _store(self, manifest_df: DataFrame) -> tuple[str, int]:
        name, (observed_df, get_profile) = new_id(), observe_profile(manifest_df)
        observed_df.write.parquet(join_path(self._area, name))
        return name, get_profile()["row_count"]

    def _read(self, name: str) -> DataFrame:
        path = escape_glob(join_path(self._area, name))
        return self.spark.read.schema(PENDING_FILE_SCHEMA).parquet(path)

    def _mark(self, name: str, state: str) -> None:
        with suppress(FileExistsError):
            self._storage.create_text(join_path(self._area, f"{name}.{state}"), "")

    def _rename(self, name: str, files: int) -> int:
        manifest_df = self._read(name)
        if files > RENAMES_PER_TASK * self.spark.sparkContext.defaultParallelism:
            manifest_df = manifest_df.repartition(files // RENAMES_PER_TASK)
        renamed_df = manifest_df.mapInArrow(
            partial(rename_drafts, target=self._target), "rows bigint"
        )
        row_count = renamed_df.agg(F.sum("rows")).first()[0] or 0
        self._mark(name, "done")
        return row_count

    def _discard(self, manifest_df: DataFrame) -> None:
        """Delete redundant pending files written by this run."""
        target = self._target

        def delete_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base_path = target.open()
            for file in (file for batch in batches for file in batch.to_pylist()):
                with suppress(FileNotFoundError):
                    fs.delete_file(
                        f"{safe_join_path(base_path, file['folder'])}/{file['draft']}"
                    )
            yield from ()

        manifest_df.mapInArrow(delete_files, "rows bigint").write.format("noop").mode(
            "append"
        ).save()


def rename_drafts(
    batches: Iterator[pa.RecordBatch], target: ExecutorPath
) -> Iterator[pa.RecordBatch]:
    """Rename each pending file to its final name, unless an earlier attempt already did."""
    fs, base_path = target.open()
    for batch in batches:
        for file in batch.to_pylist():
            directory = safe_join_path(base_path, file["folder"])
            try:
                fs.move(f"{directory}/{file['draft']}", f"{directory}/{file['name']}")
            except OSError:
                if not fs.get_file_info(f"{directory}/{file['name']}").is_file:
                    raise
        yield batch.select(["rows"])


def _fingerprint_appends(manifest_df: DataFrame) -> DataFrame:
    """Return each append's key, row count and checksum, independent of task partitioning."""
    checksum = F.pmod(
        F.sum(F.col("checksum").cast("decimal(28)")), F.expr(f"{2**64}BD")
    )
    return (
        manifest_df.groupBy("run", *APPEND_KEY).agg(F.sum("rows"), checksum).drop("run")
    )
