"""Distributed file listing and reading on the executors.

Spark's built-in file sources list every file on the driver and skip files that are empty or whose
name starts with `_` or `.`. Here, tasks traverse the directories and write paths and sizes to a
table in the shared directory. A task that reaches its directory limit returns the unvisited ones,
which the next pass redistributes. Jobs then filter the table and read only the matching files.
"""

from __future__ import annotations

import logging
import os
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, batched, chain, groupby
from math import ceil

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.paths import directory_of, relative_path
from shelfline.operators.profile import observe_profile
from shelfline.session import new_work_dir
from shelfline.storage import (
    Storage,
    ExecutorPath,
    escape_glob,
    glob_to_regex,
    join_path,
    glob_to_literal,
    get_executor_path,
)

log = logging.getLogger(__name__)

FOLDERS_PER_TASK = 64
ENTRIES_PER_BATCH = 4096
FETCH_THREADS = 8
# Approximate min and max bytes read per task, and the estimated cost in bytes of opening a file.
MIN_TASK_BYTES = 1 << 20
MAX_TASK_BYTES = 32 << 20
OPEN_BYTES = 16 << 10
BATCH_BYTES = 4 << 20

# Marker, metadata and checksum files that writers create alongside data files.
MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|_metadata|_common_metadata|\..*\.crc", re.S)

# An entry is a file, or a pending directory with its remaining glob segments in `rest`.
ENTRY_SCHEMA = "path string, bytes bigint, modified timestamp, rest array<string>"
ENTRY_TYPE = pa.struct(
    {
        "path": pa.string(),
        "bytes": pa.int64(),
        "modified": pa.timestamp("us", "UTC"),
        "rest": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class ListingOptions:
    """Options that control which files are listed in the matched directories.

    `work_files` includes marker files and the contents of directories starting with `_` or `.`.
    `skipped` lists directories, relative to the root, to exclude from traversal.
    """

    recursive: bool = True
    work_files: bool = False
    name_glob: str = "*"
    skipped: tuple[str, ...] = ()

    def enters(self, folder: str) -> bool:
        is_hidden = folder.rpartition("/")[2].startswith(("_", "."))
        return (
            self.recursive
            and folder not in self.skipped
            and (self.work_files or not is_hidden)
        )


@dataclass(frozen=True)
class FileListing:
    """The files under a root (`path`, `bytes`, `landed_at`), with their count and total size."""

    root: ExecutorPath
    files: DataFrame
    count: int
    size: int
    #: The `path` and `content` of all files. Set only when falling back to Spark's reader.
    contents: DataFrame | None = None

    def narrowed(self, files: DataFrame) -> FileListing:
        """Return a listing for a subset of the files, which may have additional columns."""
        count, size = files.agg(
            F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))
        ).first()
        return replace(self, files=files, count=count, size=size)

    def read(self) -> DataFrame:
        """Read each file's text into `body`. Filters on other columns do not open any files."""
        if self.contents is None:
            content_df = self.fetch(_read_file_bytes, self.size)
        else:
            content_df = self.files.join(self.contents, "path")
        body = F.make_valid_utf8(F.col("content").cast("string"))
        return content_df.withColumn("body", body).drop("content")

    def tasks(self, total_bytes: int = 0) -> int:
        """Return the number of tasks to use for reading `total_bytes` from the files."""
        cost = total_bytes + OPEN_BYTES * self.count
        parallelism = self.files.sparkSession.sparkContext.defaultParallelism
        return max(
            ceil(cost / MAX_TASK_BYTES), min(cost // MIN_TASK_BYTES, parallelism), 1
        )

    def dealt(self, total_bytes: int = 0) -> DataFrame:
        """Repartition the files evenly across enough tasks to read `total_bytes`."""
        return self.files.repartition(self.tasks(total_bytes), "path")

    def fetch(
        self, read_fn: Callable[[FileSystem, str], bytes], total_bytes: int = 0
    ) -> DataFrame:
        """Repartition the files evenly and add a `content` column by calling `read_fn` on each."""
        root = self.root

        def fetch_files(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            fs, base_path = root.open()
            with ThreadPoolExecutor(FETCH_THREADS) as pool:
                for paths, sizes in batches:
                    end_offsets = zip(paths.to_pylist(), accumulate(sizes.to_pylist()))
                    for _, chunk in groupby(
                        end_offsets, lambda item: item[1] // BATCH_BYTES
                    ):
                        full_paths = [join_path(base_path, path) for path, _ in chunk]
                        yield pa.array(
                            pool.map(partial(read_fn, fs), full_paths), pa.binary()
                        )

        content = F.arrow_udf(fetch_files, "binary")("path", "bytes")
        return self.dealt(total_bytes).withColumn("content", content)


def _read_file_bytes(system: FileSystem, path: str) -> bytes:
    with system.open_input_file(path) as file:
        return file.read()


def list_files(
    spark: SparkSession,
    root: str,
    patterns: Sequence[str] = ("",),
    search: ListingOptions = ListingOptions(),
    scratch: str | None = None,
) -> FileListing:
    """List files matching globs relative to `root`, including files in matching directories.

    Empty and hidden files are included, and a pattern may match nothing. The listing is
    materialized under `scratch`, so repeated reads are consistent even if new files arrive.
    """
    root_path = get_executor_path(spark, root)
    if not root_path.is_reachable():
        return _list_with_spark(spark, root_path, patterns, search)
    scratch = scratch or new_work_dir(spark, "listing")
    parallelism = spark.sparkContext.defaultParallelism
    globs = sorted(set(patterns))
    glob = F.lit(globs).cast("array<string>")[F.col("id")]
    pending_df = spark.range(
        0, len(globs), 1, min(len(globs), parallelism) or 1
    ).select(
        F.lit("").alias("path"),
        F.regexp_extract_all(glob, F.lit("[^/]+"), 0).alias("rest"),
    )
    pass_paths, count, size = [], 0, 0
    while pending_df is not None:
        walk = partial(
            _walk, root=root_path, search=search, extra_folders=FOLDERS_PER_TASK
        )
        pass_df, get_metrics = observe_profile(
            pending_df.mapInArrow(walk, ENTRY_SCHEMA),
            folders=F.count("rest"),
            size=F.sum("bytes"),
        )
        pass_paths.append(join_path(scratch, f"pass-{len(pass_paths)}"))
        pass_df.write.parquet(pass_paths[-1])
        metrics, pending_df = get_metrics(), None
        count += metrics["row_count"] - metrics["folders"]
        size += metrics["size"] or 0
        if num_pending := metrics["folders"]:
            stored_df = spark.read.schema(ENTRY_SCHEMA).parquet(
                escape_glob(pass_paths[-1])
            )
            num_tasks = max(
                ceil(num_pending / FOLDERS_PER_TASK**2), min(num_pending, parallelism)
            )
            pending_df = stored_df.filter(F.col("rest").isNotNull()).repartition(
                num_tasks
            )
    entries_df = spark.read.schema(ENTRY_SCHEMA).parquet(*map(escape_glob, pass_paths))
    files_df = entries_df.filter(F.col("rest").isNull()).select(
        "path", "bytes", _landed_at("modified")
    )
    return FileListing(root_path, files_df, count, size)


def _landed_at(name: str) -> Column:
    return F.col(name).cast("timestamp_ntz").alias("landed_at")


def _to_record_batch(rows: Sequence[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, ENTRY_TYPE))


def _walk(
    batches: Iterator[pa.RecordBatch],
    root: ExecutorPath,
    search: ListingOptions,
    extra_folders: int,
) -> Iterator[pa.RecordBatch]:
    """Traverse the input directories and up to `extra_folders` subdirectories breadth-first.

    Yields the matching files, followed by any directories that were not visited.
    """
    fs, base_path = root.open()
    matches_name = glob_to_regex(search.name_glob).fullmatch
    queue = deque(folder for batch in batches for folder in batch.to_pylist())
    remaining_visits = len(queue) + extra_folders
    files = []
    while queue and remaining_visits:
        folder, remaining_visits = queue.popleft(), remaining_visits - 1
        segment, *rest = folder["rest"] or [None]
        for entry in _match_glob_segment(
            fs, join_path(base_path, folder["path"]) or "/", segment
        ):
            name = entry.base_name
            path = f"{folder['path']}/{name}".lstrip("/")
            if entry.type == FileType.Directory and (segment or search.enters(path)):
                queue.append({"path": path, "rest": rest})
            elif entry.is_file and not rest and matches_name(name):
                if (
                    search.work_files
                    or segment == name
                    or not MARKER_FILE_PATTERN.fullmatch(name)
                ):
                    files.append(
                        {"path": path, "bytes": entry.size, "modified": entry.mtime}
                    )
            if len(files) == ENTRIES_PER_BATCH:
                yield _to_record_batch(files)
                files = []
    yield from map(_to_record_batch, batched(chain(files, queue), ENTRIES_PER_BATCH))


def _match_glob_segment(
    system: FileSystem, directory: str, segment: str | None
) -> Iterable[FileInfo]:
    if segment and (name := glob_to_literal(segment)):
        return [system.get_file_info(join_path(directory, name))]
    matches = glob_to_regex(segment or "*").fullmatch
    return (
        entry
        for entry in _iter_directory(system, directory)
        if matches(entry.base_name)
    )


def _iter_directory(system: FileSystem, directory: str) -> Iterator[FileInfo]:
    """Yield directory entries. Arrow loads them all at once, so local paths are read in chunks."""
    if isinstance(system, LocalFileSystem) and os.path.isdir(directory.encode()):
        with os.scandir(directory.encode()) as entries:
            for chunk in batched(entries, ENTRIES_PER_BATCH):
                yield from system.get_file_info(
                    [entry.path.decode() for entry in chunk]
                )
    else:
        yield from system.get_file_info(FileSelector(directory, allow_not_found=True))


def _list_with_spark(
    spark: SparkSession,
    root: ExecutorPath,
    patterns: Sequence[str],
    search: ListingOptions,
) -> FileListing:
    log.warning(
        "Arrow cannot open %s: empty files and hidden names there stay unseen", root.uri
    )
    storage = Storage(spark, root.uri)
    globs = (join_path(escape_glob(root.uri), pattern) for pattern in set(patterns))
    reader = spark.read.format("binaryFile")
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter=search.name_glob)
    scan_df = reader.load([glob for glob in globs if storage.matches(glob)])
    path = relative_path(F.col("_metadata.file_path"), storage.absolute(root.uri))
    for folder in search.skipped:
        scan_df = scan_df.filter(~path.startswith(f"{folder}/"))
    if not search.recursive:
        folder_regex = "|".join(glob_to_regex(pattern).pattern for pattern in patterns)
        scan_df = scan_df.filter(directory_of(path).rlike(rf"\A(?:{folder_regex})\z"))
    files_df = scan_df.select(
        path.alias("path"),
        F.col("length").alias("bytes"),
        _landed_at("modificationTime"),
    )
    return FileListing(
        root, files_df, 0, 0, scan_df.select(path.alias("path"), "content")
    ).narrowed(files_df)
