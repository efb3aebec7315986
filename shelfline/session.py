"""SparkSession setup and shared helpers for running Spark actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_COLLECT_ROWS = 10_000
MAX_CONCURRENT_JOBS = 8
WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 16
CODEC_SETTING = "spark.sql.parquet.compression.codec"
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow AQE to coalesce the partitions of small cached results.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Snapshots are small and expensive to parse, so use a file open cost below the 4 MB default.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()
_blocks_in_hand = Counter()


def build_session(
    app_name: str = "shelfline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Pass object store credentials and tuning in `settings`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session falls back to a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfline-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{new_id()}"


def new_id() -> str:
    return uuid.uuid4().hex[:16]


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for reuse across actions in the block. Lost partitions are recomputed."""
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frame
    finally:
        frame.unpersist()


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers so that partitioned writes can skip the sort.

    Each task keeps one file open per partition. Beyond `MAX_OPEN_FILES` partitions, it falls back
    to sorting the remaining rows.
    """
    return _temporary_setting(spark, WRITERS_SETTING, MAX_OPEN_FILES)


def zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Compress Parquet output with Zstandard.

    In large files, string columns fall back from dictionary to plain encoding. Snappy, Spark's
    default codec, compresses the repeated values poorly, so bytes per row would grow with row count.
    """
    return _temporary_setting(spark, CODEC_SETTING, "zstd")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python workers to about `ARROW_BATCH_BYTES`.

    Spark's default batch is 10,000 rows or 64 MB. When each row holds a whole file, every worker
    would grow to several times that size and retain the memory until it exits.
    """
    return _temporary_setting(spark, ARROW_BYTES_SETTING, ARROW_BATCH_BYTES)


@contextmanager
def _temporary_setting(
    spark: SparkSession, name: str, value: int | str
) -> Iterator[None]:
    """Set a Spark config for the duration of the block, unless the session already sets it.

    The setting is reference-counted, so blocks may overlap across threads. The last block to exit
    unsets it.
    """
    key = (spark, name)
    with _settings_lock:
        is_managed = key in _blocks_in_hand or spark.conf.get(name, None) is None
        if is_managed:
            _blocks_in_hand[key] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            if is_managed:
                _blocks_in_hand[key] -= 1
                if not _blocks_in_hand[key]:
                    del _blocks_in_hand[key]
                    spark.conf.unset(name)


def collect_bounded(
    frame: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect a small DataFrame, such as settings or partition names, to the driver.

    Raises `ValueError` if it has more than `limit` rows.
    """
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
