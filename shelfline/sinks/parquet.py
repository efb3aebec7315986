"""Plain Parquet writers for a single folder or one folder per snapshot."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.columns import column, existing_columns
from shelfline.session import new_id
from shelfline.sinks.drafts import PENDING_FILE_SCHEMA, PendingFileCommitter
from shelfline.storage import join_path, safe_join_path, get_executor_path

FOLDER = "_folder"
SOURCE = "_source"
CHECKSUM = "_checksum"
# Amount of data each task buffers in order to group rows by output folder.
GROUPING_BUFFER_BYTES = 8 << 20
LONG_TEXT_COLUMNS = ("detail", "ingredients", "body")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to the new folder `path` and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sink_parquet_append(
    df: DataFrame, out: str, kind: str, stem: str | None = None
) -> str:
    """Append to `<out>/<kind>`, partitioned by feed, or to a snapshot's `pp_<stem>_<kind>`.

    Returns the output folder. Not idempotent: appending the same rows again duplicates them.
    """
    if stem is None:
        folder = join_path(out, kind)
        partition_by = existing_columns(df, ["feed"])
    else:
        folder = join_path(out, f"pp_{stem}_{kind}")
        partition_by = []
    df.write.mode("append").partitionBy(*partition_by).parquet(folder)
    return folder


def append_to_folders(df: DataFrame, root: str, folder: Column) -> int:
    """Append each row to the Parquet folder `<root>/<folder>` and return the row count.

    Failed jobs and tasks leave no visible rows, and retries create no duplicates. If the commit is
    interrupted, repeating the call completes it; see `PendingFileCommitter`.
    """
    return PendingFileCommitter(df.sparkSession, root).publish(
        write_pending_files(df, root, folder)
    )


def write_pending_files(
    df: DataFrame,
    root: str,
    folder: Column,
    source: Column | None = None,
    reshape: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Return a manifest of hidden pending files, which are written when it is evaluated.

    Spark's writer only supports `column=value` folder names, so tasks write through Arrow, one
    file per task, folder and `source`. `reshape` can give each source its own output schema.

    Rows are grouped in memory, `GROUPING_BUFFER_BYTES` at a time, and never spill to disk. A folder
    whose rows are further apart than that gets several files; sort the input first to get fewer.
    """
    target = get_executor_path(df.sparkSession, root)
    run_id = new_id()
    buffer_limit = GROUPING_BUFFER_BYTES

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = target.open()
        keyed_chunks = (
            (relative_dir, source_path, chunk)
            for batch in _group_batches(batches, buffer_limit)
            for relative_dir, folder_batch in split_batch_by_column(batch, FOLDER)
            for source_path, chunk in split_batch_by_column(folder_batch, SOURCE)
        )
        manifest = []
        for (relative_dir, source_path), group in itertools.groupby(
            keyed_chunks, lambda item: item[:2]
        ):
            directory = safe_join_path(base_path, relative_dir)
            temp_name = f".{uuid.uuid4().hex}"
            final_name = f"part-{TaskContext.get().partitionId():05}-{len(manifest)}-{run_id}.parquet"
            filesystem.create_dir(directory)
            totals = _write_file(
                filesystem,
                f"{directory}/{temp_name}",
                (item[2] for item in group),
                reshape,
            )
            manifest.append(
                (run_id, relative_dir, source_path, temp_name, final_name, *totals)
            )
        if manifest:
            yield pa.record_batch(list(zip(*manifest)), PENDING_FILE_SCHEMA.names)

    hashable_columns = (
        F.to_json(column(name)) if "map<" in data_type else column(name)
        for name, data_type in df.dtypes
        if not name.startswith("_")
    )
    helper_columns = {
        FOLDER: folder,
        SOURCE: F.lit("") if source is None else source,
        CHECKSUM: F.xxhash64(*hashable_columns),
    }
    return df.withColumns(helper_columns).mapInArrow(
        write_partition, PENDING_FILE_SCHEMA
    )


def _group_batches(
    batches: Iterator[pa.RecordBatch], buffer_limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about `buffer_limit` bytes, each grouped by folder and source.

    Groups keep their first-seen order, so a group that spans two batches stays contiguous.
    """

    def flush(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        codes = [
            pc.dictionary_encode(combined[name], "encode").indices
            for name in (FOLDER, SOURCE)
        ]
        sort_keys = [(FOLDER, "ascending"), (SOURCE, "ascending")]
        return combined.take(
            pc.sort_indices(pa.record_batch(codes, [FOLDER, SOURCE]), sort_keys)
        )

    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= buffer_limit:
            yield flush(buffer)
            buffered_bytes = 0
    if buffer:
        yield flush(buffer)


def split_batch_by_column(
    batch: pa.RecordBatch, name: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield `(value, slice)` for each run of consecutive equal values in the named column."""
    runs = pc.run_end_encode(batch[name])
    ends = runs.run_ends.to_pylist()
    for value, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
        yield value, batch.slice(start, end - start)


def _write_file(
    filesystem: pa.fs.FileSystem,
    path: str,
    batches: Iterator[pa.RecordBatch],
    reshape: Callable[[pa.RecordBatch], pa.RecordBatch] | None,
) -> tuple[int, int]:
    """Write one Parquet file and return its row count and sum of row checksums modulo 2^64."""

    def prepare_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data = batch.drop_columns([FOLDER, SOURCE, CHECKSUM])
        return reshape(data) if reshape else data

    pairs = ((batch[CHECKSUM], prepare_batch(batch)) for batch in batches)
    first = next(pairs)
    row_count = 0
    checksum_sums = []
    # Min/max statistics on long text columns would bloat small files without helping data skipping.
    stats_columns = [
        field.name for field in first[1].schema if field.name not in LONG_TEXT_COLUMNS
    ]
    with pq.ParquetWriter(
        path,
        first[1].schema,
        filesystem=filesystem,
        store_schema=False,
        write_statistics=stats_columns,
    ) as writer:
        for checksums, batch in itertools.chain([first], pairs):
            writer.write_batch(batch)
            row_count += len(batch)
            checksum_sums.append(pc.sum(checksums))
    return row_count, pc.sum(pa.array(checksum_sums)).as_py()
