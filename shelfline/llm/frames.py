"""Spark helpers shared by the operators: row keys, materialization and Arrow batch processing."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.arrays import run_start_mask
from shelfline.llm.texts import to_bytes_list, chunk_by_bytes
from shelfline.session import new_work_dir

NULL_ID_ORDER = 2**63 - 1
CHUNK_BYTES = 1 << 18
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Composite row key. Rows with equal keys have the same id and content. Keys sort by id first.
ROW_KEY_COLUMNS = ("row_order", "row_hash")
ROW_KEY_SCHEMA = "row_order long, row_hash long"


def id_to_sort_key(column_name: str) -> Column:
    """Convert an id column to a numeric sort key that orders nulls last."""
    return F.coalesce(F.col(column_name).cast("long"), F.lit(NULL_ID_ORDER))


def sort_key_to_id(sort_key: Column) -> Column:
    """Recover the id from a key produced by `id_to_sort_key`."""
    return F.nullif(sort_key, F.lit(NULL_ID_ORDER))


def text_to_bytes(column_name: str = "text") -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit("")).cast("binary")


def wrap_with_row_key(
    df: DataFrame, id_column: str = "doc_id", *content_columns: str
) -> DataFrame:
    """Add `ROW_KEY_COLUMNS` and nest the input columns in a `row` struct to avoid name collisions."""
    content_hash = F.xxhash64(
        *(F.struct(F.isnull(name), name) for name in content_columns or ["text"])
    )
    return df.select(
        id_to_sort_key(id_column).alias("row_order"),
        content_hash.alias("row_hash"),
        F.struct("*").alias("row"),
    )


def unwrap_rows(wrapped_df: DataFrame, **outputs: Column) -> DataFrame:
    """Flatten the `row` struct and append `outputs`, which replace columns of the same name."""
    passthrough_columns = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in outputs
    ]
    return wrapped_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *(value.alias(name) for name, value in outputs.items()),
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared work directory as Parquet and read it back.

    This truncates the lineage, gives the planner accurate size statistics, and lets the executors
    delete the upstream shuffle files immediately.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    with freeing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each action's shuffle files when it ends instead of at garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class, which executors may be unable to import."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on chunks of texts, each passed as a list of bytes.

    Any additional columns are passed after the texts, as Arrow arrays.
    """

    def apply(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(
                    to_bytes_list(texts[chunk]),
                    *(column[chunk] for column in extra_columns),
                )
                for chunk in chunk_by_bytes(texts, chunk_bytes)
            ]
        )

    apply.__name__ = getattr(func, "__name__", "map_texts")
    return F.arrow_udf(apply, return_type)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Apply `func` to tables of about `batch_rows` rows, each holding complete, contiguous groups.

    Intended for a large number of small groups. The caller must bound the group size.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, key, batch_rows):
            yield from func(table).to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, batch_rows: int
) -> Iterator[pa.Table]:
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        group_starts = np.flatnonzero(run_start_mask(pending[key].to_numpy()))
        offset = 0
        while (index := np.searchsorted(group_starts, offset + batch_rows)) < len(
            group_starts
        ):
            yield pending[offset : group_starts[index]]
            offset = group_starts[index]
        pending = pending[offset:]
    if pending is not None and len(pending):
        yield pending
