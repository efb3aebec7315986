"""Helpers for starting streaming queries that commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfline.sinks.batches import BatchStore
from shelfline.storage import join_path

QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start_foreach_batch(
    stream_df: DataFrame,
    store: BatchStore,
    process_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Call `process_batch(batch_df, batch_key)` for each batch not yet committed to `store`.

    The checkpoint is kept inside the store, so progress and output are retained or lost together.
    Without an `interval`, the query processes all available data and then stops.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            QUERY_ID_PROPERTY
        )
        batch_key = f"{query_id.replace('-', '')}_{batch_id}"
        if not store.has(batch_key):
            process_batch(batch_df, batch_key)
        elif stateful:
            # Force evaluation: Spark only commits state for a replayed batch if it is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.foreachBatch(handle_batch).outputMode(
        "update" if stateful else "append"
    )
    checkpoint_path = join_path(store.root, "_checkpoint")
    return (
        with_trigger(writer, interval)
        .option("checkpointLocation", checkpoint_path)
        .start()
    )


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger if `interval` is given, otherwise an available-now trigger."""
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)
