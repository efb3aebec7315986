"""Helpers for joining large DataFrames to per-key aggregates when join keys may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.columns import with_column_no_pushdown
from shelfline.session import checkpoint_dataframe

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its grouping keys without sending a hot key to a single task.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its keys and would skip that shuffle, so its
    partitioning is hidden from the planner.
    """
    return df.join(
        with_column_no_pushdown(aggregate_df, keys[0], F.col(keys[0])), list(keys), how
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if its size as JSON is at most `max_bytes`.

    Broadcasting avoids shuffling the other side of a join. Larger DataFrames get no hint.
    """
    checkpointed_df = checkpoint_dataframe(df)
    size_bytes = (
        checkpointed_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return F.broadcast(checkpointed_df) if size_bytes <= max_bytes else checkpointed_df
