"""Skew-resistant order statistics that never shuffle an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values that differ only in their lowest 16 bits belong to the same histogram block.
BLOCK_BITS = 16


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`.

    Spark applies this limit (up to 1,000) in each task before the shuffle, so a hot key shuffles
    at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group when sorted by `order_by`."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def exact_median(
    histogram_df: DataFrame, key: str, value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact `median` of a 32-bit integer column per key.

    `histogram_df` has one row per key and value, with the frequency in `weight_col`. Block totals
    locate the two middle positions, and only the blocks containing them are ranked. No window
    partition therefore exceeds 65,536 rows, regardless of how many distinct values a key has.
    """
    histogram_df = histogram_df.withColumn(
        "_block", F.shiftright(value_col, BLOCK_BITS)
    )
    across_blocks_window = Window.partitionBy(key).orderBy("_block")
    total_count = F.sum("_size").over(Window.partitionBy(key))
    blocks_df = (
        histogram_df.groupBy(key, "_block")
        .agg(F.sum(weight_col).alias("_size"))
        .withColumns(
            {
                "_before": F.sum("_size").over(across_blocks_window) - F.col("_size"),
                "_low": F.shiftright(total_count + 1, 1),
                "_high": F.shiftright(total_count, 1) + 1,
            }
        )
    )

    def contains_position(offset: Column, size: Column, position_col: str) -> Column:
        return F.col(position_col).between(offset + 1, offset + size)

    offset, size = F.col("_before"), F.col("_size")
    median_blocks_df = blocks_df.filter(
        contains_position(offset, size, "_low")
        | contains_position(offset, size, "_high")
    )
    within_block_window = Window.partitionBy(key, "_block").orderBy(value_col)
    ranked_df = histogram_df.join(median_blocks_df, [key, "_block"]).withColumn(
        "_before",
        offset + F.sum(weight_col).over(within_block_window) - F.col(weight_col),
    )
    lower_median, upper_median = (
        F.max(
            F.when(
                contains_position(offset, F.col(weight_col), position_col),
                F.col(value_col).cast("double"),
            )
        )
        for position_col in ("_low", "_high")
    )
    return ranked_df.groupBy(key).agg(
        ((lower_median + upper_median) / 2).alias("median")
    )
