"""Conform cleaned rows to a warehouse table's schema and validate column widths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

from shelfline.functions import plain_decimal, strict_timestamp
from shelfline.operators.columns import (
    applied,
    get_column_types,
    narrow_indicators_for_load,
    rename_aliases,
)
from shelfline.schemas import WarehouseColumn, WarehouseTable
from shelfline.session import checkpoint_dataframe

SLOT_COLUMN = "_slot"
# Small enough that any set of slots can be broadcast.
NUM_CAPTURE_SLOTS = 1 << 22


def _cast_to_target(target: WarehouseColumn, source_type: DataType | None) -> Column:
    if source_type is None:
        return F.lit(None).cast(target.spark_type)
    if target.base_type == "TIMESTAMP" and isinstance(source_type, StringType):
        return applied(strict_timestamp, target.source)
    if target.base_type == "VARCHAR" and isinstance(source_type, DoubleType):
        return applied(plain_decimal, target.source)
    return F.col(target.source).try_cast(target.spark_type)


def conform_to_table(
    df: DataFrame, table: WarehouseTable, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select `passthrough_cols`, then the table's columns in order, cast to its types.

    Missing columns and values that fail to cast become null. Strings are never truncated.
    """
    df = narrow_indicators_for_load(rename_aliases(df))
    source_types = get_column_types(df)
    return df.select(
        *passthrough_cols,
        *(
            _cast_to_target(c, source_types.get(c.source)).alias(c.name)
            for c in table.columns
        ),
    )


def too_wide(table: WarehouseTable) -> Column:
    """Return the comma-separated names of conformed columns that exceed their byte width, or ''."""
    string_columns = [column for column in table.columns if column.width]
    return F.concat_ws(
        ",", *(F.when(F.octet_length(c.name) > c.width, c.name) for c in string_columns)
    )


def row_digest(table: WarehouseTable) -> Column:
    """Return a 128-bit hash of all columns of a conformed row, treating nulls as equal."""
    values = [F.col(column.name).cast(column.spark_type) for column in table.columns]
    # xxhash64 skips nulls, so include null flags to encode their positions.
    hash_inputs = [*values, *map(F.isnull, values)]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("high"),
        F.xxhash64(*hash_inputs[::-1]).alias("low"),
    )


def capture_slot(table: WarehouseTable) -> Column:
    """Hash the capture time to a slot (bucket) shared by duplicates and by rows of one snapshot."""
    timestamps = (
        F.col(c.name).cast(c.spark_type)
        for c in table.columns
        if c.base_type == "TIMESTAMP"
    )
    return F.pmod(F.xxhash64(F.lit(0), *timestamps), F.lit(NUM_CAPTURE_SLOTS))


def get_distinct_slots(df: DataFrame, slot: Column) -> DataFrame:
    """Return the distinct slots in `df`, checkpointed for reuse in `filter_by_slots`."""
    return checkpoint_dataframe(df.select(slot.alias(SLOT_COLUMN)).distinct())


def filter_by_slots(
    df: DataFrame, table: WarehouseTable, slots: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows in `slots`, or exclude them with `left_anti`, without shuffling `df`."""
    return df.join(F.broadcast(slots), capture_slot(table) == F.col(SLOT_COLUMN), how)
