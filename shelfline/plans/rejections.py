"""Reload rows that were rejected by earlier warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.plans.loading import REJECTED
from shelfline.schemas import WarehouseTable
from shelfline.sinks.batches import BatchStore, parse_partition_values
from shelfline.sinks.warehouse import Warehouse, as_defined


def reload_rejected(
    table: WarehouseTable, warehouse: Warehouse, journal: BatchStore
) -> WarehouseTable:
    """Widen text columns to fit their longest rejected values, then append the rejected rows.

    Reads only the journal, not the original load inputs. Each load's rows are appended under their
    own load id and marked complete, so a rerun adds no duplicates, even after a partial failure.
    Returns the updated table definition.
    """
    table = as_defined(warehouse, table)
    load_ids = {
        parse_partition_values(folder)["load_id"]
        for folder in journal.folders(REJECTED)
    }
    pending_ids = sorted(
        load_id
        for load_id in load_ids
        if not journal.has(_reload_batch_key(table, load_id))
    )
    if not pending_ids:
        return table

    text_columns = [column for column in table.columns if column.width]
    max_length_exprs = (F.max(F.octet_length(column.name)) for column in text_columns)
    max_lengths = (
        _read_rejected_rows(table, journal, pending_ids).agg(*max_length_exprs).first()
    )
    new_widths = {
        c.name: length
        for c, length in zip(text_columns, max_lengths)
        if (length or 0) > c.width
    }
    if new_widths:
        warehouse.widen(table, new_widths)
    table = as_defined(warehouse, table)
    for load_id in pending_ids:
        warehouse.append(
            table, _read_rejected_rows(table, journal, [load_id]), f"{load_id}_reloaded"
        )
        journal.commit({}, _reload_batch_key(table, load_id))
    return table


def _read_rejected_rows(
    table: WarehouseTable, journal: BatchStore, load_ids: list[str]
) -> DataFrame:
    rejected = journal.read(
        REJECTED, lambda partition: partition["load_id"] in load_ids
    )
    table_rows = rejected.filter(F.col("table_name") == table.name)
    return table_rows.select(
        F.from_json("row", table.spark_schema).alias("row")
    ).select("row.*")


def _reload_batch_key(table: WarehouseTable, load_id: str) -> str:
    return f"reloaded-{table.name}-{load_id}"
