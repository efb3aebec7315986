"""Warehouse table definitions: table names, columns and SQL types."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from shelfline.config import (
    FLAG_KIND,
    TABLE_KINDS,
    PRODUCT_KIND,
    REVIEW_KIND,
    STAR_SHARE_FIELDS,
)

SPARK_TYPES = {
    "VARCHAR": "string",
    "SMALLINT": "smallint",
    "INTEGER": "int",
    "FLOAT": "float",
    "TIMESTAMP": "timestamp_ntz",
}


@dataclass(frozen=True)
class WarehouseColumn:
    """A nullable column. `width` is in UTF-8 bytes; `loaded_from` names its source if renamed."""

    name: str
    base_type: str
    width: int | None = None
    loaded_from: str | None = None

    @property
    def sql_type(self) -> str:
        return f"{self.base_type}({self.width})" if self.width else self.base_type

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.base_type]

    @property
    def source(self) -> str:
        return self.loaded_from or self.name


@dataclass(frozen=True)
class WarehouseTable:
    name: str
    kind: str
    columns: tuple[WarehouseColumn, ...]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def spark_schema(self) -> str:
        return ", ".join(
            f"`{column.name}` {column.spark_type}" for column in self.columns
        )

    def with_column(self, current_name: str, **changes) -> WarehouseTable:
        """Return a copy of the table with one column's name, width or source changed."""
        columns = tuple(
            replace(column, **changes) if column.name == current_name else column
            for column in self.columns
        )
        return replace(self, columns=columns)

    def renamed(self, name_mapping: Mapping[str, str]) -> WarehouseTable:
        """Return a copy of the table with its columns renamed according to `name_mapping`."""
        table = self
        for source, target in name_mapping.items():
            table = table.with_column(source, name=target, loaded_from=source)
        return table


# Columns of the three warehouse tables, in table order.
COLUMNS = {
    PRODUCT_KIND: (
        WarehouseColumn("brandname", "VARCHAR", 100),
        WarehouseColumn("ispb", "SMALLINT"),
        WarehouseColumn("goodsname", "VARCHAR", 500),
        WarehouseColumn("saleprice", "INTEGER"),
        WarehouseColumn("originalprice", "INTEGER"),
        WarehouseColumn("issoldout", "SMALLINT"),
        WarehouseColumn("createdat", "TIMESTAMP"),
        WarehouseColumn("category", "VARCHAR", 20),
        WarehouseColumn("rank", "INTEGER"),
        WarehouseColumn("totalcomment", "VARCHAR", 10),
        WarehouseColumn("numofreviews", "INTEGER"),
        WarehouseColumn("avgreview", "FLOAT"),
        *(WarehouseColumn(name, "INTEGER") for name in STAR_SHARE_FIELDS),
        WarehouseColumn("capacity", "VARCHAR", 500),
        WarehouseColumn("detail", "VARCHAR", 500),
        WarehouseColumn("ingredients", "VARCHAR", 10000),
    ),
    FLAG_KIND: (
        WarehouseColumn("goodsname", "VARCHAR", 500),
        WarehouseColumn("createdat", "TIMESTAMP"),
        WarehouseColumn("flagname", "VARCHAR", 100),
    ),
    REVIEW_KIND: (
        WarehouseColumn("goodsname", "VARCHAR", 500),
        WarehouseColumn("createdat", "TIMESTAMP"),
        WarehouseColumn("type", "VARCHAR", 50),
        WarehouseColumn("value", "VARCHAR", 50),
        WarehouseColumn("gauge", "INTEGER"),
        WarehouseColumn("category", "VARCHAR", 20),
    ),
}


def column_names(kind: str) -> list[str]:
    return [column.name for column in COLUMNS[kind]]


def feed_table(feed: str, kind: str) -> WarehouseTable:
    """Return the production table for the given feed and table kind."""
    return WarehouseTable(f"{feed}_{kind}_table", kind, COLUMNS[kind])


def scratch_tables() -> list[WarehouseTable]:
    """Return the unprefixed trial-load tables, with a narrower `detail` and a legacy column name."""
    product, *children = (
        WarehouseTable(f"{kind}_table", kind, COLUMNS[kind]) for kind in TABLE_KINDS
    )
    product = product.with_column("detail", width=200).renamed(
        {"ingredients": "ingredient"}
    )
    return [product, *children]
