"""Store unknown product fields as typed columns, in either layout.

Cleaning produces two maps per product: `extra_types`, each unknown field's type as inferred from
its source file, and `extra_fields`, the values as strings. This module normalizes the strings for
those types and converts them to columns with built-in casts. Both maps are also stored, so a column
can be widened later without rereading the raw files.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType, StructField

from shelfline.config import EXTRA_FIELDS, EXTRA_TYPES, LINEAGE_COLUMNS
from shelfline.datatypes import (
    FIELD,
    MAX_DECIMAL_PRECISION,
    STRING,
    from_ddl,
    build_inferred_field,
    storable,
    wider,
    map_leaf_types,
)
from shelfline.functions.casts import cast_to_text, cast_from_text
from shelfline.operators.columns import with_column_no_pushdown
from shelfline.operators.evolution import merge_schemas
from shelfline.session import collect_bounded

MAX_FIELD_TYPES = 100_000
VALUES_COLUMN = "_values"
# Columns that the writers and readers add alongside a record's own fields.
RESERVED_NAMES = (
    *LINEAGE_COLUMNS,
    EXTRA_FIELDS,
    EXTRA_TYPES,
    *("folder", "file_date", "written_at", "append", "batch", "_metadata", ""),
)


def to_column_name(field: str) -> str:
    """Lowercase a field name, appending an extra `_` if the name is reserved."""
    return field.lower() + "_" * (field.lower().rstrip("_") in RESERVED_NAMES)


def to_field_name(column: str) -> str:
    """Invert `to_column_name`, returning the lowercase field name."""
    return column.removesuffix("_") if column.rstrip("_") in RESERVED_NAMES else column


@dataclass(frozen=True)
class UnknownFields:
    """The unknown fields in a set of files, mapping lowercase names to their inferred types."""

    types: Mapping[str, list[str]]

    @classmethod
    def of(cls, files_df: DataFrame | None) -> UnknownFields:
        """Collect the fields from `extra_types` in a run's `files` table, which listings lack."""
        types = defaultdict(list)
        if files_df is not None and EXTRA_TYPES in files_df.columns:
            types_df = (
                files_df.select(F.explode(EXTRA_TYPES))
                .select(F.lower("key"), "value")
                .distinct()
            )
            for field, ddl in sorted(
                collect_bounded(types_df, "types of fields", MAX_FIELD_TYPES)
            ):
                types[field].append(ddl)
        return cls(dict(types))

    def as_table_columns(
        self, products_df: DataFrame, table_schema: Iterable[StructField]
    ) -> DataFrame:
        """Add a column per field, with a type wide enough for these files and `table_schema`."""
        if not self.types:
            return products_df
        incoming_fields = [
            build_inferred_field(
                to_column_name(field), field, reduce(wider, map(from_ddl, ddls))
            )
            for field, ddls in self.types.items()
        ]
        existing_fields = [
            field for field in table_schema if field.metadata.get(FIELD) in self.types
        ]

        def cast_field(field: StructField) -> Column:
            value = cast_from_text(
                F.col(EXTRA_FIELDS)[field.metadata[FIELD]], field.dataType
            )
            return value.alias(field.name, metadata=field.metadata)

        return self._respelled(products_df).select(
            "*", *map(cast_field, merge_schemas([incoming_fields, existing_fields]))
        )

    def as_file_columns(
        self, products_df: DataFrame
    ) -> tuple[DataFrame, Callable[[pa.RecordBatch], pa.RecordBatch] | None]:
        """Return the products with typed values and a function to expand them to columns per file.

        A DataFrame has one schema for all rows, so the values are packed into one array per type.
        """
        if not self.types:
            return products_df, None
        ddls_by_type = self._names_by(storable)

        def build_value_array(data_type: DataType, ddls: list[str]) -> Column:
            fields = F.map_keys(
                F.map_filter(EXTRA_TYPES, lambda _, ddl: ddl.isin(ddls))
            )
            return F.transform(
                fields, lambda field: cast_from_text(_get_extra_field(field), data_type)
            )

        arrays = (
            build_value_array(*item).alias(str(slot))
            for slot, item in enumerate(ddls_by_type.items())
        )
        slots = {
            ddl: slot for slot, ddls in enumerate(ddls_by_type.values()) for ddl in ddls
        }
        typed_df = self._respelled(products_df).withColumn(
            VALUES_COLUMN, F.struct(*arrays)
        )
        return typed_df, partial(_expand_extra_fields, slots=slots)

    def _names_by(
        self, key: Callable[[DataType], DataType]
    ) -> dict[DataType, list[str]]:
        groups = defaultdict(list)
        for ddl in sorted({ddl for ddls in self.types.values() for ddl in ddls}):
            groups[key(from_ddl(ddl))].append(ddl)
        return groups

    def _respelled(self, products_df: DataFrame) -> DataFrame:
        """Normalize `extra_fields` to one entry per field in the file, formatted for its type.

        Decimals use their type's scale. Missing, null and empty values become '' for strings, 0 for
        bigints, and null otherwise.
        """

        def widen_decimal(leaf: DataType) -> DataType:
            is_decimal = isinstance(leaf, DecimalType)
            return (
                DecimalType(MAX_DECIMAL_PRECISION, leaf.scale) if is_decimal else leaf
            )

        def normalize_entry(type_entry: Column) -> Column:
            text = F.nullif(_get_extra_field(type_entry.key), F.lit(""))
            cases = []
            for data_type, ddls in self._names_by(
                lambda t: map_leaf_types(storable(t), widen_decimal)
            ).items():
                if data_type in (STRING, LongType()):
                    normalized = F.coalesce(
                        text, F.lit("" if data_type == STRING else "0")
                    )
                elif "decimal(" in data_type.simpleString():
                    normalized = cast_to_text(
                        cast_from_text(text, data_type), data_type
                    )
                else:
                    continue
                cases.append(F.when(type_entry.value.isin(ddls), normalized))
            return F.struct(F.lower(type_entry.key), F.coalesce(*cases, text))

        normalized_fields = F.map_from_entries(
            F.transform(F.map_entries(EXTRA_TYPES), normalize_entry)
        )
        return with_column_no_pushdown(
            products_df, EXTRA_FIELDS, F.coalesce(normalized_fields, EXTRA_FIELDS)
        )


def _get_extra_field(field: Column) -> Column:
    return F.col(EXTRA_FIELDS)[F.lower(field)]


def _expand_extra_fields(
    rows: pa.RecordBatch, slots: Mapping[str, int]
) -> pa.RecordBatch:
    """Expand one raw file's packed values into a column per field, leaving the values unchanged."""
    arrays = rows[VALUES_COLUMN].flatten()
    offsets = Counter()
    expanded = rows.drop_columns([VALUES_COLUMN])
    type_entries, field_entries = (
        rows[name][0].as_py() or [] for name in (EXTRA_TYPES, EXTRA_FIELDS)
    )
    for (_, ddl), (field, _) in zip(type_entries, field_entries):
        values = pc.list_element(arrays[slots[ddl]], offsets[slots[ddl]])
        expanded = expanded.append_column(to_column_name(field), values)
        offsets[slots[ddl]] += 1
    return expanded
