"""Schema evolution: read Parquet files with differing column types as one table.

Spark's reader requires one type per column, so files are split into as few type-compatible groups
as possible. Each group is read in one regular scan, then aligned to a common schema with built-in
casts.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfline.config import EXTRA_FIELDS
from shelfline.datatypes import FIELD, widen_field
from shelfline.functions.casts import convert_type, cast_from_text
from shelfline.operators.columns import column, get_column_types

Key = TypeVar("Key", bound=Hashable)


def group_by_compatible_types(
    types_by_key: Mapping[Key, Mapping[str, object]],
) -> list[tuple[dict, list[Key]]]:
    """Group keys whose column types do not conflict, returning (column types, keys) per group."""
    groups: list[tuple[dict, list[Key]]] = []
    for key, column_types in types_by_key.items():
        compatible_groups = (
            g
            for g in groups
            if all(g[0].get(name, t) == t for name, t in column_types.items())
        )
        if (group := next(compatible_groups, None)) is None:
            groups.append(group := ({}, []))
        group[0].update(column_types)
        group[1].append(key)
    return groups


def merge_schemas(schemas: Iterable[Iterable[StructField]]) -> StructType:
    """Merge schemas, widening each column to the narrowest type that holds all its values."""
    fields: dict[str, StructField] = {}
    for field in (field for schema in schemas for field in schema):
        name = field.name.lower()
        fields[name] = widen_field(fields[name], field) if name in fields else field
    return StructType(list(fields.values()))


def align_to_schema(df: DataFrame, schema: Iterable[StructField]) -> list[Column]:
    """Return expressions that align `df` to the column names, order and types of `schema`.

    Missing columns become null. An unknown field stored in a narrower type is re-parsed from the
    original text in its source file, so its value does not depend on intermediate column types.
    """
    source_types = get_column_types(df)

    def align_field(field: StructField) -> Column:
        source_type = source_types.get(field.name.lower())
        if source_type is None:
            return F.lit(None).cast(field.dataType)
        if (
            source_type != field.dataType
            and FIELD in field.metadata
            and EXTRA_FIELDS in source_types
        ):
            return cast_from_text(
                F.col(EXTRA_FIELDS)[field.metadata[FIELD]], field.dataType
            )
        return convert_type(column(field.name), source_type, field.dataType)

    return [
        align_field(field).alias(field.name, metadata=field.metadata)
        for field in schema
    ]
