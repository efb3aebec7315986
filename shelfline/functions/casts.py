"""Safe casts for scalar and nested types. Invalid values become null instead of raising errors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from shelfline.datatypes import STRING
from shelfline.functions.json import PARSER_OPTIONS, preserve_number_literals
from shelfline.functions.numbers import remove_symbol

NESTED_TYPES = (ArrayType, MapType, StructType)
SCALAR_ENTRIES_SCHEMA = "array<struct<place: string, value: string>>"


def cast_to_text(value: Column, data_type: DataType) -> Column:
    """Cast to string, using JSON for nested types and plain notation at full scale for decimals."""
    return (
        F.to_json(value)
        if isinstance(data_type, NESTED_TYPES)
        else value.try_cast("string")
    )


def cast_from_text(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`, expecting plain text for scalars and JSON for nested types."""
    return _parse_text(
        preserve_number_literals(text) if isinstance(data_type, NESTED_TYPES) else text,
        data_type,
    )


def _parse_text(text: Column, data_type: DataType) -> Column:
    # Parse one nesting level at a time so that an invalid element does not null out its siblings.
    if isinstance(data_type, ArrayType):
        items = F.from_json(text, "array<string>", PARSER_OPTIONS)
        return F.transform(items, lambda item: _parse_text(item, data_type.elementType))
    if isinstance(data_type, StructType):
        string_schema = StructType(
            [StructField(name, STRING) for name in data_type.names]
        )

        def parse_fields(raw_struct: Column) -> Column:
            return _rebuild_struct(
                raw_struct,
                data_type,
                lambda f: _parse_text(raw_struct[f.name], f.dataType),
            )

        return F.transform(
            F.array(F.from_json(text, string_schema, PARSER_OPTIONS)), parse_fields
        )[0]
    if data_type == STRING:
        return text
    cleaned_text = (
        remove_symbol(text, ",") if isinstance(data_type, NumericType) else text
    )
    return F.nullif(cleaned_text, F.lit("")).try_cast(data_type)


def _rebuild_struct(
    value: Column, struct_type: StructType, build_field: Callable[[StructField], Column]
) -> Column:
    return F.when(
        value.isNotNull(),
        F.struct(*(build_field(f).alias(f.name) for f in struct_type)),
    )


def convert_type(value: Column, source: DataType, target: DataType) -> Column:
    """Convert a value from type `source` to type `target`, matching struct fields by name."""
    type_classes = {type(source), type(target)}
    if source == target:
        return value
    if type_classes == {ArrayType}:
        return F.transform(
            value, lambda x: convert_type(x, source.elementType, target.elementType)
        )
    if type_classes == {MapType}:
        rekeyed_map = F.transform_keys(
            value, lambda k, _: convert_type(k, source.keyType, target.keyType)
        )
        value_types = (source.valueType, target.valueType)
        return F.transform_values(
            rekeyed_map, lambda _, v: convert_type(v, *value_types)
        )
    if type_classes == {StructType}:

        def convert_field(target_field: StructField) -> Column:
            if target_field.name not in source.names:
                return F.lit(None).cast(target_field.dataType)
            return convert_type(
                value[target_field.name],
                source[target_field.name].dataType,
                target_field.dataType,
            )

        return _rebuild_struct(value, target, convert_field)
    if all(
        issubclass(type_class, (NumericType, BooleanType))
        for type_class in type_classes
    ):
        return value.try_cast(target)
    return cast_from_text(cast_to_text(value, source), target)


def cast_to_exact_text(value: Column, data_type: DataType) -> Column:
    """Cast to string. Nested and floating-point types have no canonical form and return null."""
    if isinstance(data_type, (*NESTED_TYPES, FloatType, DoubleType)):
        return F.lit(None).cast("string")
    return cast_to_text(value, data_type)


def flatten_scalars(value: Column, data_type: DataType, *path_parts: Column) -> Column:
    """Recursively flatten a value into an array with the `place` and exact `value` of each scalar.

    `place` is the scalar's path: field names and array indices joined by `/`. Nulls, empty strings
    and strings that look like JSON arrays or objects are excluded.
    """
    empty_array = F.array().cast(SCALAR_ENTRIES_SCHEMA)
    if isinstance(data_type, ArrayType):
        element_entries = F.transform(
            value,
            lambda x, i: flatten_scalars(x, data_type.elementType, *path_parts, i),
        )
        return F.coalesce(F.flatten(element_entries), empty_array)
    if isinstance(data_type, StructType):
        field_entries = (
            flatten_scalars(value[f.name], f.dataType, *path_parts, F.lit(f.name))
            for f in data_type
        )
        return F.concat(*field_entries)
    path = F.concat_ws("/", *(part.cast("string") for part in path_parts))
    entry = F.struct(
        path.alias("place"), cast_to_exact_text(value, data_type).alias("value")
    )
    is_excluded = (
        F.left(value, F.lit(1)).isin("", "[", "{")
        if data_type == STRING
        else value.isNull()
    )
    return F.when(~is_excluded, F.array(entry)).otherwise(empty_array)
