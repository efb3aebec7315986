"""Type inference and type widening for JSON values.

Both follow Spark's JSON reader with `prefersDecimal` enabled. `VOID` is the type of nulls, empty
strings and the elements of empty arrays. It is compatible with every type, so it does not affect
the result. Widening is commutative and associative, so a table's schema does not depend on the
order in which its files arrive.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Hashable, Iterable
from decimal import Decimal
from functools import cache, reduce

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

MAX_DECIMAL_PRECISION = 38
#: Arrays and objects nested deeper than this are kept as JSON strings.
MAX_NESTING_DEPTH = 16
# Integral types from narrowest to widest, mapped to their equivalent decimal precision.
INTEGRAL_TYPE_PRECISION = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 20}
NUMBER_PATTERN = re.compile(
    r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,9})?"
)

VOID, STRING = NullType(), StringType()
#: Column metadata keys for an unknown field: its raw name and its inferred type, with `VOID` kept.
FIELD, INFERRED = "field", "inferred"


def wider(left: DataType, right: DataType) -> DataType:
    """Return the narrowest common type, falling back to string for incompatible types."""
    if left == right or VOID in (left, right):
        return right if left == VOID else left
    type_classes = {type(left), type(right)}
    if type_classes == {ArrayType}:
        return ArrayType(wider(left.elementType, right.elementType))
    if type_classes == {MapType}:
        return MapType(
            wider(left.keyType, right.keyType), wider(left.valueType, right.valueType)
        )
    if type_classes == {StructType}:
        return _build_struct_type(
            (field.name, field.dataType) for field in (*left, *right)
        )
    if not all(issubclass(type_class, NumericType) for type_class in type_classes):
        return STRING
    if type_classes <= INTEGRAL_TYPE_PRECISION.keys():
        return max(type_classes, key=INTEGRAL_TYPE_PRECISION.get)()
    if type_classes & {FloatType, DoubleType}:
        return DoubleType()
    int_digits, scale = map(
        max,
        zip(_get_integer_digits_and_scale(left), _get_integer_digits_and_scale(right)),
    )
    return (
        DecimalType(int_digits + scale, scale)
        if int_digits + scale <= MAX_DECIMAL_PRECISION
        else DoubleType()
    )


def _get_integer_digits_and_scale(numeric_type: DataType) -> tuple[int, int]:
    if isinstance(numeric_type, DecimalType):
        return numeric_type.precision - numeric_type.scale, numeric_type.scale
    return INTEGRAL_TYPE_PRECISION[type(numeric_type)], 0


def _build_struct_type(fields: Iterable[tuple[str, DataType]]) -> StructType:
    field_types = {}
    for name, data_type in fields:
        field_types[name] = wider(field_types.get(name, VOID), data_type)
    return StructType(
        [StructField(name, field_types[name]) for name in sorted(field_types)]
    )


def widen_field(left: StructField, right: StructField) -> StructField:
    """Merge two fields into one with their common type, keeping the name of `left`."""
    if INFERRED in left.metadata and INFERRED in right.metadata:
        inferred_type = wider(
            from_ddl(left.metadata[INFERRED]), from_ddl(right.metadata[INFERRED])
        )
        return build_inferred_field(left.name, left.metadata[FIELD], inferred_type)
    if left.dataType == right.dataType and INFERRED not in left.metadata:
        return left
    return StructField(left.name, storable(wider(left.dataType, right.dataType)))


def build_inferred_field(
    name: str, raw_name: str, inferred_type: DataType
) -> StructField:
    """Build the column `name` for a raw field, tracking unresolved (`VOID`) types in metadata."""
    return StructField(
        name,
        storable(inferred_type),
        metadata={FIELD: raw_name, INFERRED: to_ddl(inferred_type)},
    )


def map_leaf_types(
    data_type: DataType, func: Callable[[DataType], DataType]
) -> DataType:
    """Recursively apply `func` to each leaf type in `data_type`."""
    if isinstance(data_type, ArrayType):
        return ArrayType(map_leaf_types(data_type.elementType, func))
    if isinstance(data_type, StructType) and _has_valid_field_names(data_type):
        fields = (
            StructField(f.name, map_leaf_types(f.dataType, func)) for f in data_type
        )
        return StructType(list(fields))
    return func(data_type)


def _has_valid_field_names(struct_type: StructType) -> bool:
    return (
        0
        < len(struct_type)
        == len({name.lower() for name in struct_type.names if name})
    )


def storable(data_type: DataType) -> DataType:
    """Replace types that Parquet cannot store with strings.

    This applies to `VOID` and to structs with no fields, an empty field name, or field names that
    differ only in case.
    """
    unsupported_types = (NullType, StructType)
    return map_leaf_types(
        data_type, lambda leaf: STRING if isinstance(leaf, unsupported_types) else leaf
    )


def to_ddl(data_type: DataType) -> str:
    """Format a type as a DDL string with quoted field names."""
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{to_ddl(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"`{f.name.replace('`', '``')}`: {to_ddl(f.dataType)}" for f in data_type
        )
        return f"STRUCT<{', '.join(fields)}>"
    return data_type.simpleString().upper()


@cache
def from_ddl(text: str) -> DataType:
    return StructType.fromDDL(f"value {text}")["value"].dataType


def outline(marked: str | None) -> Hashable:
    """Return a hashable type signature for a value as encoded by `json.marked_members`.

    Many values share a signature, so only a few Spark types need to be built.
    """
    if marked and marked[0] in "[{tf":
        return _get_type_signature(
            json.loads(marked, parse_int=str, object_pairs_hook=tuple),
            MAX_NESTING_DEPTH,
        )
    return _get_type_signature(marked, 0)


def _get_type_signature(value, max_depth: int) -> Hashable:
    if isinstance(value, str):
        return _get_scalar_signature(value)
    if value is None or isinstance(value, bool):
        return (NullType,) if value is None else (BooleanType,)
    if not max_depth:
        return (StringType,)
    if isinstance(value, list):
        return ArrayType, frozenset(
            _get_type_signature(item, max_depth - 1) for item in value
        )
    return StructType, frozenset(
        (key, _get_type_signature(item, max_depth - 1)) for key, item in value
    )


def _get_scalar_signature(marked: str) -> Hashable:
    if marked == " ":
        return (NullType,)
    is_quoted = marked[0] == " "
    text = marked[1:].replace(",", "") if is_quoted else marked
    if NUMBER_PATTERN.fullmatch(text):
        number = Decimal(text)
        if not is_quoted and text.lstrip("-").isdigit() and -(2**63) <= number < 2**63:
            return (LongType,)
        _, digits, exponent = number.as_tuple()
        # As in Spark, a quoted number whose scale exceeds its precision, like "0.05", is a string.
        precision = len(digits) if is_quoted else max(len(digits), -exponent)
        if 0 <= -exponent <= precision <= MAX_DECIMAL_PRECISION:
            return DecimalType, precision, -exponent
    return (StringType,) if is_quoted else (DoubleType,)


def infer_type_from_signatures(signatures: Iterable[Hashable]) -> DataType:
    """Return the narrowest common type for values with the given type signatures."""

    def build_type(type_class: type, *type_args) -> DataType:
        if type_class is ArrayType:
            return ArrayType(infer_type_from_signatures(*type_args))
        if type_class is StructType:
            return _build_struct_type(
                (key, build_type(*field_signature))
                for key, field_signature in type_args[0]
            )
        return type_class(*type_args)

    return reduce(wider, (build_type(*signature) for signature in signatures), VOID)
