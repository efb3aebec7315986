"""Pure-Python reference that infers an unknown field's type from all of its values at once.

A type is represented as a type name, a `(precision, scale)` tuple for a decimal, a list holding
the element type for an array, or a dict of field types for a struct.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

from shelfline.config import KNOWN_FIELDS
from tests.brute_force import (
    JsonFloat,
    JsonObject,
    clean_name,
    json_type_name,
    parse_records,
    to_text,
)


def parse_number(value) -> Decimal | None:
    if json_type_name(value) == "number":
        return Decimal(to_text(value))
    if json_type_name(value) == "string" and re.fullmatch(
        r"[+-]?[0-9][0-9,]*(\.[0-9]+)?", value
    ):
        number = Decimal(value.replace(",", ""))
        return number if number.adjusted() >= -1 else None
    return None


def infer_type(values: list):
    values = [value for value in values if value is not None and value != ""]
    json_types = {
        json_type_name(value) if parse_number(value) is None else "number"
        for value in values
    }
    if json_types == {"array"}:
        return [infer_type([item for value in values for item in value])]
    if json_types == {"object"}:
        names = sorted({name for value in values for name, _ in value})
        field_types = {
            name: infer_type([dict(value).get(name) for value in values])
            for name in names
        }
        return field_types or "string"
    if json_types != {"number"}:
        return "boolean" if json_types == {"boolean"} else "string"
    decimals = [
        parse_number(v) for v in values if not (isinstance(v, int) and abs(v) < 2**63)
    ]
    if not decimals:
        return "bigint"
    scale = max(-number.as_tuple().exponent for number in decimals)
    int_digits = max(
        20 * (len(decimals) < len(values)),
        *(number.adjusted() + 1 for number in decimals),
    )
    return (int_digits + scale, scale) if int_digits + scale <= 38 else "double"


def format_type(dtype) -> str:
    if isinstance(dtype, list):
        return f"array<{format_type(dtype[0])}>"
    if isinstance(dtype, dict):
        return f"struct<{','.join(f'{name}:{format_type(field_type)}' for name, field_type in dtype.items())}>"
    return dtype if isinstance(dtype, str) else "decimal({},{})".format(*dtype)


def cast_value(value, dtype):
    """Cast a value to `dtype`. A decimal becomes a `JsonFloat` formatted to the type's scale."""
    if value is None or dtype == "string":
        return to_text(value)
    if value == "":
        return None
    if isinstance(dtype, list):
        return [cast_value(item, dtype[0]) for item in value]
    if isinstance(dtype, dict):
        members = {} if value == "{}" else dict(value)
        return JsonObject(
            (name, cast_value(members.get(name), dtype[name])) for name in dtype
        )
    return (
        JsonFloat(f"{parse_number(value):.{dtype[1]}f}")
        if isinstance(dtype, tuple)
        else value
    )


def collect_unknown_field_values(body: str) -> dict[str, list]:
    values = defaultdict(list)
    for key, value in (pair for record in parse_records(body) or [] for pair in record):
        if key.lower() not in KNOWN_FIELDS:
            values[key].append(value)
    return values


def _iter_populated_fields(files: dict[str, str]) -> Iterator[tuple]:
    for path, body in files.items():
        field_types = {
            field: infer_type(values)
            for field, values in collect_unknown_field_values(body).items()
        }
        for record in parse_records(body) or []:
            if name := clean_name(to_text(record.last("goodsname"))):
                for field, dtype in field_types.items():
                    value = cast_value(record.last(field.lower()), dtype)
                    default = {"string": "", "bigint": 0}.get(format_type(dtype))
                    yield path, name, field, dtype, default if value is None else value


def _format_exact_value(value, dtype) -> str | None:
    return (
        None if dtype == "double" or isinstance(dtype, (list, dict)) else to_text(value)
    )


def get_file_typed_values(files: dict[str, str]) -> list[tuple]:
    """Return each product's unknown fields, with types inferred per file."""
    return [
        (*row, format_type(dtype), _format_exact_value(value, dtype))
        for *row, dtype, value in _iter_populated_fields(files)
    ]


def get_table_typed_values(files: dict[str, str]) -> list[tuple]:
    """Return each scalar in the products' unknown fields, with types inferred across all files."""
    values_by_field = defaultdict(list)
    for field, values in (
        pair
        for body in files.values()
        for pair in collect_unknown_field_values(body).items()
    ):
        values_by_field[field.lower()] += values
    field_types = {
        field: infer_type(values) for field, values in values_by_field.items()
    }
    return [
        (path, name, field.lower(), format_type(dtype), *scalar)
        for path, name, field, _, value in _iter_populated_fields(files)
        for dtype in [field_types[field.lower()]]
        for scalar in _flatten_scalars(cast_value(value, dtype), dtype)
    ]


def _flatten_scalars(value, dtype, *field_path: str) -> Iterator[tuple]:
    if value is None or dtype == "string" and value[:1] in ("", "[", "{"):
        return
    if isinstance(dtype, list):
        for index, item in enumerate(value):
            yield from _flatten_scalars(item, dtype[0], *field_path, str(index))
    elif isinstance(dtype, dict):
        for name, member in value:
            yield from _flatten_scalars(member, dtype[name], *field_path, name)
    else:
        yield "/".join(field_path), _format_exact_value(value, dtype)
