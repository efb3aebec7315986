"""Column transformations that handle schema drift. Column names are matched case-insensitively."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from shelfline.config import (
    COUNT_FIELDS,
    FIELD_ALIASES,
    INDICATOR_FIELDS,
    LIST_FIELDS,
    REQUIRED_FIELDS,
    STAR_SHARE_FIELDS,
    DROPPED_FIELDS,
)
from shelfline.functions.numbers import parse_indicator, parse_price
from shelfline.functions.reviews import RAW_REVIEWS_SCHEMA, REVIEW_FIELDS

INT_FIELDS = (*INDICATOR_FIELDS, *COUNT_FIELDS, *STAR_SHARE_FIELDS)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


@cache
def applied(function: Callable[..., Column], name: str, *options: Hashable) -> Column:
    """Return `function(column, *options)` for the named column, cached across query plans.

    Building an expression takes one JVM call per node. For the cleaning rules that adds up to
    seconds, which a streaming query would otherwise spend on every micro-batch.
    """
    return function(column(name), *options)


def get_column_types(frame: DataFrame) -> dict[str, DataType]:
    """Map each lowercased column name to its data type."""
    return {field.name.lower(): field.dataType for field in frame.schema}


def existing_columns(frame: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the entries of `names` that are columns of `frame`."""
    column_types = get_column_types(frame)
    return [name for name in names if name.lower() in column_types]


def require_columns(
    frame: DataFrame, names: Iterable[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return `frame` unchanged, or raise a ValueError listing every missing column."""
    column_types = get_column_types(frame)
    missing = [name for name in names if name.lower() not in column_types]
    if missing:
        raise ValueError(f"the input lacks required columns: {', '.join(missing)}")
    return frame


def with_column_no_pushdown(frame: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown on an expensive expression.

    Catalyst would otherwise inline the expression into a later filter and evaluate it twice. It
    does not push a filter below the generator that produces its column.
    """
    return frame.withColumn(name, F.explode(F.array(expr)))


def drop_blank_names(frame: DataFrame, name: str = "goodsname") -> DataFrame:
    """Drop rows whose name is null or empty."""
    return frame.filter(F.col(name) != "")


def rename_aliases(
    frame: DataFrame, aliases: Mapping[str, str] = FIELD_ALIASES
) -> DataFrame:
    """Rename aliased columns to their canonical names. If both exist, the alias only fills nulls."""
    for alias, name in aliases.items():
        column_types = get_column_types(frame)
        if alias not in column_types:
            continue
        source_cols = [column(key) for key in (name, alias) if key in column_types]
        if (
            name == "reviewdetail"
            and len(source_cols) == 2
            and column_types[name] != column_types[alias]
        ):
            source_cols = [
                _to_raw_reviews(key, column_types[key]) for key in (name, alias)
            ]
        frame = frame.withColumn(name, F.coalesce(*source_cols)).drop(alias)
    return frame


def get_review_fields(data_type: DataType) -> list[str] | None:
    """Return a review array's lowercased field names, or None if it is not an array of structs."""
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        return [name.lower() for name in data_type.elementType.names]
    return None


def _to_raw_reviews(name: str, data_type: DataType) -> Column:
    fields = get_review_fields(data_type)
    if fields is None:
        return F.when(column(name).isNotNull(), F.array().cast(RAW_REVIEWS_SCHEMA))

    def to_review_struct(item: Column) -> Column:
        values = (item[key] if key in fields else F.lit(None) for key in REVIEW_FIELDS)
        return F.struct(
            *(v.cast("string").alias(key) for key, v in zip(REVIEW_FIELDS, values))
        )

    return F.transform(F.array_compact(column(name)), to_review_struct)


def drop_unwanted_columns(
    frame: DataFrame, names: Iterable[str] = DROPPED_FIELDS
) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    return frame.drop(*names)


def add_missing_columns(
    frame: DataFrame, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add missing columns: by default, null `capacity` and empty `detail` and `ingredients`."""
    if defaults is None:
        null_capacity = F.lit(None).cast("double")
        defaults = {
            "capacity": null_capacity,
            "detail": F.lit(""),
            "ingredients": F.lit(""),
        }
    column_types = get_column_types(frame)
    return frame.withColumns(
        {k: v for k, v in defaults.items() if k.lower() not in column_types}
    )


def encode_indicators(
    frame: DataFrame, names: Iterable[str] = INDICATOR_FIELDS
) -> DataFrame:
    """Encode yes/no columns as smallint. Numbers are not clamped; invalid values become null."""
    column_types = get_column_types(frame)

    def encode(name: str) -> Column:
        if isinstance(column_types[name.lower()], (BooleanType, IntegralType)):
            return F.col(name).try_cast("smallint")
        return applied(parse_indicator, name)

    return frame.withColumns(
        {name: encode(name) for name in existing_columns(frame, names)}
    )


def coerce_int_columns(
    frame: DataFrame, names: Iterable[str] = INT_FIELDS
) -> DataFrame:
    """Parse the named columns as 32-bit integers, allowing commas; anything else becomes 0."""
    column_types = get_column_types(frame)

    def coerce(name: str) -> Column:
        is_integral = isinstance(column_types[name.lower()], IntegralType)
        parsed = (
            F.col(name).try_cast("int") if is_integral else applied(parse_price, name)
        )
        return F.coalesce(parsed, F.lit(0))

    return frame.withColumns(
        {name: coerce(name) for name in existing_columns(frame, names)}
    )


def fill_nulls_by_type(frame: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    """Fill null strings with '' and null integers with 0. Other types keep their nulls."""
    skipped_names = {name.lower() for name in skip}
    fill_exprs = {}
    for field in frame.schema:
        if field.name.lower() in skipped_names or not field.nullable:
            continue
        if isinstance(field.dataType, StringType):
            fill_exprs[field.name] = F.coalesce(column(field.name), F.lit(""))
        elif isinstance(field.dataType, IntegralType):
            fill_exprs[field.name] = F.coalesce(
                column(field.name), F.lit(0).cast(field.dataType)
            )
    return frame.withColumns(fill_exprs)


def project_product(frame: DataFrame) -> DataFrame:
    """Drop the list columns that have child tables, keeping all others, including unknown ones."""
    return frame.drop(*LIST_FIELDS)


def narrow_indicators_for_load(frame: DataFrame) -> DataFrame:
    """Cast indicators to their 16-bit warehouse type; out-of-range values become null."""
    return encode_indicators(frame, INDICATOR_FIELDS)
