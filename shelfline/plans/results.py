"""Summaries of job output, computed by reading back the written data."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfline.config import (
    EXTRA_TYPES,
    FLAG_KIND,
    TABLE_KINDS,
    PRODUCT_KIND,
    REVIEW_KIND,
)
from shelfline.datatypes import FIELD
from shelfline.functions.casts import (
    SCALAR_ENTRIES_SCHEMA,
    cast_to_exact_text,
    flatten_scalars,
)
from shelfline.operators.columns import column
from shelfline.operators.normalize import union_table_kinds, union_all
from shelfline.plans.loading import Rejections
from shelfline.schemas import WarehouseTable, column_names
from shelfline.sinks.typed_fields import RESERVED_NAMES, to_field_name
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.curated import scan_text_column
from shelfline.sources.footers import scan_by_footer

ROW_COUNT_COLUMNS = {
    PRODUCT_KIND: "product_rows",
    FLAG_KIND: "flag_rows",
    REVIEW_KIND: "review_rows",
}
FIELD_VALUES_SCHEMA = (
    "path string, goodsname string, field string, data_type string, value string"
)
WIDTH_CHANGES_SCHEMA = (
    "table_name string, column_name string, old_width int, new_width int, max_bytes int, "
    "first_rows bigint, row_count bigint"
)


def count_rows_by_kind(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Count `product_rows`, `flag_rows` and `review_rows`, grouped by `keys`."""
    counts = (
        F.count_if(F.col("kind") == kind).alias(name)
        for kind, name in ROW_COUNT_COLUMNS.items()
    )
    return union_table_kinds(tables, *keys).groupBy(*keys).agg(*counts)


def count_rows_by_group(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count files, rows and distinct product names per feed, source group and kind."""
    combined_df = union_table_kinds(
        tables, "feed", "source_group", "source_path", "goodsname"
    )
    return combined_df.groupBy("feed", "source_group", "kind").agg(
        F.count_distinct("source_path").alias("files"),
        F.count("*").alias("row_count"),
        F.count_distinct("goodsname").alias("names"),
    )


def count_rows_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """Count rows and distinct product names in each snapshot folder under `root`."""
    names_df = scan_text_column(spark, root, "goodsname")
    kind = F.regexp_extract(
        "folder", rf"(?:\A|/)pp_[^/]*_({'|'.join(TABLE_KINDS)})\z", 1
    )
    return (
        names_df.withColumn("kind", kind)
        .filter(F.col("kind") != "")
        .groupBy("folder", "kind")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("goodsname").alias("names"),
        )
    )


def extract_file_field_values(spark: SparkSession, root: str) -> DataFrame:
    """Unpivot the unknown fields of the product files under `root` to one row per product and field.

    `field` keeps the spelling used in that file and `data_type` is the stored column type.
    `value` is the value as a string, or null for doubles, arrays and structs.
    """

    @cache
    def build_field_struct(name: str, data_type: DataType) -> Column:
        return F.struct(
            F.lit(to_field_name(name)).alias("name"),
            F.lit(data_type.simpleString()).alias("data_type"),
            cast_to_exact_text(column(name), data_type).alias("value"),
        )

    dfs = [spark.createDataFrame([], FIELD_VALUES_SCHEMA)]
    known_columns = {*column_names(PRODUCT_KIND), *RESERVED_NAMES}
    original_names = F.filter(
        F.map_keys(EXTRA_TYPES), lambda field: F.lower(field) == F.col("name")
    )
    is_product = F.col("path").rlike(rf"_{PRODUCT_KIND}/[^/]*\z")

    def has_unknown_columns(names: Collection[str]) -> bool:
        return {"goodsname", EXTRA_TYPES} <= set(names) and not set(
            names
        ) <= known_columns

    for scan_df in scan_by_footer(
        spark,
        [root],
        where=is_product,
        having=has_unknown_columns,
        recursiveFileLookup=True,
    ):
        unknown_fields = [f for f in scan_df.schema if f.name not in known_columns]
        values = F.inline(
            F.array(*(build_field_struct(f.name, f.dataType) for f in unknown_fields))
        )
        unpivoted_df = scan_df.select("source_path", "goodsname", EXTRA_TYPES, values)
        field = F.explode(original_names).alias("field")
        dfs.append(
            unpivoted_df.select(_path(), "goodsname", field, "data_type", "value")
        )
    return union_all(dfs)


def extract_table_field_values(products_df: DataFrame) -> DataFrame:
    """Flatten a dated table's unknown fields to one row per product and scalar, at any depth.

    `data_type` is the type of the top-level `field`. See `flatten_scalars` for `place` and `value`.
    """

    def build_field_struct(field: str, column_name: str, data_type: DataType) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            F.lit(data_type.simpleString()).alias("data_type"),
            flatten_scalars(column(column_name), data_type).alias("scalars"),
        )

    unknown_fields = [field for field in products_df.schema if FIELD in field.metadata]
    fields = F.array(
        *(
            build_field_struct(f.metadata[FIELD], f.name, f.dataType)
            for f in unknown_fields
        )
    )
    typed_fields = fields.cast(
        f"array<struct<field: string, data_type: string, scalars: {SCALAR_ENTRIES_SCHEMA}>>"
    )
    unpivoted_df = products_df.select(
        _path(), "goodsname", F.inline_outer(typed_fields)
    )
    return unpivoted_df.select(
        "path", "goodsname", "field", "data_type", F.inline("scalars")
    )


def _path() -> Column:
    return F.col("source_path").alias("path")


def read_loaded_rows(
    warehouse: Warehouse, tables: Iterable[WarehouseTable]
) -> DataFrame:
    """Read and union warehouse tables of the same kind, adding a `table_name` column."""
    return union_all(
        warehouse.read(table).select(F.lit(table.name).alias("table_name"), "*")
        for table in tables
    )


def summarize_loads(warehouse: Warehouse, rejections: Rejections) -> DataFrame:
    """Return summary statistics and the rejected row count for each loaded table, even if empty."""

    def summarize_table(table: WarehouseTable) -> DataFrame:
        ingredient_columns = [
            c.name for c in table.columns if c.source == "ingredients"
        ]
        ingredient_count = (
            F.count_if(F.col(ingredient_columns[0]) != "")
            if ingredient_columns
            else F.lit(None)
        )
        return warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("goodsname").alias("names"),
            F.count_if(F.col("createdat").isNull()).alias("null_times"),
            F.min("createdat").alias("first_created"),
            F.max("createdat").alias("last_created"),
            ingredient_count.cast("bigint").alias("with_ingredient"),
            F.lit(rejections[table]).cast("bigint").alias("rejected"),
        )

    return union_all(map(summarize_table, rejections))


def describe_table_columns(
    warehouse: Warehouse, tables: Iterable[WarehouseTable]
) -> DataFrame:
    """Return one row per table column reported by the warehouse, with the table's row count."""

    def describe_table(table: WarehouseTable) -> DataFrame:
        columns = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(sql_type).alias("sql_type"),
            )
            for position, (name, sql_type) in enumerate(
                warehouse.describe(table), start=1
            )
        ]
        row_count_df = warehouse.read(table).agg(F.count("*").alias("row_count"))
        return row_count_df.select(
            F.lit(table.name).alias("table_name"),
            F.inline(F.array(*columns)),
            "row_count",
        )

    return union_all(map(describe_table, tables))


def summarize_width_changes(
    warehouse: Warehouse,
    old_table: WarehouseTable,
    new_table: WarehouseTable,
    initial_row_count: int,
) -> DataFrame:
    """Return old and new widths, max byte length and table row counts per crawled text column."""
    columns = [
        F.struct(
            F.lit(new.name).alias("column_name"),
            F.lit(old.width).alias("old_width"),
            F.lit(new.width).alias("new_width"),
            F.max(F.octet_length(new.name)).alias("max_bytes"),
        )
        for old, new in zip(old_table.columns, new_table.columns)
        if new.width and new.name != "capacity"
    ]
    aggregations = (F.array(*columns).alias("columns"), F.count("*").alias("row_count"))
    return (
        warehouse.read(new_table)
        .agg(*aggregations)
        .select(
            F.lit(new_table.name).alias("table_name"),
            F.inline("columns"),
            F.lit(initial_row_count).cast("bigint").alias("first_rows"),
            "row_count",
        )
    )
