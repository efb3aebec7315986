"""Parse whole snapshot files (`path`, `body`) into records, unusable files and per-file counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.config import (
    EXTRA_FIELDS,
    EXTRA_TYPES,
    FIELD_ALIASES,
    RETAINED_FIELDS,
    KNOWN_FIELDS,
)
from shelfline.functions import json
from shelfline.functions.casts import cast_from_text
from shelfline.functions.inference import infer_member_types
from shelfline.functions.numbers import parse_indicator, strict_int
from shelfline.operators.columns import applied, with_column_no_pushdown

CORRUPT = "corrupt"
NO_NAMES = "no_names"


def parse_bodies(
    files: DataFrame, ignore_case: bool = True, with_kinds: bool = False
) -> DataFrame:
    """Parse each file body into a `records` column, which is null if the body is corrupt."""
    records = applied(json.parse_records, "body", ignore_case, with_kinds)
    return with_column_no_pushdown(files, "records", records)


def classify_files(files: DataFrame) -> DataFrame:
    """Add `records` and `reason`, which is `corrupt`, `no_names`, or null for a usable file."""
    records = F.col("records")
    has_names = F.exists(
        records, lambda record: json.get_field_text(record, "goodsname").isNotNull()
    )
    reason = F.when(records.isNull(), CORRUPT).when(~has_names, NO_NAMES)
    return parse_bodies(files).withColumn("reason", reason)


def get_unusable_files(files: DataFrame) -> DataFrame:
    """Return the files that yield no products, with their `reason` and `body` for later repair."""
    return classify_files(files).filter(F.col("reason").isNotNull()).drop("records")


def _raw_field(record: Column, name: str) -> Column:
    canonical_name = FIELD_ALIASES.get(name, name)
    if canonical_name == "flaglist":
        return json.extract_flag_labels(record)
    if canonical_name == "reviewdetail":
        return json.parse_review_items(json.get_field_text(record, name))
    return json.get_field_text(record, name)


def _unknown_fields(record: Column) -> Column:
    unknown_keys = F.array_distinct(
        F.filter(record["keys"], lambda key: ~key.isin(*KNOWN_FIELDS))
    )
    entries = F.transform(
        unknown_keys, lambda key: F.struct(key, json.get_field_text(record, key))
    )
    return F.map_from_entries(entries)


def _unknown_members(body: Column) -> Column:
    def is_unknown(key: Column) -> Column:
        return ~key.isin(*KNOWN_FIELDS)

    # Only files with unknown fields need the slower parse that detects JSON value types.
    has_unknown_fields = F.exists(F.flatten("records.keys"), is_unknown)
    members = F.filter(
        json.marked_members(body), lambda member: is_unknown(F.lower(member.key))
    )
    return F.when(has_unknown_fields, members)


def explode_file_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per record with the retained raw fields, reading each body once.

    An unusable file yields a single row with a null `record_id` and its `reason` and `body`.
    Unknown fields are stored as strings in the `extra_fields` map, keyed by lowercase name.
    `extra_types` holds their original names and the common type inferred from the file's values.
    """
    passthrough_columns = [
        name for name in files.columns if name not in ("path", "body")
    ]
    is_usable = F.col("reason").isNull()
    rows = classify_files(files).select(
        F.col("path").alias("source_path"),
        *passthrough_columns,
        "reason",
        F.when(~is_usable, F.col("body")).alias("body"),
        F.when(F.col("records").isNotNull(), F.size("records"))
        .otherwise(0)
        .alias("file_records"),
        infer_member_types(applied(_unknown_members, "body"), ignore_case=True).alias(
            EXTRA_TYPES
        ),
        F.when(is_usable, F.col("records")).alias("records"),
    )
    rows = rows.select("*", F.posexplode_outer("records").alias("position", "record"))
    return rows.select(
        "source_path",
        *passthrough_columns,
        "reason",
        "body",
        "file_records",
        F.col("position").cast("bigint").alias("record_id"),
        *(applied(_raw_field, "record", name).alias(name) for name in RETAINED_FIELDS),
        applied(_unknown_fields, "record").alias(EXTRA_FIELDS),
        EXTRA_TYPES,
    )


def select_records(exploded: DataFrame) -> DataFrame:
    """Select the raw records from the output of `explode_file_records`."""
    records = exploded.filter(F.col("record_id").isNotNull())
    return records.drop("reason", "body", "file_records", "landed_at", "bytes")


def summarize_files(exploded: DataFrame) -> DataFrame:
    """Reduce the output of `explode_file_records` to one row per file.

    Each row has the file's record count and, if the file is unusable, its body.
    """
    first_rows = exploded.filter(F.coalesce("record_id", F.lit(0)) == 0)
    record_columns = ("record_id", *RETAINED_FIELDS, EXTRA_FIELDS)
    return first_rows.drop(*record_columns).withColumnRenamed("file_records", "records")


def read_fields(
    files: DataFrame, text_fields: Sequence[str], indicator_fields: Sequence[str] = ()
) -> DataFrame:
    """Return one raw row per record of each parseable file, with `path` and the given fields."""
    records = parse_bodies(files).select("path", F.explode("records").alias("record"))

    def get_text(name: str) -> Column:
        return json.get_field_text(F.col("record"), name.lower())

    return records.select(
        "path",
        *(get_text(name).alias(name) for name in text_fields),
        *(
            parse_indicator(get_text(name), strict_int(get_text(name))).alias(name)
            for name in indicator_fields
        ),
    )


def explode_raw_fields(files: DataFrame) -> DataFrame:
    """Explode files into one row per record and key.

    Each row has the file's columns, the `field` name in its original case, its `text` and `kind`.
    """
    passthrough_columns = [name for name in files.columns if name != "body"]
    record, field = F.col("record"), F.col("field")
    return (
        parse_bodies(files, ignore_case=False, with_kinds=True)
        .select(*passthrough_columns, F.explode("records").alias("record"))
        .withColumn("field", F.explode(F.array_distinct(record["keys"])))
        .select(
            *passthrough_columns,
            field,
            json.get_field_text(record, field).alias("text"),
            json.get_field_kind(record, field).alias("kind"),
        )
    )


def with_extra_columns(products: DataFrame, schema: StructType | str) -> DataFrame:
    """Add the unknown fields in `schema` as typed columns; values that fail to cast become null.

    This lets a consumer pin a type even if the stored column has been widened.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    extra_fields = F.col(EXTRA_FIELDS)
    typed_columns = {
        field.name: cast_from_text(extra_fields[field.name.lower()], field.dataType)
        for field in fields
    }
    return products.withColumns(typed_columns)
