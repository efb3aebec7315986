"""Data quality checks for raw snapshot files (`path`, `landed_at`, `body`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.config import KNOWN_FIELDS, FeedGroup
from shelfline.functions.inference import infer_member_types
from shelfline.functions.json import marked_members
from shelfline.functions.paths import directory_of, file_name, name_date
from shelfline.operators.columns import applied
from shelfline.operators.snapshots import parse_bodies, explode_raw_fields


def profile_files(files_df: DataFrame) -> DataFrame:
    """Return each file's `readable` flag, record count and keys in their original spelling."""
    records = F.col("records")
    keys = F.sort_array(F.array_distinct(F.flatten(records["keys"])))
    parsed_df = parse_bodies(files_df, ignore_case=False)
    return parsed_df.withColumn("keys", F.coalesce(keys, F.array())).select(
        "path",
        records.isNotNull().alias("readable"),
        F.coalesce(F.array_size(records), F.lit(0)).cast("bigint").alias("records"),
        F.array_join("keys", ",").alias("fields"),
        F.size("keys").alias("field_count"),
    )


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """Return counts and the latest arrival time per directory, field spelling and JSON type."""
    fields_df = explode_raw_fields(files_df).withColumnRenamed("kind", "json_type")
    per_file_df = fields_df.groupBy("path", "landed_at", "field", "json_type").count()
    directory = directory_of(F.col("path")).alias("directory")
    return per_file_df.groupBy(directory, "field", "json_type").agg(
        F.sum("count").alias("records"),
        F.count("*").alias("files"),
        F.max("landed_at").alias("last_landed"),
    )


def infer_field_types(files_df: DataFrame) -> DataFrame:
    """Infer the `data_type` of each `field`, independently for each file.

    As in Spark's JSON reader with `prefersDecimal`, quoted numbers are inferred as decimals, empty
    strings and nulls are ignored, and conflicting types fall back to string. Unlike the reader,
    this handles any number of files in one job without merging their schemas.
    """
    types = infer_member_types(applied(marked_members, "body"))
    fields_df = files_df.select("path", types.alias("types")).select(
        "path", F.explode("types")
    )
    # Default VOID types to STRING, skipping backtick-quoted field names, which may contain "VOID".
    resolved_type = F.regexp_replace(
        "value", r"\G((?:`[^`]*+`|[^`V])*+)VOID", "$1STRING"
    )
    return fields_df.select(
        "path", F.col("key").alias("field"), resolved_type.alias("data_type")
    )


def infer_file_schemas(files_df: DataFrame) -> DataFrame:
    """Return the DDL `schema` for `scan_json_lenient` and the unknown fields per file with fields."""
    name = F.col("field")
    field_ddl = F.format_string(
        "`%s` %s", F.replace(name, F.lit("`"), F.lit("``")), "data_type"
    )
    unknown_field_ddl = F.when(~F.lower(name).isin(*KNOWN_FIELDS), field_ddl)

    def collect_ddl(definitions: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(definitions)), ", ")

    return (
        infer_field_types(files_df)
        .groupBy("path")
        .agg(
            F.count("*").cast("int").alias("field_count"),
            collect_ddl(field_ddl).alias("schema"),
            collect_ddl(unknown_field_ddl).alias("unknown_fields"),
        )
    )


def skip_reason(groups: Sequence[FeedGroup]) -> Column:
    """Return why every daily run skips `path` (`unlisted_directory` or `no_date`), else null."""
    path = F.col("path")
    is_listed = directory_of(path).isin([group.directory for group in groups])
    is_undated = name_date(file_name(path)).isNull()
    return F.when(~is_listed, "unlisted_directory").when(is_undated, "no_date")


def find_missed_files(files_df: DataFrame, groups: Sequence[FeedGroup]) -> DataFrame:
    """Find files that daily runs miss, with the reason: `unlisted_directory`, `no_date` or `late`."""
    delay_days = F.datediff(F.col("landed_at").cast("date"), "file_date")
    reason = F.coalesce(skip_reason(groups), F.when(delay_days > 0, "late"))
    dated_df = files_df.withColumn("file_date", name_date(file_name(F.col("path"))))
    missed_df = dated_df.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )
    days_late = F.when(F.col("reason") == "late", delay_days).alias("days_late")
    return missed_df.select("path", "reason", "file_date", days_late)
