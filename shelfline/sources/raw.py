"""Readers for raw JSON snapshot files.

Jobs read whole files as rows of `path`, `bytes`, `landed_at` and `body`, with `path` relative to
the lake root. This covers any number of files in one scan and lets each be parsed independently.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from shelfline.config import FeedGroup
from shelfline.datatypes import wider
from shelfline.functions.casts import convert_type
from shelfline.functions.json import COMMENT_PATTERN, PARSER_OPTIONS, text_maps
from shelfline.functions.paths import directory_of
from shelfline.operators.columns import existing_columns, with_column_no_pushdown
from shelfline.sources.listing import FileListing, ListingOptions, list_files
from shelfline.storage import Storage, escape_glob

CORRUPT_RECORD = "_corrupt_record"


def format_run_date(run_date: str | dt.date) -> str:
    """Format a run date as `yyyyMMdd`, as used in file names. Raises if the date is invalid."""
    if not isinstance(run_date, dt.date):
        if not re.fullmatch(r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}", run_date):
            raise ValueError(f"not a run date: {run_date!r}")
        run_date = dt.date.fromisoformat(run_date)
    return f"{run_date.year:04}{run_date.month:02}{run_date.day:02}"


def scan_files(
    spark: SparkSession,
    root: str,
    paths: Sequence[str],
    name_glob: str = "*",
    skipped: Sequence[str] = (),
) -> DataFrame:
    """Recursively read all files in `paths`, which are files, directories or globs under `root`.

    Includes empty files and files whose name starts with `_` or `.`. Directories with such names
    hold in-progress output and are excluded, as are `skipped` ones and markers like `_SUCCESS`.
    """
    storage = Storage(spark, root)
    depth = storage.absolute(root).count("/")
    patterns = [
        "/".join(storage.absolute(path).split("/")[depth + 1 :]) for path in paths
    ]
    options = ListingOptions(name_glob=name_glob, skipped=tuple(skipped))
    listing = list_files(spark, root, patterns, options)
    paths_to_check = paths if len(paths) > 1 or not listing.count else []
    if missing_paths := [path for path in paths_to_check if not storage.matches(path)]:
        raise FileNotFoundError(", ".join(missing_paths))
    return listing.read()


def filter_files_by_group(
    files_df: DataFrame, groups: Sequence[FeedGroup]
) -> DataFrame:
    """Keep files directly in a group's directory and add its `feed` and `source_group`."""
    groups_by_directory = {group.directory: group for group in reversed(groups)}
    directory = directory_of(F.col("path"))

    def lookup(attribute: str) -> Column:
        pairs = [
            (key, getattr(group, attribute))
            for key, group in groups_by_directory.items()
        ]
        mapping = F.create_map(*(F.lit(item) for pair in pairs for item in pair))
        return mapping.cast("map<string,string>")[directory]

    matched_df = files_df.filter(
        directory.isin(*groups_by_directory) if groups_by_directory else F.lit(False)
    )
    return matched_df.withColumns(
        {"feed": lookup("feed"), "source_group": lookup("name")}
    )


def list_snapshots(
    spark: SparkSession,
    root: str,
    groups: Sequence[FeedGroup],
    name_glob: str = "*",
    scratch: str | None = None,
) -> FileListing:
    """List the files directly in each group's directory, tagged with their group.

    Hidden and marker files are included. A missing directory is treated as empty.
    """
    directories = [escape_glob(group.directory) for group in groups]
    options = ListingOptions(recursive=False, work_files=True, name_glob=name_glob)
    listing = list_files(spark, root, directories, options, scratch)
    return replace(listing, files=filter_files_by_group(listing.files, groups))


def scan_snapshots_for_date(
    spark: SparkSession, root: str, groups: Sequence[FeedGroup], run_date: str | dt.date
) -> DataFrame:
    """Read the groups' files whose name contains the run date, without opening any others."""
    return list_snapshots(spark, root, groups, f"*{format_run_date(run_date)}*").read()


def scan_json_lenient(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read whole JSON files and parse them with `parse_json_lenient`, allowing relaxed syntax.

    File discovery follows `scan_files`, and `source_path` holds each file's absolute path.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files_df = scan_files(spark, Storage(spark, paths[0]).qualified("/"), paths)
    return parse_json_lenient(
        files_df.withColumn("path", F.concat(F.lit("/"), "path")), schema
    )


def parse_json_lenient(
    files_df: DataFrame, schema: StructType | str | None = None
) -> DataFrame:
    """Parse each file's `body` into one typed row per record, with its `path` as `source_path`.

    Without a schema, Spark infers one in an extra pass over all bodies, preferring decimals.
    Keys that differ only in case are merged into one column of their widest type. With a schema,
    values that do not match their type become null. A malformed or empty body produces one row
    with its text in `_corrupt_record`; see `capture_corrupt_json`.
    """
    body = F.col("body")
    is_parseable = F.forall(text_maps(body), lambda record_map: record_map.isNotNull())
    user_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    full_schema = user_schema or _infer_schema(
        files_df.select(F.when(is_parseable, body).otherwise("?"))
    )
    record_schema = StructType(
        [field for field in full_schema if field.name != CORRUPT_RECORD]
    )

    is_array = body.rlike(rf"(?s)\A(?:\s|{COMMENT_PATTERN})*+\[")
    parsed_array = F.from_json(body, ArrayType(record_schema), PARSER_OPTIONS)
    parsed = F.when(is_array, parsed_array).otherwise(
        F.array(F.from_json(body, record_schema, PARSER_OPTIONS))
    )
    # Reference fields by position because Spark resolves names case-insensitively.
    positional_schema = StructType(
        [StructField(str(i), f.dataType) for i, f in enumerate(record_schema)]
    )
    df = with_column_no_pushdown(
        files_df,
        "records",
        F.when(is_parseable, parsed).cast(ArrayType(positional_schema)),
    )
    df = df.select(
        F.col("path").alias("source_path"),
        F.when(F.col("records").isNull(), body).alias(CORRUPT_RECORD),
        F.coalesce("records", F.array(F.lit(None))).alias("records"),
    ).withColumn("record", F.explode("records"))

    case_variants = defaultdict(list)
    for index, field in enumerate(record_schema):
        case_variants[field.name.lower()].append((F.col("record")[str(index)], field))

    def coalesce_variants(variants: list[tuple[Column, StructField]]) -> Column:
        common_type = reduce(wider, (field.dataType for _, field in variants))
        values = (
            convert_type(value, field.dataType, common_type)
            for value, field in variants
        )
        return F.coalesce(*values).alias(variants[0][1].name)

    corrupt_columns = (
        [CORRUPT_RECORD] if user_schema or CORRUPT_RECORD in full_schema.names else []
    )
    return df.select(
        *corrupt_columns, *map(coalesce_variants, case_variants.values()), "source_path"
    )


def _infer_schema(bodies_df: DataFrame) -> StructType:
    """Infer the schema in a case-sensitive session to preserve keys that differ only in case."""
    case_sensitive_spark = bodies_df.sparkSession.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    reader = case_sensitive_spark.read.options(
        **PARSER_OPTIONS, prefersDecimal=True, columnNameOfCorruptRecord=CORRUPT_RECORD
    )
    return reader.json(bodies_df.rdd.map(lambda row: row[0])).schema


def capture_corrupt_json(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `scan_json_lenient` into parsed records and corrupt records."""
    if not existing_columns(df, [CORRUPT_RECORD]):
        df = df.withColumn(CORRUPT_RECORD, F.lit(None).cast("string"))
    is_corrupt = F.col(CORRUPT_RECORD).isNotNull()
    return df.filter(~is_corrupt).drop(CORRUPT_RECORD), df.filter(is_corrupt)
