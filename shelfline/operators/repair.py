"""Recover complete records from files that the cleaning pipeline parses partially or not at all.

Truncated downloads, trailing commas and JSON Lines all cause valid records to be skipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.json import (
    COMMENT_PATTERN,
    STRING,
    is_single_json_value,
    parse_records,
)
from shelfline.operators.columns import with_column_no_pushdown
from shelfline.operators.snapshots import parse_bodies

OBJECT_START_PATTERN = re.compile(
    rf"(?:[\s,\[\]]++|{COMMENT_PATTERN})*+\{{", re.S | re.A
)
# Ignore braces inside strings and comments.
NEXT_BRACE_PATTERN = re.compile(
    rf"""(?:[^{{}}"'/]++|{STRING}|{COMMENT_PATTERN})*+([{{}}])""", re.S
)


def _iter_json_objects(body: str) -> Iterator[str]:
    end = 0
    while start_match := OBJECT_START_PATTERN.match(body, end):
        depth, end = 1, start_match.end()
        while depth:
            if not (brace_match := NEXT_BRACE_PATTERN.match(body, end)):
                return
            depth = depth + (1 if brace_match[1] == "{" else -1)
            end = brace_match.end()
        yield body[start_match.end() - 1 : end]


def extract_leading_objects(body: Column) -> Column:
    """Extract each top-level JSON object as a string, stopping at the first structural error.

    A regex alone cannot balance braces, so this uses a Python UDF.
    """

    def split_objects(bodies: pa.Array) -> pa.Array:
        objects_per_body = [
            list(_iter_json_objects(text or "")) for text in bodies.to_pylist()
        ]
        return pa.array(objects_per_body, pa.list_(pa.string()))

    return F.arrow_udf(split_objects, "array<string>")(body)


def repair_files(files_df: DataFrame) -> DataFrame:
    """Return the files with recoverable records, rebuilding `body` to hold all complete records.

    `records_read` is the number of records parsed from the original body, and `records` is the
    number in the repaired one. The result can be passed to `clean_files` in place of the originals.
    """
    parsed_count = F.coalesce(F.array_size("records"), F.lit(0))
    counted_df = (
        parse_bodies(files_df).withColumn("records_read", parsed_count).drop("records")
    )
    # Only corrupt files and files with content after the first JSON value reach the Python worker.
    counted_df = counted_df.filter(
        (F.col("records_read") == 0) | ~is_single_json_value(F.col("body"))
    )
    objects = F.col("objects")
    candidates_df = with_column_no_pushdown(
        counted_df, "objects", extract_leading_objects(F.col("body"))
    )
    candidates_df = candidates_df.filter(F.size(objects) > F.col("records_read"))
    valid_objects = F.filter(objects, lambda text: parse_records(text).isNotNull())
    repaired_df = with_column_no_pushdown(
        candidates_df, "objects", valid_objects
    ).withColumns(
        {
            "body": F.concat(F.lit("[\n"), F.array_join(objects, ",\n"), F.lit("\n]")),
            "records": F.size(objects),
        }
    )
    return repaired_df.filter(F.col("records") > F.col("records_read")).drop("objects")
