"""Readers for cleaned tables in the per-snapshot layout: `<group directory>/pp_<stem>_<kind>/`.

Columns and their types may differ between files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructField, StructType

from shelfline.config import FIELD_ALIASES, INDICATOR_FIELDS, FeedGroup
from shelfline.datatypes import STRING
from shelfline.functions.numbers import parse_indicator, plain_decimal
from shelfline.functions.paths import directory_of, relative_path
from shelfline.operators.columns import applied, get_column_types, rename_aliases
from shelfline.operators.evolution import align_to_schema, merge_schemas
from shelfline.operators.normalize import union_all
from shelfline.schemas import COLUMNS
from shelfline.sources.footers import (
    DATA_FILE_OPTIONS,
    PIECES_PER_BATCH,
    ROWS_PER_PIECE,
    scan_by_schema,
    scan_glob_by_schema,
)
from shelfline.sources.listing import list_files
from shelfline.sources.raw import format_run_date
from shelfline.storage import (
    Storage,
    escape_glob,
    join_path,
    glob_to_literal,
    get_executor_path,
)

# Matches the ID that a writer includes in the name of every file from the same append.
APPEND_ID_PATTERN = r"-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16})[-._]"


def stored_schema(kind: str) -> StructType:
    """Return the warehouse columns of a kind, with the types that the cleaning step writes."""
    type_overrides = {
        "createdat": "string",
        "capacity": "double",
        **dict.fromkeys(INDICATOR_FIELDS, "int"),
    }
    fields = (
        f"{c.name} {type_overrides.get(c.name, c.spark_type)}" for c in COLUMNS[kind]
    )
    return StructType.fromDDL(", ".join(fields))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, folder or glob of folders, merging the schemas of all files.

    Conflicting column types resolve to the narrowest common type: a wider numeric type, a struct
    with all fields, or otherwise each value's string representation.
    """
    folder = glob_to_literal(path)
    is_folder = folder and Storage(spark, folder).is_directory(folder)
    scans = scan_by_schema(spark, [path], **({"basePath": folder} if is_folder else {}))
    if not scans:
        raise FileNotFoundError(f"no Parquet files in {path}")
    if len(scans) == 1:
        return scans[0]
    schema = merge_schemas(scan.schema for scan in scans)
    return union_all(scan.select(*align_to_schema(scan, schema)) for scan in scans)


def scan_folder(
    spark: SparkSession, path: str, kind: str, extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a kind's warehouse columns from files of any schema, plus `extra_columns` as strings."""
    schema = stored_schema(kind)
    extra_fields = (
        StructField(name, STRING) for name in extra_columns if name not in schema.names
    )
    schema = StructType([*schema, *extra_fields])
    scans = _conform_to_schema(
        scan_glob_by_schema(spark, path, _source_column_names(schema)), schema, {}
    )
    if not scans:
        raise FileNotFoundError(f"no Parquet files in {path}")
    return union_all(scans)


def scan_folders(
    spark: SparkSession,
    root: str,
    patterns: Sequence[str],
    schema: StructType | str,
    with_appends: bool = False,
) -> DataFrame:
    """Read the folders matching glob patterns under `root`, adding each row's relative `folder`.

    Missing columns and values that cannot be cast to their type in `schema` become null. A double
    column that any file stores as a string stays a string, with numbers in the warehouse's format.
    `with_appends` adds each file's `written_at` timestamp and `append` ID.
    """
    storage = Storage(spark, root)
    file_name = F.col("_metadata.file_name")
    globs = (join_path(escape_glob(root), pattern) for pattern in patterns)
    path = relative_path(F.col("_metadata.file_path"), storage.absolute(root))
    metadata_columns = {"folder": directory_of(path)}
    if with_appends:
        metadata_columns["written_at"] = F.col("_metadata.file_modification_time").cast(
            "timestamp_ntz"
        )
        metadata_columns["append"] = F.regexp_extract(file_name, APPEND_ID_PATTERN, 1)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    matched_globs = [glob for glob in globs if storage.matches(glob)]
    columns = _source_column_names(schema)
    source_scans = (
        scan_by_schema(spark, matched_globs, columns, recursiveFileLookup=True)
        if matched_globs
        else []
    )
    scans = _conform_to_schema(source_scans, schema, metadata_columns)
    return union_all(
        scans or [spark.read.schema(schema).parquet().withColumns(metadata_columns)]
    )


def scan_text_column(spark: SparkSession, root: str, column_name: str) -> DataFrame:
    """Read one string column from all folders under `root`, adding each row's relative `folder`.

    Spark's reader would collect every file's status on the driver. Listing and reading the files on
    the executors instead avoids per-file driver overhead in a lake with many small folders.
    """
    target = get_executor_path(spark, root)
    if not target.is_reachable():
        return scan_folders(spark, root, [""], f"`{column_name}` string")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = target.open()

        def read_chunks(path: str) -> Iterator[pa.RecordBatch]:
            with filesystem.open_input_file(join_path(base_path, path)) as stream:
                file = pq.ParquetFile(stream)
                matched_columns = [
                    name
                    for name in file.schema_arrow.names
                    if name.lower() == column_name.lower()
                ]
                for chunk in file.iter_batches(
                    ROWS_PER_PIECE, columns=matched_columns, use_threads=False
                ):
                    values = (
                        chunk[0] if matched_columns else pa.nulls(len(chunk))
                    ).cast(pa.string())
                    folder = pa.repeat(path.rpartition("/")[0], len(chunk))
                    yield pa.record_batch([values, folder], [column_name, "folder"])

        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for chunks in batched(
            (chunk for path in paths for chunk in read_chunks(path)), PIECES_PER_BATCH
        ):
            yield pa.concat_batches(chunks)

    listing = list_files(spark, root, search=DATA_FILE_OPTIONS)
    files_df = listing.dealt(listing.size).filter("bytes > 0").select("path")
    return files_df.mapInArrow(read_partition, f"`{column_name}` string, folder string")


def _source_column_names(schema: StructType) -> list[str]:
    aliases = [alias for alias, name in FIELD_ALIASES.items() if name in schema.names]
    return [*schema.names, *aliases]


def _conform_to_schema(
    scans: Sequence[DataFrame],
    schema: StructType,
    metadata_columns: Mapping[str, Column],
) -> list[DataFrame]:
    string_columns = {
        name
        for scan in scans
        for name, dtype in get_column_types(scan).items()
        if dtype == STRING
    }
    doubles_as_strings = {
        f.name.lower() for f in schema if f.dataType == DoubleType()
    } & string_columns
    fields = [
        StructField(f.name, STRING) if f.name.lower() in doubles_as_strings else f
        for f in schema
    ]

    def conform_scan(scan: DataFrame) -> DataFrame:
        column_exprs = dict(metadata_columns)
        for name, dtype in get_column_types(scan).items():
            if name in doubles_as_strings and isinstance(dtype, NumericType):
                column_exprs[name] = applied(plain_decimal, name)
            elif name in INDICATOR_FIELDS and dtype == STRING:
                column_exprs[name] = applied(parse_indicator, name)
        df = rename_aliases(scan.withColumns(column_exprs))
        return df.select(*align_to_schema(df, fields), *metadata_columns)

    return list(map(conform_scan, scans))


def scan_curated_for_date(
    spark: SparkSession,
    root: str,
    groups: Sequence[FeedGroup],
    kind: str,
    run_date: str | dt.date,
) -> DataFrame:
    """Read the groups' folders whose name contains the run date and ends in `_<kind>`."""
    folder_glob = f"*{format_run_date(run_date)}*_{kind}"
    directories = sorted({escape_glob(group.curated_directory) for group in groups})
    patterns = [join_path(directory, folder_glob) for directory in directories]
    return scan_folders(spark, root, patterns, stored_schema(kind))
