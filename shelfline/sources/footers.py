"""Group Parquet files by the schemas in their footers and build one Spark scan per group."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from shelfline.operators.evolution import group_by_compatible_types
from shelfline.session import checkpoint_dataframe, collect_bounded, run_concurrently
from shelfline.sources.listing import (
    BATCH_BYTES,
    FileListing,
    ListingOptions,
    list_files,
)
from shelfline.storage import (
    Storage,
    escape_glob,
    join_path,
    glob_to_literal,
    get_executor_path,
)

MAX_SCHEMAS = 100_000
DATA_FILE_OPTIONS = ListingOptions(name_glob="[^_.]*")
# Above this many paths, Spark's reader launches one task per path just to list it.
MANY_FILES_THRESHOLD = 32
SMALL_FILE_BYTES = 4 << 20
ROWS_PER_PIECE = 4096
PIECES_PER_BATCH = 64
#: Footer types that Arrow and Spark's reader interpret identically.
ARROW_TO_SPARK_TYPES = {
    "string": StringType(),
    "large_string": StringType(),
    "bool": BooleanType(),
    "int8": ByteType(),
    "int16": ShortType(),
    "int32": IntegerType(),
    "int64": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
}


def scan_by_schema(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Collection[str] | None = None,
    **options: object,
) -> list[DataFrame]:
    """Return scans that together read each file once, or a single scan if the schemas merge.

    Only the types of `columns` are compared, and the scans may omit other columns. Paths that
    contain no files produce no scans.
    """
    try:
        return [spark.read.options(**options, mergeSchema=True).parquet(*paths)]
    except (PySparkException, Py4JJavaError) as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return []
        if "CANNOT_MERGE" not in str(error):
            raise
    return scan_by_footer(spark, paths, columns, **options)


def scan_glob_by_schema(
    spark: SparkSession, glob: str, columns: Collection[str]
) -> list[DataFrame]:
    """Like `scan_by_schema`, for a single glob that may match many folders of small files.

    Executors list and read those files to avoid per-file driver overhead. Spark's reader is still
    used where it does better: few or large files, partition directories and more complex types.
    """
    root, (pattern,) = Storage(spark, glob).below_top([glob])
    if (
        glob_to_literal(glob) is None
        and "{" not in glob
        and get_executor_path(spark, root).is_reachable()
    ):
        listing = list_files(spark, root, [pattern], DATA_FILE_OPTIONS)
        is_nested = F.size(F.split("path", "/")) > len(pattern.split("/")) + 1
        has_many_small_files = (
            listing.count > MANY_FILES_THRESHOLD
            and listing.size < SMALL_FILE_BYTES * listing.count
        )
        if has_many_small_files and listing.files.where(is_nested).isEmpty():
            return _build_scans(spark, root, listing, columns, in_tasks=True)
    return scan_by_schema(spark, [glob], columns)


def scan_by_footer(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Collection[str] | None = None,
    where: Column | None = None,
    having: Callable[[Collection[str]], bool] = lambda names: True,
    **options: object,
) -> list[DataFrame]:
    """Like `scan_by_schema`, but read every file with exactly the types it was written with.

    Executors list the files and read only their footers. The driver collects each distinct schema
    once, plus the file paths, which any scan requires. Files whose `path` fails `where` or whose
    column names fail `having` are filtered out before the paths are collected.
    """
    root, patterns = Storage(spark, paths[0]).below_top(paths)
    listing = list_files(spark, root, patterns, DATA_FILE_OPTIONS)
    if where is not None:
        listing = listing.narrowed(listing.files.where(where))
    return _build_scans(spark, root, listing, columns, having, **options)


def _build_scans(
    spark: SparkSession,
    root: str,
    listing: FileListing,
    columns: Collection[str] | None,
    having: Callable[[Collection[str]], bool] = lambda names: True,
    in_tasks: bool = False,
    **options: object,
) -> list[DataFrame]:
    """Build one scan per group of compatible schemas.

    With `in_tasks`, files that only use types in `ARROW_TO_SPARK_TYPES` bypass Spark's reader.
    """
    read_footer = partial(
        _read_footer_types, wanted=columns and {name.lower() for name in columns}
    )
    fetched_df = listing.fetch(read_footer).where("bytes > 0")
    digest = F.sha1("content").alias("schema")
    footers_df = checkpoint_dataframe(
        fetched_df.select("path", "bytes", "content", digest)
    )
    samples_df = footers_df.groupBy("schema").agg(
        F.min(F.struct("path", "content")).alias("sample")
    )
    sample_rows = collect_bounded(samples_df, "Parquet schemas", MAX_SCHEMAS)
    samples = dict(sorted(sample_rows, key=lambda row: row.sample.path))
    schemas = {digest: json.loads(sample.content) for digest, sample in samples.items()}
    schemas = {digest: schema for digest, schema in schemas.items() if having(schema)}
    original_names = {
        name.lower(): name for schema in reversed(schemas.values()) for name in schema
    }
    lowercase_schemas = {
        d: {name.lower(): dtype for name, dtype in s.items()}
        for d, s in schemas.items()
    }

    def filter_files_by_schema(digests: Collection[str]) -> DataFrame:
        if len(digests) == len(samples):
            return footers_df
        digests_df = spark.createDataFrame(
            pa.table({"schema": pa.array(list(digests), pa.string())})
        )
        return footers_df.join(F.broadcast(digests_df), "schema", "left_semi")

    def is_arrow_compatible(digest: str) -> bool:
        return bool(schemas[digest]) and set(schemas[digest].values()) <= set(
            ARROW_TO_SPARK_TYPES
        )

    def scan_with_arrow(types: Mapping[str, str], digests: list[str]) -> DataFrame:
        fields = [
            StructField(original_names[name], ARROW_TO_SPARK_TYPES[dtype])
            for name, dtype in types.items()
        ]
        group_listing = listing.narrowed(
            filter_files_by_schema(digests).select("path", "bytes")
        )
        return read_in_tasks(group_listing, StructType(fields))

    arrow_schemas = {
        digest: lowercase_schemas.pop(digest)
        for digest in schemas
        if in_tasks and is_arrow_compatible(digest)
    }
    arrow_scans = run_concurrently(
        spark,
        (
            partial(scan_with_arrow, *group)
            for group in group_by_compatible_types(arrow_schemas)
        ),
    )
    if not lowercase_schemas:
        return arrow_scans
    files = filter_files_by_schema(lowercase_schemas).select("path", "schema").toArrow()

    def resolve_path(path: str) -> str:
        return escape_glob(join_path(root, path))

    spark_types = _resolve_spark_types(
        spark, {resolve_path(samples[d].path): schemas[d] for d in lowercase_schemas}
    )

    def scan_with_spark(types: Mapping[str, str], digests: list[str]) -> DataFrame:
        fields = [
            StructField(original_names[name], spark_types[dtype])
            for name, dtype in types.items()
        ]
        group_paths = files.filter(pc.field("schema").isin(digests))["path"].to_pylist()
        reader = spark.read.options(**options).schema(StructType(fields))
        return reader.parquet(*map(resolve_path, group_paths))

    spark_scans = run_concurrently(
        spark,
        (
            partial(scan_with_spark, *group)
            for group in group_by_compatible_types(lowercase_schemas)
        ),
    )
    return [*arrow_scans, *spark_scans]


def read_in_tasks(listing: FileListing, schema: StructType) -> DataFrame:
    """Read the listed Parquet files with Arrow on the executors.

    Columns are matched to `schema` case-insensitively, and missing columns are filled with nulls.
    """
    target = listing.root
    arrow_schema = to_arrow_schema(schema)
    fields = [(field.name.lower(), field.type) for field in arrow_schema]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = target.open()

        def read_chunks(path: str) -> Iterator[pa.RecordBatch]:
            with filesystem.open_input_file(join_path(base_path, path)) as stream:
                file = pq.ParquetFile(stream)
                file_columns = {name.lower(): name for name in file.schema_arrow.names}
                matched_columns = [
                    file_columns[name] for name, _ in fields if name in file_columns
                ]
                for chunk in file.iter_batches(
                    ROWS_PER_PIECE, columns=matched_columns, use_threads=False
                ):
                    arrays = [
                        (
                            chunk[file_columns[name]]
                            if name in file_columns
                            else pa.nulls(len(chunk), dtype)
                        )
                        for name, dtype in fields
                    ]
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for chunk in read_chunks(path):
                buffer.append(chunk)
                buffered_bytes += chunk.get_total_buffer_size()
                if buffered_bytes >= BATCH_BYTES or len(buffer) == PIECES_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    # Range-partition by path: adjacent folders hold similar rows, which compress better together.
    files_df = listing.files.select("path").repartitionByRange(
        listing.tasks(listing.size), "path"
    )
    return files_df.sortWithinPartitions("path").mapInArrow(read_partition, schema)


def _read_footer_types(
    system: FileSystem, path: str, wanted: Collection[str] | None
) -> bytes:
    fields = pq.read_schema(path, filesystem=system)
    types = {
        f.name: str(f.type) for f in fields if not wanted or f.name.lower() in wanted
    }
    return json.dumps(types).encode()


def _resolve_spark_types(
    spark: SparkSession, samples: Mapping[str, Mapping[str, str]]
) -> dict[str, DataType]:
    """Map each footer type to the Spark type inferred from a sample file that contains it."""
    sample_by_type: dict[str, tuple[str, str]] = {}
    for path, types in samples.items():
        for name, dtype in types.items():
            sample_by_type.setdefault(dtype, (path, name))
    paths = sorted({path for path, _ in sample_by_type.values()})
    scans = run_concurrently(
        spark, (partial(spark.read.parquet, path) for path in paths)
    )
    schemas = {path: scan.schema for path, scan in zip(paths, scans)}
    return {
        dtype: schemas[path][name].dataType
        for dtype, (path, name) in sample_by_type.items()
    }
