"""Write WARC archives and read individual records through an offset index.

Each record is a separate gzip member, so it can be read without the rest of its file. Writing
produces an index with every record's offset, length, URL and payload digest. To read, select rows
of that index with any Spark filter; the tasks sort them by archive and offset and fetch
neighbouring records with a single byte-range read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfline.llm.frames import (
    id_to_sort_key,
    sort_key_to_id,
    materialize,
    text_to_bytes,
)
from shelfline.operators.joins import join_aggregate
from shelfline.storage import ExecutorPath, join_path, safe_join_path, get_executor_path

ARCHIVE_BYTES = 1 << 30
COMPRESSION_LEVEL = 4
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20
TASK_BYTES = 32 << 20
BATCH_ROWS = 256

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
END_OF_HEADERS = b"\r\n\r\n"

RECORD_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("refers_to", pa.int64()),
]
INDEX_SCHEMA = pa.schema(
    [
        *RECORD_FIELDS,
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
RECORD_SCHEMA = pa.schema([*RECORD_FIELDS, ("payload", pa.binary())])


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to a new directory and return its index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id is written as a response and the others as revisits of it. Rows that tie for that id are all
    responses. Null html becomes an empty payload, a null URL is written as `about:blank`, and other
    columns are ignored.

    The index is committed only after all archives are complete. A retried task writes new files,
    and the files from the failed attempt are never indexed.
    """
    spark = pages_df.sparkSession
    hashed_df = pages_df.select(
        id_to_sort_key("page_id").alias("order"),
        F.col("url").cast("string").alias("url"),
        text_to_bytes("html").alias("payload"),
        F.sha2(text_to_bytes("html"), 256).alias("content"),
    )
    payload_groups_df = (
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min(F.struct("order", "url")).alias("first"), F.max("order").alias("last")
        )
    )
    originals_df = materialize(
        payload_groups_df.where(F.col("last") > F.col("first.order")).drop("last"),
        "originals",
    )
    is_revisit = F.col("order") > F.col("first.order")
    records_df = join_aggregate(hashed_df, originals_df, ["content"], "left").select(
        sort_key_to_id(F.col("order")).alias("page_id"),
        "url",
        "payload",
        F.when(is_revisit, F.col("first.order")).alias("refers_to"),
        F.when(is_revisit, F.col("first.url")).alias("refers_to_url"),
    )
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = _WarcWriter(
        get_executor_path(spark, output_dir), warc_date, uuid.uuid4(), archive_bytes
    )
    index_df = records_df.mapInArrow(
        writer.write_records, from_arrow_schema(INDEX_SCHEMA)
    )
    index_df.write.parquet(join_path(output_dir, "index"))
    return read_index(spark, output_dir)


def read_index(spark: SparkSession, warc_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        join_path(warc_dir, "index")
    )


def read_records(
    index_df: DataFrame,
    warc_dir: str,
    max_gap_bytes: int = MAX_GAP_BYTES,
    max_read_bytes: int = MAX_READ_BYTES,
) -> DataFrame:
    """Read the record referenced by each index row. All output values come from the archive.

    A response includes its `payload`, which is verified against its digest. A revisit has no
    payload, but reports the original's length and digest, and its page id in `refers_to`.
    """
    spark = index_df.sparkSession
    source_path = get_executor_path(spark, warc_dir)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = source_path.open()
        locations = (
            location
            for batch in batches
            for location in zip(*batch.to_pydict().values())
        )
        for archive, start, end, records in coalesce_ranges(
            locations, max_gap_bytes, max_read_bytes
        ):
            with fs.open_input_file(safe_join_path(base_path, archive)) as file:
                data = file.read_at(end - start, start)
            parsed = [
                _parse_record(data[offset - start : offset - start + length])
                for offset, length in records
            ]
            yield pa.RecordBatch.from_pylist(parsed, RECORD_SCHEMA)

    locations_df = index_df.select("archive", "offset", "length")
    total_bytes = locations_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // TASK_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    partitioned_df = locations_df.repartitionByRange(
        num_partitions, "archive", "offset"
    )
    return partitioned_df.sortWithinPartitions("archive", "offset").mapInArrow(
        read_ranges, from_arrow_schema(RECORD_SCHEMA)
    )


def coalesce_ranges(
    locations: Iterable[tuple[str, int, int]], max_gap_bytes: int, max_read_bytes: int
) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Merge sorted `(archive, offset, length)` tuples into `(archive, start, end, records)` reads.

    Each read is capped at `max_read_bytes` and `BATCH_ROWS` records, but always contains at least
    one record.
    """
    current_archive = None
    start = 0
    end = 0
    records = []
    for archive, offset, length in locations:
        is_within_gap = archive == current_archive and offset - end <= max_gap_bytes
        if (
            not is_within_gap
            or offset + length - start > max_read_bytes
            or len(records) == BATCH_ROWS
        ):
            if records:
                yield current_archive, start, end, records
            current_archive = archive
            start = offset
            records = []
        end = offset + length
        records.append((offset, length))
    if records:
        yield current_archive, start, end, records


def compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass(frozen=True)
class _WarcWriter:
    folder: ExecutorPath
    date: str
    run: uuid.UUID
    archive_bytes: int

    def write_records(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = self.folder.open()
        with ExitStack() as open_files:
            file = None
            for batch in batches:
                for start in range(0, len(batch), BATCH_ROWS):
                    index_entries = []
                    for page in batch[start : start + BATCH_ROWS].to_pylist():
                        if file is None or file.tell() >= self.archive_bytes:
                            open_files.close()
                            archive_path = f"archives/{uuid.uuid4().hex}.warc.gz"
                            fs.create_dir(f"{base_path}/archives")
                            file = fs.open_output_stream(
                                f"{base_path}/{archive_path}", compression=None
                            )
                            open_files.enter_context(file).write(
                                self._info(archive_path)
                            )
                        entry, record = self._page_record(page)
                        location = {
                            "archive": archive_path,
                            "offset": file.tell(),
                            "length": len(record),
                        }
                        index_entries.append(entry | location)
                        file.write(record)
                    yield pa.RecordBatch.from_pylist(index_entries, INDEX_SCHEMA)

    def _info(self, archive_path: str) -> bytes:
        file_name = archive_path.rpartition("/")[2]
        headers = {
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        block = b"software: shelfline\r\nformat: WARC File Format 1.1\r\n"
        return self._record("warcinfo", self._record_id(archive_path), headers, block)

    def _page_record(self, page: dict) -> tuple[dict, bytes]:
        payload = page["payload"]
        original_page_id = page["refers_to"]
        record_type = RESPONSE if original_page_id is None else REVISIT
        digest = compute_payload_digest(payload)
        headers = {
            "WARC-Target-URI": _escape_uri(page["url"]),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if record_type == REVISIT:
            headers |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(
                    original_page_id, page["refers_to_url"], digest
                ),
                "WARC-Refers-To-Target-URI": _escape_uri(page["refers_to_url"]),
                "WARC-Refers-To-Date": self.date,
                "Refers-To-Page-ID": original_page_id,
            }
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
            payload if record_type == RESPONSE else b""
        )
        record_id = self._record_id(page["page_id"], page["url"], digest)
        metadata = {
            "record_type": record_type,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
        return page | metadata, self._record(record_type, record_id, headers, block)

    def _record_id(self, *key_parts) -> str:
        """Return an id that is deterministic per run, so a revisit can derive its original's id."""
        return f"<urn:uuid:{uuid.uuid5(self.run, repr(key_parts))}>"

    def _record(
        self, record_type: str, record_id: str, headers: dict, block: bytes
    ) -> bytes:
        common_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
        }
        header_bytes = _serialize_headers(
            "WARC/1.1", common_headers | headers | {"Content-Length": len(block)}
        )
        return gzip.compress(
            header_bytes + block + END_OF_HEADERS, COMPRESSION_LEVEL, mtime=0
        )


def _escape_uri(url: str | None) -> str:
    return UNSAFE_URI_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return "\r\n".join([start_line, *fields]).encode() + END_OF_HEADERS


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(END_OF_HEADERS)
    fields = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_record(gzip_member: bytes) -> dict:
    headers, body = _parse_headers(gzip.decompress(gzip_member))
    http_headers, payload = _parse_headers(body[: int(headers["content-length"])])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    is_response = headers["warc-type"] == RESPONSE
    if is_response and compute_payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of record {headers['warc-record-id']} is damaged"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
    }
