"""Tests for WARC archives: round trips, format compliance and indexed reads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections import Counter

import pytest

from shelfline.llm import queries
from shelfline.llm.warc import coalesce_ranges, read_records, write_archives
from tests import brute_force as plain
from tests.llm.corpus import row_multiset, generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages. The third attempts to inject a WARC header and a record boundary.
ROWS = [
    (4, "http://a.example/4", "<p>é</p>"),
    (2, "http://a.example/2", "<p>é</p>"),
    (
        3,
        "http://a.example/x y\r\nWARC-Type: no",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (None, "http://a.example/null", "<p>é</p>"),
    (0, None, None),
    (6, "http://a.example/6", ""),
    (7, "http://a.example/7", "twice"),
    (7, "http://a.example/7", "twice"),
    (8, "http://a.example/8", generate_text(1, 200_000)),
]
REFERS_TO = {4: 2, None: 2, 6: 0}


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "crawl"
    pages = with_clashing_columns(spark.createDataFrame(ROWS, PAGES_SCHEMA).coalesce(1))
    return archive_dir, write_archives(pages, str(archive_dir), archive_bytes=1200)


def test_all_records_round_trip(archive):
    archive_dir, index = archive
    expected = Counter(
        (
            page_id,
            "revisit" if page_id in REFERS_TO else "response",
            len((html or "").encode()),
            digest(html),
            REFERS_TO.get(page_id),
            None if page_id in REFERS_TO else (html or "").encode(),
        )
        for page_id, _, html in ROWS
    )
    records = read_records(index, str(archive_dir), max_read_bytes=900)
    assert row_multiset(records.drop("url"), "*") == expected
    assert row_multiset(index, "page_id", "url") == Counter(row[:2] for row in ROWS)


def test_files_are_valid_warc_and_revisits_reference_responses(archive):
    archive_dir, _ = archive
    files = list(archive_dir.glob("archives/*.warc.gz"))
    headers = []
    for file in files:
        data = gzip.decompress(file.read_bytes())
        while data:
            raw_header, _, data = data.partition(b"\r\n\r\n")
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode()))
            )
            length = int(headers[-1]["Content-Length"])
            assert (
                raw_header.startswith(b"WARC/1.1")
                and data[length : length + 4] == b"\r\n\r\n"
            )
            data = data[length + 4 :]
    type_counts = Counter(header["WARC-Type"] for header in headers)
    assert len(files) > 1 and type_counts == {
        "warcinfo": len(files),
        "response": 6,
        "revisit": 3,
    }
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"] for header in headers if "WARC-Refers-To" in header
    } <= response_ids


def test_reads_only_selected_records(archive):
    archive_dir, index = archive
    records = read_records(index.filter("page_id in (0, 3)"), str(archive_dir))
    assert row_multiset(records, "url") == {
        ("about:blank",): 1,
        ("http://a.example/x%20y%0D%0AWARC-Type:%20no",): 1,
    }


def test_coalesces_nearby_byte_ranges():
    byte_ranges = [
        ("a", 0, 10),
        ("a", 0, 10),
        ("a", 15, 5),
        ("a", 26, 4),
        ("a", 30, 99),
        ("b", 129, 1),
    ]
    assert [
        read[:3]
        for read in coalesce_ranges(byte_ranges, max_gap_bytes=5, max_read_bytes=50)
    ] == [("a", 0, 20), ("a", 26, 30), ("a", 30, 129), ("b", 129, 130)]


def test_payloads_below_size_threshold_are_not_deduplicated(spark, tmp_path):
    index = write_archives(
        spark.createDataFrame(ROWS[:6], PAGES_SCHEMA), str(tmp_path), 1
    )
    assert row_multiset(index.filter("record_type = 'revisit'"), "page_id") == {
        (4,): 1,
        (None,): 1,
    }


def test_empty_input_writes_empty_archive(spark, tmp_path):
    index = write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert read_records(index, str(tmp_path)).count() == 0


def test_sample_report_marks_duplicate_pages_as_revisits(spark, sample_dir, tmp_path):
    rows = [
        (page["page_id"], page["html"]) for page in plain.read_rows(sample_dir, "pages")
    ]
    rows += [
        (page_id + id_offset, html)
        for id_offset in (-(10**6), 10**6)
        for page_id, html in rows[::9]
    ]
    pages = spark.createDataFrame(
        [(page_id, "//a", html) for page_id, html in rows], PAGES_SCHEMA
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    first_id_by_html, expected = {}, Counter()
    for page_id, html in sorted(rows):
        record = (
            ("revisit", first_id_by_html[html])
            if html in first_id_by_html
            else ("response", None)
        )
        first_id_by_html.setdefault(html, page_id)
        expected[page_id, len(html.encode()), digest(html), *record] += 1
    report = queries.archived_pages(spark, str(tmp_path))
    assert row_multiset(report, *report.columns) == expected
