"""Tests for distributed file listing and the ledger that records each file's outcome."""

from __future__ import annotations

import pytest

from shelfline.plans import cleaning
from shelfline.plans.ledger import LEDGER, clean_and_audit_lake
from shelfline.sinks.layouts import DatedTables
from shelfline.sources import listing, tables
from shelfline.sources.listing import ListingOptions, list_files
from shelfline.sources.raw import scan_files
from shelfline.storage import escape_glob, glob_to_regex, glob_to_literal
from tests import brute_force as plain
from tests.compare import assert_rows_equal

FILE_NAMES = [
    "plain",
    "_under",
    ".dot",
    "a b%20+c",
    "x:y",
    "[1]*?{a,b}\\",
    "새\n줄",
    "y._COPYING_",
]


@pytest.mark.parametrize(
    ("glob", "matching", "other"),
    [
        ("*2025*", "x_2025\n.json", "a/2025"),
        ("{a,b{c,d}}?,", "bdx,", "bx,"),
        ("[^_.]*", "part", "_SUCCESS"),
        ("[!a-c][xy]", "dy", "by"),
        (r"\*\{a,b\}", "*{a,b}", "xa"),
    ],
)
def test_glob_to_regex(glob, matching, other):
    assert glob_to_regex(glob).fullmatch(matching) and not glob_to_regex(
        glob
    ).fullmatch(other)


@pytest.mark.parametrize("name", FILE_NAMES)
def test_escape_glob_round_trips_to_literal(name):
    assert (
        glob_to_literal(escape_glob(name)) == name
        and glob_to_literal(f"{escape_glob(name)}*") is None
    )


def test_multi_pass_listing_is_materialized_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", 2)
    files = {
        f"{a}/{b}/deep/{b}": "é" * len(a + b) * (a != b)
        for a in FILE_NAMES
        for b in FILE_NAMES
    }
    root = tmp_path / "lake [1]"
    plain.write_files(root, files | {"out/skipped": "x"})
    options = ListingOptions(work_files=True, skipped=("out",))
    file_listing = list_files(
        spark, str(root), search=options, scratch=str(tmp_path / "passes")
    )

    plain.write_files(root, {"plain/landed later": "x"})
    expected = [(path, len(body.encode()), body) for path, body in files.items()]
    assert_rows_equal(file_listing.read().select("path", "bytes", "body"), expected)
    assert (file_listing.count, file_listing.size) == (
        len(files),
        sum(size for _, size, _ in expected),
    )
    assert len(list((tmp_path / "passes").iterdir())) > 2


@pytest.mark.parametrize("name", ["_SUCCESS", "x:y", ".[1]*?{a,b}\\#%20.json"])
def test_literal_path_reads_only_that_file(spark, tmp_path, name):
    plain.write_files(tmp_path, {name: "wanted", ".1xxa#%20.json": "other"})
    files_df = scan_files(spark, str(tmp_path), [escape_glob(f"{tmp_path}/{name}")])
    assert_rows_equal(files_df.select("path", "body"), [(name, "wanted")])


def test_path_filter_prunes_files_before_reading(spark, tmp_path):
    plain.write_files(tmp_path, {"a/kept": "1", "b/gone": "2", "c/unmatched": "3"})
    files_df = list_files(spark, str(tmp_path), ["{a,b}", "missing/*"]).read()
    (tmp_path / "b" / "gone").unlink()
    assert_rows_equal(files_df.select("path"), [("a/kept",), ("b/gone",)])
    assert_rows_equal(files_df.filter("path LIKE 'a/%'").select("body"), [("1",)])


def test_spark_only_filesystem_is_read_with_warning(spark, tmp_path, caplog):
    plain.write_files(tmp_path, {"a/x_1": "1", "a/y_2": "2", "a/below/x_1": "3"})
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.shop.link./lake", tmp_path.as_uri())
    options = ListingOptions(recursive=False, name_glob="*1")
    file_listing = list_files(session, "viewfs://shop/lake", ["a", "missing"], options)
    assert_rows_equal(
        file_listing.read().select("path", "bytes", "body"), [("a/x_1", 1, "1")]
    )
    assert "stay unseen" in caplog.text


def test_ledger_records_every_file_across_runs(spark, odd_dir, tmp_path):
    files = plain.read_file_bodies(odd_dir, "pilot_files")
    groups = tables.feed_groups(spark, odd_dir)
    files |= {"_SUCCESS": "", f"{groups[0].directory}/_SUCCESS": ""}
    plain.write_files(tmp_path, dict(list(files.items())[::2]))
    cleaning.run_daily_cleaning(
        spark, str(tmp_path), groups[0].feed, "20250715", groups
    )
    plain.write_files(tmp_path, files)

    expected = plain.build_ledger(files, {group.directory for group in groups})
    assert len({entry[2] for entry in expected}) == 5
    for _ in range(2):
        assert_rows_equal(clean_and_audit_lake(spark, str(tmp_path), groups), expected)
    assert_rows_equal(
        DatedTables.in_lake(spark, str(tmp_path)).store.read(LEDGER), expected
    )
