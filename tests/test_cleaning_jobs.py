"""Test the cleaning jobs on real files against a record-by-record, pure-Python reference."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path, PurePosixPath

import pytest
from pyspark.sql import functions as F

from shelfline.config import (
    FLAG_KIND,
    TABLE_KINDS,
    PRODUCT_KIND,
    FeedGroup,
    filter_groups_by_feed,
)
from shelfline.operators.snapshots import with_extra_columns
from shelfline.plans import cleaning, results
from shelfline.schemas import column_names
from shelfline.sinks.batches import BatchStore
from shelfline.sinks.layouts import DatedTables, SnapshotFolders
from shelfline.sources import tables
from shelfline.sources.curated import scan_parquet
from tests import brute_force as plain
from tests.compare import assert_rows_equal

FEED_GROUPS = [FeedGroup.standard("rank", "food"), FeedGroup.standard("pb", "acme")]


class SimulatedCrash(Exception):
    pass


def make_snapshot_json(*names: str, **fields) -> str:
    return json.dumps(
        [{"goodsName": name, "flagList": "x,y", **fields} for name in names]
    )


def filter_files(files: dict[str, str], groups, date: str = "") -> dict[str, str]:
    directories = {group.directory for group in groups}
    path_parts = {path: path.rpartition("/") for path in files}
    return {
        path: files[path]
        for path, (folder, _, name) in path_parts.items()
        if folder in directories and date in name
    }


def assert_stored_matches_reference(stored_dfs: dict, files: dict[str, str]) -> None:
    for kind, rows in plain.clean_files(files).items():
        columns = column_names(kind)
        expected = [(row["path"], *(row[column] for column in columns)) for row in rows]
        assert_rows_equal(stored_dfs[kind].select("source_path", *columns), expected)


def test_writes_three_output_folders_per_file(spark, data_dir, tmp_path):
    files = plain.read_file_bodies(data_dir)
    plain.write_files(tmp_path / "in", files)
    report = cleaning.clean_snapshot_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )

    parsed = [plain.parse_records(body) for body in files.values()]
    assert (report.files, report.corrupt_files) == (len(files), parsed.count(None))
    assert report.records == sum(len(records or []) for records in parsed)
    row_counts, names_by_folder = Counter(), {}
    for kind, cleaned_rows in plain.clean_files(files).items():
        for row in cleaned_rows:
            path = PurePosixPath(
                row["path"].replace("raw_data", "preprocessed_data", 1)
            )
            folder_key = (f"{path.parent}/pp_{path.stem}_{kind}", kind)
            row_counts[folder_key] += 1
            names_by_folder.setdefault(folder_key, set()).add(row["goodsname"])
    expected = [
        (*folder_key, count, len(names_by_folder[folder_key]))
        for folder_key, count in row_counts.items()
    ]
    assert_rows_equal(
        results.count_rows_by_folder(spark, str(tmp_path / "out")), expected
    )


def test_single_file_is_appended_directly_to_output_directory(spark, tmp_path):
    # The category must not be derived from "food" in a directory above the lake root.
    path = "food/raw_data/pb/idealforman/a[1]_20250716_093000.json"
    body = make_snapshot_json(
        "[x] Gel",
        createdAt="2025-07-16 09:41:07",
        link="l",
        Origin="KR",
        stock=3,
        weight="1.25",
        **{"odd key": 1},
    )
    plain.write_files(
        tmp_path,
        {
            path: body,
            "food/raw_data/pb/idealforman/other.json": make_snapshot_json("other"),
        },
    )
    for _ in range(2):
        cleaning.clean_snapshot_files(spark, str(tmp_path / path), f"{tmp_path}/out/")

    stem = "pp_a[1]_20250716_093000"
    output_names = {entry.name for entry in (tmp_path / "out").iterdir()}
    assert output_names == {f"{stem}_product", f"{stem}_flag", "files", "_drafts"}
    products_df = spark.read.parquet(f"{tmp_path}/out/*_product")
    assert "link" not in products_df.columns
    typed_df = with_extra_columns(
        products_df, "Origin string, stock bigint, weight decimal(3,2)"
    )
    actual_df = typed_df.select(
        "goodsname", "createdat", "category", "rank", "origin", "stock", "weight"
    )
    assert_rows_equal(
        actual_df,
        [("Gel", "2025-07-16 09:30:00", "맨즈케어", None, "KR", 3, Decimal("1.25"))]
        * 2,
    )
    assert products_df.first().extra_fields["odd key"] == "1"


def test_unknown_field_schema_is_independent_of_other_files(spark, tmp_path):
    extra_fields = {f"field{i}": str(i) for i in range(300)} | {"lot": "12"}
    root = str(tmp_path / "lake")
    output_dir = str(tmp_path / "out")
    for name, fields in (("a", extra_fields), ("b", {"lot": "X7"})):
        files = {
            f"raw_data/pb/acme/{name}_20250716.json": make_snapshot_json(name, **fields)
        }
        plain.write_files(tmp_path / "lake", files)
        cleaning.clean_snapshot_files(spark, root, output_dir)
    cleaned_twice_df = scan_parquet(
        spark, f"{output_dir}/preprocessed_data/pb/acme/pp_a_20250716_product"
    )
    assert [row.extra_fields for row in cleaned_twice_df.collect()] == [
        extra_fields
    ] * 2

    daily_layout = SnapshotFolders(spark, str(tmp_path / "daily"))
    cleaning.run_daily_cleaning(
        spark, root, "pb", "20250716", FEED_GROUPS, layout=daily_layout
    )
    cleaned_once_df = scan_parquet(
        spark, f"{daily_layout.root}/preprocessed_data/pb/acme/pp_a_20250716_product"
    )
    assert sorted(cleaned_once_df.dtypes) == sorted(cleaned_twice_df.dtypes)


def test_rebalances_only_when_file_exceeds_max_records_per_task(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "MAX_RECORDS_PER_TASK", 50)

    def is_rebalanced(num_records: int) -> bool:
        files = {
            "raw_data/pb/acme/a.json": make_snapshot_json(*map(str, range(num_records)))
        }
        plans = []

        def verify_and_capture_plan(stored_dfs):
            assert_stored_matches_reference(stored_dfs, files)
            plans.append(
                stored_dfs[PRODUCT_KIND]
                ._jdf.queryExecution()
                .optimizedPlan()
                .toString()
            )

        files_df = spark.createDataFrame(
            list(files.items()), "path string, body string"
        )
        cleaning.clean_files(
            files_df.withColumn("feed", F.lit("pb")), verify_and_capture_plan
        )
        return "Rebalance" in plans[0]

    assert [is_rebalanced(50), is_rebalanced(51)] == [False, True]


def test_in_place_cleaning_does_not_read_its_own_output(spark, tmp_path):
    plain.write_files(tmp_path, {"raw_data/pb/acme/a.json": make_snapshot_json("a")})
    reports = [
        cleaning.clean_snapshot_files(spark, str(tmp_path), str(tmp_path))
        for _ in range(2)
    ]
    assert reports == [cleaning.CleaningReport(files=1, records=1)] * 2


@pytest.mark.parametrize("feed", ["rank", "pb"])
def test_daily_run_stores_all_columns(spark, data_dir, tmp_path, feed):
    files = plain.read_file_bodies(data_dir)
    groups = tables.feed_groups(spark, data_dir)
    plain.write_files(tmp_path, files)
    cleaning.run_daily_cleaning(spark, str(tmp_path), feed, "20250716", groups)

    daily_files = filter_files(files, filter_groups_by_feed(feed, groups), "20250716")
    dated_tables = DatedTables.in_lake(spark, str(tmp_path))
    assert_stored_matches_reference(dated_tables.read_all(), daily_files)
    corrupt_files = [
        (path, body)
        for path, body in daily_files.items()
        if plain.parse_records(body) is None
    ]
    assert_rows_equal(
        dated_tables.files().filter("reason = 'corrupt'").select("source_path", "body"),
        corrupt_files,
    )


@pytest.mark.parametrize("layout", [DatedTables, SnapshotFolders])
def test_read_day_works_with_either_layout(spark, tmp_path, layout):
    files = {
        "raw_data/pb/acme/a_20250716.json": make_snapshot_json("a", "a"),
        "raw_data/pb/acme/b_20250715.json": make_snapshot_json("b"),
    }
    plain.write_files(tmp_path / "lake", files)
    output = layout(spark, str(tmp_path / "out"))
    assert output.read_day(PRODUCT_KIND, FEED_GROUPS, "20250716").isEmpty()
    for date in ("20250714", "20250715", "20250716"):
        cleaning.run_daily_cleaning(
            spark, str(tmp_path / "lake"), "pb", date, FEED_GROUPS, layout=output
        )
    assert_rows_equal(
        output.read_day(FLAG_KIND, FEED_GROUPS, "20250716").select(
            "goodsname", "flagname"
        ),
        [("a", "x"), ("a", "y")] * 2,
    )
    assert output.read_day(FLAG_KIND, FEED_GROUPS[:1], "20250716").isEmpty()


def test_reclean_replaces_one_feed_and_date_without_modifying_existing_files(
    spark, tmp_path
):
    root = str(tmp_path)
    dated_tables = DatedTables.in_lake(spark, str(tmp_path))
    files = {
        "raw_data/pb/acme/a_20250716.json": make_snapshot_json("a"),
        "raw_data/pb/acme/b_20250715_20250716.json": make_snapshot_json("b"),
        "raw_data/pb/acme/c_20250715.json": make_snapshot_json("c"),
        "raw_data/non_pb/food/d_20250716.json": make_snapshot_json("d"),
    }
    plain.write_files(tmp_path, files)
    cleaning.backfill_cleaning(spark, root, FEED_GROUPS)
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(root, "curated").rglob("*.parquet")
    }

    # The corrected files have no flags, so the old flag rows must be removed with no replacements.
    corrected_files = {
        path: make_snapshot_json("new", flagList=None)
        for path in (*list(files)[:2], "raw_data/pb/acme/late_20250716")
    }
    plain.write_files(tmp_path, corrected_files)
    for _ in range(2):
        cleaning.reclean_day(spark, root, "pb", "20250716", FEED_GROUPS)
    assert_stored_matches_reference(
        dated_tables.read_all(), {**files, **corrected_files}
    )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )


@pytest.mark.parametrize("fatal_table", [PRODUCT_KIND, "files"])
def test_backfill_resumes_after_crash_between_writes(
    spark, odd_dir, tmp_path, monkeypatch, fatal_table
):
    files = plain.read_file_bodies(odd_dir)
    groups = tables.feed_groups(spark, odd_dir)
    plain.write_files(tmp_path, files)
    root = str(tmp_path)
    dated_tables = DatedTables.in_lake(spark, str(tmp_path))
    original_write = BatchStore.write

    def crash_on_second_batch(store, table, *args):
        if store.keys() and table == fatal_table:
            raise SimulatedCrash
        return original_write(store, table, *args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BatchStore, "write", crash_on_second_batch)
        cleaning.backfill_cleaning(spark, root, groups, dates_per_batch=4)
    committed_paths = {row.source_path for row in dated_tables.files().collect()}
    assert committed_paths
    assert_stored_matches_reference(
        dated_tables.read_all(), {path: files[path] for path in committed_paths}
    )

    retry_report = cleaning.backfill_cleaning(spark, root, groups, dates_per_batch=100)
    assert retry_report.files == len(filter_files(files, groups)) - len(committed_paths)
    assert cleaning.backfill_cleaning(spark, root, groups).files == 0
    assert_stored_matches_reference(
        dated_tables.read_all(), filter_files(files, groups)
    )


def test_backfill_picks_up_late_arriving_file_for_processed_date(spark, tmp_path):
    files = {}
    for name in ("early", "late"):
        files[f"raw_data/pb/acme/{name}_20250716.json"] = make_snapshot_json(name)
        plain.write_files(tmp_path, files)
        assert cleaning.backfill_cleaning(spark, str(tmp_path), FEED_GROUPS).files == 1
    stored_dfs = DatedTables.in_lake(spark, str(tmp_path)).read_all()
    assert_stored_matches_reference(stored_dfs, files)
    assert_rows_equal(
        results.count_rows_by_group(stored_dfs),
        [("pb", "acme", TABLE_KINDS[0], 2, 2, 2), ("pb", "acme", FLAG_KIND, 2, 4, 2)],
    )
