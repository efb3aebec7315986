"""Tests for storing unknown fields as typed columns in per-snapshot folders and dated tables."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shelfline.config import PRODUCT_KIND, FeedGroup
from shelfline.plans import cleaning, results
from shelfline.sinks.layouts import DatedTables, SnapshotFolders
from shelfline.sinks.typed_fields import to_column_name, to_field_name
from shelfline.sources.curated import scan_parquet
from shelfline.streaming.ingest import start_file_ingestion
from tests import brute_force as plain
from tests import plain_types
from tests.compare import assert_rows_equal, collect_rows

FEED_GROUPS = [FeedGroup.standard("pb", "acme")]
RAW = "raw_data/pb/acme"
CLEAN = "preprocessed_data/pb/acme"

# These snapshots are synthetic, and one is intentionally truncated.
MIXED_TYPES_JSON = """[
  {"goodsName": "a", "Stock": 3, "weight": 1.50, "vegan": true, "note": "x", "feed": "own",
   "fee": "1,200", "tiny": 0.00000001, "huge": 1e40, "tags": ["x", 1], "none": {},
   "box": {"w": 1.5, "parts": [{"n": 1}]}},
  {"goodsName": "b", "Stock": null, "weight": "12", "note": 7, "fee": "", "box": {"w": 20}},
  {"goodsName": "[tag only]", "late": false}
]"""
RAW_FILES = {
    f"{RAW}/mixed_20250716.json": MIXED_TYPES_JSON,
    f"{RAW}/lot_20250716.json": '{"goodsName": "c", "lot": 12}',
    f"{RAW}/lot_20250716.txt": '{"goodsName": "d", "lot": "X7", "Lot": 1}',
    f"{RAW}/plain_20250715_20250716.json": '{"goodsName": "e", "link": "dropped"}',
    f"{RAW}/cut_20250716.json": '[{"goodsName": "f", "lot": ',
    f"{RAW}/undated.json": '{"goodsName": "g", "lot": 1}',
}
EXPECTED_MIXED_VALUES = {
    "Stock": ("bigint", "3", "0"),
    "weight": ("decimal(4,2)", "1.50", "12.00"),
    "vegan": ("boolean", "true", None),
    "note": ("string", "x", "7"),
    "feed": ("string", "own", ""),
    "fee": ("decimal(4,0)", "1200", None),
    "tiny": ("decimal(8,8)", "0.00000001", None),
    "huge": ("double", None, None),
    "tags": ("array<string>", None, None),
    "none": ("string", "{}", ""),
    "box": ("struct<parts:array<struct<n:bigint>>,w:decimal(21,1)>", None, None),
    "late": ("boolean", None, None),
}


def test_types_are_inferred_per_file_and_outputs_are_readable_together(spark, tmp_path):
    plain.write_files(tmp_path / "in", RAW_FILES)
    folders = SnapshotFolders(spark, str(tmp_path / "out"))
    report = cleaning.clean_all_dates(spark, str(tmp_path / "in"), FEED_GROUPS, folders)
    assert (report.files, report.corrupt_files) == (5, 1)

    expected = [
        (f"{RAW}/mixed_20250716.json", name, field, data_type, value)
        for field, (data_type, *values) in EXPECTED_MIXED_VALUES.items()
        for name, value in zip("ab", values)
    ]
    expected.append((f"{RAW}/lot_20250716.json", "c", "lot", "bigint", "12"))
    expected.append((f"{RAW}/lot_20250716.txt", "d", "Lot", "string", "1"))
    assert_rows_equal(results.extract_file_field_values(spark, folders.root), expected)

    mixed_df = scan_parquet(spark, f"{folders.root}/{CLEAN}/pp_mixed_20250716_product")
    first_row = mixed_df.orderBy("goodsname").first().asDict(recursive=True)
    assert first_row["box"] == {"parts": [{"n": 1}], "w": Decimal("1.5")}
    assert (first_row["tags"], first_row["huge"]) == (["x", "1"], 1e40)
    assert (first_row["feed"], first_row["feed_"]) == ("pb", "own")
    combined_df = scan_parquet(spark, f"{folders.root}/{CLEAN}/*_product")
    lots = {row.goodsname: row.lot for row in combined_df.collect()}
    assert lots == {"a": None, "b": None, "c": "12", "d": "1", "e": None}
    daily_df = folders.read_day(PRODUCT_KIND, FEED_GROUPS, "20250716")
    assert_rows_equal(daily_df.select("goodsname"), [(name,) for name in "abcde"])


def test_all_jobs_produce_same_columns_for_same_file(spark, tmp_path):
    extra_fields = {f"field{i}": i for i in range(300)}
    path = f"{RAW}/_many_20250716.json"
    lake = tmp_path / "in"
    plain.write_files(lake, {path: json.dumps({"goodsName": "a", **extra_fields})})
    daily, backfill, stream = (
        DatedTables(spark, str(tmp_path / name)) for name in "abc"
    )
    cleaning.run_daily_cleaning(
        spark, str(lake), "pb", "20250716", FEED_GROUPS, layout=daily
    )
    cleaning.backfill_cleaning(spark, str(lake), FEED_GROUPS, tables=backfill)
    start_file_ingestion(spark, str(lake), FEED_GROUPS, stream).awaitTermination()

    plain.write_files(
        lake, {f"{RAW}/other_20250716.json": '{"goodsName": "b", "field1": "text"}'}
    )
    cleaning.clean_snapshot_files(spark, str(lake / path), str(tmp_path / "one"))
    folders = SnapshotFolders(spark, str(tmp_path / "day"))
    cleaning.run_daily_cleaning(
        spark, str(lake), "pb", "20250716", FEED_GROUPS, layout=folders
    )

    single_file_dir = tmp_path / "one" / "pp__many_20250716_product"
    single_file_table = pq.read_table(single_file_dir)
    daily_table = pq.read_table(tmp_path / "day" / CLEAN / single_file_dir.name)
    assert single_file_table == daily_table and single_file_table.select(
        list(extra_fields)
    ).to_pylist() == [extra_fields]
    expected_df = spark.read.parquet(str(single_file_dir))
    for tables in (daily, backfill, stream):
        products_df = tables.read(PRODUCT_KIND).drop(
            "file_date", "written_at", "folder"
        )
        assert sorted(products_df.dtypes) == sorted(expected_df.dtypes)
        assert products_df.first().asDict() == expected_df.first().asDict()


# Across these dates, `lot` widens to decimal and then to string, and `late` gets its first value.
SNAPSHOTS_BY_DATE = {
    "20250714": '[{"goodsName": "a", "Lot": 12, "late": "", "box": {"w": 1}}, {"goodsName": "b"}]',
    "20250715": '{"goodsName": "c", "lot": 1.50, "late": 4, "box": {"w": 0.5, "h": [1]}}',
    "20250716": '{"goodsName": "d", "lot": "X7", "batch": true}',
}


@pytest.mark.parametrize("step", [1, -1], ids=["forwards", "backwards"])
def test_columns_are_added_and_widened_without_rereading_raw_files(
    spark, tmp_path, step
):
    tables = DatedTables(spark, str(tmp_path / "out"))
    for date, body in list(SNAPSHOTS_BY_DATE.items())[::step]:
        plain.write_files(tmp_path / date, {f"{RAW}/x_{date}.json": body})
        cleaning.run_daily_cleaning(
            spark, str(tmp_path / date), "pb", date, FEED_GROUPS, layout=tables
        )

    def read_unknown_fields():
        products_df = DatedTables(spark, tables.store.root).read(PRODUCT_KIND)
        return products_df.select(
            "goodsname", "lot", "late", "box.w", "box.h", "batch_"
        )

    expected_types = [
        "string",
        "string",
        "bigint",
        "decimal(21,1)",
        "array<bigint>",
        "boolean",
    ]
    expected = [
        ("a", "12", None, Decimal("1.0"), None, None),
        ("b", "0", None, None, None, None),
        ("c", "1.50", 4, Decimal("0.5"), [1], None),
        ("d", "X7", None, None, None, True),
    ]
    assert [
        data_type for _, data_type in read_unknown_fields().dtypes
    ] == expected_types
    assert sorted(collect_rows(read_unknown_fields())) == expected
    tables.store.compact(PRODUCT_KIND, DatedTables.PARTITIONS)
    assert sorted(collect_rows(read_unknown_fields())) == expected
    compacted_schemas = map(pq.read_schema, read_unknown_fields().inputFiles())
    assert all(schema.field("lot").type == "string" for schema in compacted_schemas)


def test_column_shared_with_listings_preserves_listing_values(spark, tmp_path):
    def clean_with_origin(value: str) -> None:
        file = (f"{RAW}/x_20250716.json", f'{{"goodsName": "a", "origin": {value}}}')
        cleaning.clean_files(
            spark.createDataFrame([file], ["path", "body"]), tables.append
        )

    tables = DatedTables(spark, str(tmp_path))
    assert results.extract_table_field_values(tables.read(PRODUCT_KIND)).isEmpty()
    clean_with_origin("null")
    tables.append(
        {
            PRODUCT_KIND: spark.createDataFrame(
                [(f"{RAW}/y", "KR")], ["source_path", "origin"]
            )
        }
    )
    clean_with_origin("82")
    assert_rows_equal(
        tables.read(PRODUCT_KIND).select("origin"), [("",), ("KR",), ("82",)]
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_edge_case_fields_match_reference_type_inference(spark, odd_dir, tmp_path):
    files = plain.read_file_bodies(odd_dir, "pilot_files")
    files_df = spark.createDataFrame(list(files.items()), "path string, body string")
    dated_tables = DatedTables(spark, f"{tmp_path}/a")
    folders = SnapshotFolders(spark, f"{tmp_path}/b")

    def write_both_layouts(tables):
        dated_tables.append(tables)
        folders.append(tables)

    cleaning.clean_files(
        files_df.selectExpr("*", "'pb' AS feed").coalesce(2), write_both_layouts
    )
    assert_rows_equal(
        results.extract_table_field_values(dated_tables.read(PRODUCT_KIND)),
        plain_types.get_table_typed_values(files),
    )
    visible_files = {
        path: body for path, body in files.items() if not re.search("/[._][^/]*/", path)
    }
    assert_rows_equal(
        results.extract_file_field_values(spark, folders.root),
        plain_types.get_file_typed_values(visible_files),
    )


def test_field_to_column_mapping_has_no_collisions():
    fields = ["feed", "feed_", "Source_Path", "", "_", "origin", "origin_"]
    columns = ["feed_", "feed__", "source_path_", "_", "__", "origin", "origin_"]
    assert [to_column_name(field) for field in fields] == columns
    assert [to_field_name(column) for column in columns] == [
        field.lower() for field in fields
    ]
