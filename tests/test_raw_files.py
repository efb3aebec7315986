"""Tests for reading and auditing raw JSON files, checked against a pure-Python reference parser."""

from __future__ import annotations

from collections import Counter, defaultdict
from contextlib import suppress

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.config import FeedGroup
from shelfline.operators.repair import repair_files
from shelfline.operators.snapshots import read_fields
from shelfline.plans.queries import quarantine_corrupt_files, recover_damaged_files
from shelfline.quality import files as audits
from shelfline.quality import queries
from shelfline.sources import raw
from tests import brute_force as plain
from tests.compare import assert_rows_equal


def test_scan_files_preserves_paths_and_contents(spark, data_dir, tmp_path):
    files = plain.read_file_bodies(data_dir)
    root = tmp_path / "a lake+%20"
    plain.write_files(root, files)
    assert_rows_equal(
        raw.scan_files(spark, str(root), [str(root)]).select("path", "body"),
        files.items(),
    )


def test_daily_scan_filters_by_date_and_configured_directories(spark, tmp_path):
    included = [
        "raw_data/pb/a/x_20250716.json",
        "raw_data/pb/a/20250716",
        "raw_data/pb/a/b/y_20250716.json",
    ]
    excluded = [
        "raw_data/pb/a/x_20250715.json",
        "raw_data/pb/a/20250716_old/x_20250716.json",
        "raw_data/pb/c/x_20250716.json",
    ]
    plain.write_files(
        tmp_path,
        {path: "" if path.endswith("6") else "[]" for path in included + excluded},
    )
    groups = [
        FeedGroup.standard("pb", "a"),
        FeedGroup("pb", "nested", "raw_data/pb/a/b/"),
        FeedGroup.standard("pb", "gone"),
    ]
    scanned_df = raw.scan_snapshots_for_date(spark, str(tmp_path), groups, "2025-07-16")
    assert_rows_equal(
        scanned_df.select("path", "source_group"), zip(included, ["a", "a", "nested"])
    )
    assert raw.scan_snapshots_for_date(
        spark, str(tmp_path), groups, "20250101"
    ).isEmpty()
    assert raw.scan_snapshots_for_date(spark, str(tmp_path), [], "20250716").isEmpty()


@pytest.mark.parametrize("run_date", ["2025071", "20250631", "*", "2025-W29-3"])
def test_format_run_date_rejects_invalid_dates(run_date):
    with pytest.raises(ValueError):
        raw.format_run_date(run_date)


@pytest.mark.usefixtures("any_ansi_mode")
def test_read_fields_is_case_insensitive(spark, data_dir):
    field_names = ["goodsname", "brandname", "createdat", "link"]
    expected = [
        (
            path,
            *(plain.to_text(record.last(name)) for name in field_names),
            plain.parse_indicator(plain.to_text(record.last("ispb")), fraction=False),
        )
        for path, body in plain.read_file_bodies(data_dir).items()
        for record in plain.parse_records(body) or []
    ]
    files_df = spark.read.parquet(f"{data_dir}/snapshot_files.parquet")
    assert_rows_equal(read_fields(files_df, field_names, ["ispb"]), expected)


def test_unusable_files_are_quarantined(spark, data_dir):
    expected = []
    for path, body in plain.read_file_bodies(data_dir).items():
        records = plain.parse_records(body)
        if records is None or all(
            record.last("goodsname") is None for record in records
        ):
            expected.append(
                (path, "corrupt" if records is None else "no_names", len(body.encode()))
            )
    assert_rows_equal(quarantine_corrupt_files(spark, data_dir), expected)


def test_repair_recovers_only_complete_records_at_any_truncation_offset(spark):
    records = [
        '{"goodsName": "a } [", "reviewDetail": [{"type": "{"}, {"type": "\\""}]}',
        "{goodsName: 'it\\'s', /* } */ link: 'http://x'}",
        '{"goodsName": "c", "deep": {"a": {"b": [{"c": 1}]}}}',
    ]
    body = "// dump\n[" + ",\n".join(records) + "]"
    end_offsets = [body.index(record) + len(record) for record in records]
    truncated_files = [(str(size), body[:size]) for size in range(len(body) + 1)]
    repaired = repair_files(
        spark.createDataFrame(truncated_files, "path string, body string")
    ).collect()

    expected = {
        str(size): sum(end <= size for end in end_offsets)
        for size in range(end_offsets[0], len(body))
    }
    assert {row.path: row.records for row in repaired} == expected
    for row in repaired:
        assert plain.parse_records(row.body) == plain.parse_records(body)[: row.records]


def test_repair_recovers_deeply_nested_and_subsequent_records(spark):
    nested_record = '{"goodsName": "deep", "a": ' + '{"a": ' * 20 + "1" + "}" * 21
    body = f'[{{"goodsName": "a"}}, {nested_record}, {{"goodsName": "b"}}, {{"goodsName": "cut'
    files_df = spark.createDataFrame([("x", body)], "path string, body string")
    assert_rows_equal(
        repair_files(files_df).select("records_read", "records"), [(0, 3)]
    )


def test_scan_reads_hidden_files_but_skips_markers_and_temp_directories(
    spark, tmp_path
):
    included = {
        "a/_retry_20250716.json": "[]",
        "a/b/.x 20250716": "{}",
        "_top": "",
        "a/plain": "1",
    }
    excluded = {
        "a/_SUCCESS": "",
        "a/.plain.json.crc": "x",
        "a/_temporary/_y_20250716.json": "[]",
    }
    plain.write_files(tmp_path, included | excluded)
    root = str(tmp_path)
    assert_rows_equal(
        raw.scan_files(spark, root, [root]).select("path", "body"), included.items()
    )
    dated_df = raw.scan_files(spark, root, [root], "*20250716*")
    assert_rows_equal(dated_df.select("path", "body"), list(included.items())[:2])
    assert_rows_equal(
        raw.scan_files(spark, root, [f"{root}/_top"]).select("path"), [("_top",)]
    )


def test_schema_inference_merges_case_variants_and_marks_empty_file_corrupt(
    spark, tmp_path
):
    plain.write_files(
        tmp_path, {"good.json": '[{"ab": 1}, {"aB": 2}]', "empty.json": ""}
    )
    parsed_df, corrupt_df = raw.capture_corrupt_json(
        raw.scan_json_lenient(spark, str(tmp_path))
    )
    assert_rows_equal(parsed_df, [(value, f"{tmp_path}/good.json") for value in (1, 2)])
    assert_rows_equal(
        corrupt_df.select("source_path", raw.CORRUPT_RECORD),
        [(f"{tmp_path}/empty.json", "")],
    )


def test_lenient_scan_parses_or_reports_files_regardless_of_filename(spark, tmp_path):
    # Two of the files are intentionally malformed.
    files = {
        "_x.json": '/* list */ [{"isPB": 1, "box": {"w": 1}}, {"isPb": 2.5}]',
        ".y*[1].txt": "{Box: {h: 'tall'}, ispb: '1,200'}",
        "_none.json": "[]",
        "_cut.json": '[{"lost": 1}, {"a"',
        "_scalars.json": "[1, 2]",
    }
    plain.write_files(tmp_path, files)
    parsed_df, corrupt_df = raw.capture_corrupt_json(
        raw.scan_json_lenient(spark, str(tmp_path))
    )
    assert [name.lower() for name in parsed_df.columns] == [
        "box",
        "ispb",
        "source_path",
    ]
    assert_rows_equal(
        parsed_df.select(F.col("ispb").cast("string"), "box.w", "box.h"),
        [("1.0", 1, None), ("2.5", None, None), ("1200.0", None, "tall")],
    )
    corrupt_files = [
        (f"{tmp_path}/{name}", files[name]) for name in ("_cut.json", "_scalars.json")
    ]
    assert_rows_equal(
        corrupt_df.select("source_path", raw.CORRUPT_RECORD), corrupt_files
    )

    explicit_schema_df = raw.scan_json_lenient(
        spark, f"{tmp_path}/_[xc]*.json", "isPB int"
    )
    assert_rows_equal(
        explicit_schema_df.drop("source_path"),
        [(None, 1), (None, None), (files["_cut.json"], None)],
    )
    assert_rows_equal(
        raw.scan_json_lenient(spark, corrupt_files[0][0]), [corrupt_files[0][::-1]]
    )
    with pytest.raises(FileNotFoundError):
        raw.scan_json_lenient(spark, f"{tmp_path}/absent.json")


def test_damaged_files_are_recovered(spark, data_dir):
    expected = []
    for path, body in plain.read_file_bodies(data_dir).items():
        parser = plain.LenientJsonParser(body)
        num_complete = 0
        num_parsed = len(plain.parse_records(body) or [])
        with suppress(ValueError):
            while True:
                if not parser.take(r"[,\[\]]"):
                    parser.expect(r"\{")
                    parser.items(r"\}", parser.pair)
                    num_complete += 1
        expected += [(path, num_parsed, num_complete)] * (num_complete > num_parsed)
    assert expected
    assert_rows_equal(recover_damaged_files(spark, data_dir), expected)


def test_file_profiles(spark, data_dir):
    expected = []
    for path, body in plain.read_file_bodies(data_dir).items():
        records = plain.parse_records(body)
        keys = sorted({key for record in records or [] for key, _ in record})
        expected.append(
            (path, records is not None, len(records or []), ",".join(keys), len(keys))
        )
    assert_rows_equal(queries.profile_snapshot_files(spark, data_dir), expected)


def test_schema_drift(spark, data_dir):
    record_counts = Counter()
    files_by_field = defaultdict(dict)
    for file in plain.read_rows(data_dir, "snapshot_files"):
        for record in plain.parse_records(file["body"]) or []:
            for key, value in dict(record).items():
                field = (
                    file["path"].rpartition("/")[0],
                    key,
                    plain.json_type_name(value),
                )
                record_counts[field] += 1
                files_by_field[field][file["path"]] = file["landed_at"]
    expected = [
        (*field, count, len(files_by_field[field]), max(files_by_field[field].values()))
        for field, count in record_counts.items()
    ]
    assert_rows_equal(queries.snapshot_schema_drift(spark, data_dir), expected)


def test_inferred_schemas_match_spark_json_reader(spark, sample_dir, tmp_path):
    samples = dict(sorted(plain.read_file_bodies(sample_dir).items())[::12])
    samples["mixed.json"] = """[
        {"whole": 1, "price": "12,900", "both": 1, "clash": true, "blank": "", "a`b": [],
         "tiny": 0.005, "nested": {"x": [1, 2], "y": null}},
        {"whole": null, "price": "7.25", "both": 2.5, "clash": "x", "blank": null,
         "huge": 123456789012345678901}]"""
    files_df = spark.createDataFrame(list(samples.items()), "path string, body string")
    inferred = audits.infer_file_schemas(files_df).collect()
    assert len(inferred) > 10
    for i, row in enumerate(inferred):
        path = tmp_path / f"{i}.json"
        path.write_text(samples[row.path], encoding="utf-8")
        expected = raw.scan_json_lenient(spark, str(path)).drop("source_path").schema
        actual = StructType.fromDDL(row.schema)
        assert {f.name: f.dataType for f in actual} == {
            f.name: f.dataType for f in expected
        }, row.path


def test_unknown_fields_are_listed_with_their_types(spark):
    files_df = spark.createDataFrame(
        [("a", '{"goodsName": "a", "link": 1, "stock": 3}'), ("b", "<")],
        "path string, body string",
    )
    assert_rows_equal(
        audits.infer_file_schemas(files_df).drop("schema"), [("a", 3, "`stock` BIGINT")]
    )


def test_scan_tolerates_invalid_utf8(spark, tmp_path):
    # The product name intentionally contains an invalid UTF-8 byte.
    (tmp_path / "a.json").write_bytes(b'{"goodsName": "a\xffb"}')
    files_df = raw.scan_files(spark, str(tmp_path), [str(tmp_path)])
    assert (
        read_fields(files_df, ["goodsname"]).select(F.col("goodsname")).first()[0]
        == "a�b"
    )
