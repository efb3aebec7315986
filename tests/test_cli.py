"""End-to-end CLI tests, from raw files to warehouse tables."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

import pytest

from shelfline import cli
from shelfline.session import new_id
from shelfline.sinks.layouts import DatedTables
from tests.brute_force import write_files
from tests.compare import assert_rows_equal

RAW_FILE_PATH = "raw_data/pb/acme/acme_20250716_093000.json"
SAMPLE_RECORD = {
    "goodsName": "[x] Gel",
    "createdAt": "2025-07-16 09:41:07",
    "flagList": "a,b",
    "ingredient": "water",
    # Unknown fields whose names collide with columns that the jobs use internally.
    **dict.fromkeys(("first_append", "target", "too_wide", "digest"), 1),
}


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv) -> str:
        args = cli.build_parser().parse_args([str(arg) for arg in argv])
        return f"{args.run(spark, args)}{capsys.readouterr().out}"

    return run_command


@pytest.fixture
def lake(tmp_path):
    write_files(tmp_path / "lake", {RAW_FILE_PATH: json.dumps([SAMPLE_RECORD])})
    return tmp_path / "lake"


@pytest.fixture
def schema():
    return f"test_{new_id()}"


def test_loads_single_file_into_scratch_table(spark, run, lake, tmp_path, schema):
    assert "files=1, records=1" in run("clean", lake / RAW_FILE_PATH, tmp_path / "out")
    run("create", "--scratch", "--schema", schema)
    folder = tmp_path / "out" / "pp_acme_20250716_093000_product"
    output = run(
        "load",
        folder,
        "product_table",
        "--scratch",
        "--schema",
        schema,
        "--journal",
        tmp_path / "journal",
    )
    assert output == "product_table: 0 rows rejected"
    assert_rows_equal(
        spark.table(f"{schema}.product_table").select("goodsname", "ingredient"),
        [("Gel", "water")],
    )


@pytest.mark.parametrize("layout", ["dated", "folders"])
def test_clean_day_then_load_day(spark, run, lake, schema, layout):
    daily_args = (
        lake,
        "--feed",
        "pb",
        "--groups",
        "pb=acme,other",
        "--date",
        "2025-07-16",
        "--layout",
        layout,
    )
    run("clean-day", *daily_args)
    run("create", "--schema", schema)
    run("load-day", *daily_args, "--schema", schema)
    assert_rows_equal(
        spark.table(f"{schema}.pb_flag_table").select("flagname"), [("a",), ("b",)]
    )


def test_run_day_loads_over_jdbc(run, lake, schema, tmp_path):
    database_args = (
        "--jdbc-url",
        f"jdbc:derby:memory:{schema};create=true",
        "--schema",
        schema,
    )
    driver_args = ("--jdbc-option", "driver=org.apache.derby.jdbc.EmbeddedDriver")
    output = run(
        "run-day",
        lake,
        "--groups",
        "pb=acme",
        "--date",
        "20250716",
        *database_args,
        *driver_args,
    )
    assert "records=1" in output and "pb_reviewDetail_table: 0 rows rejected" in output


def test_stream_and_backfill_skip_already_processed_files(spark, run, lake):
    assert "files=1" in run("backfill", lake, "--groups", "pb=acme")
    write_files(
        lake, {RAW_FILE_PATH.replace("093000", "170000"): json.dumps([SAMPLE_RECORD])}
    )
    run("watch", lake, "--groups", "pb=acme")
    assert "files=0" in run("backfill", lake, "--groups", "pb=acme")
    assert DatedTables.in_lake(spark, str(lake)).read("product").count() == 2


def test_report_prints_to_stdout_or_writes_parquet(spark, run, sample_dir, tmp_path):
    assert "orphan_rows" in run("report", "orphan_child_rows", sample_dir)
    run("report", "missed_daily_files", sample_dir, "--output", tmp_path / "missed")
    assert not spark.read.parquet(str(tmp_path / "missed")).isEmpty()


def test_report_runs_directly_on_cleaned_lake(run, lake):
    run("backfill", lake, "--groups", "pb=acme")
    assert "|  pb|      Gel|2025-07-16 09:30:00|" in run(
        "report", "product_wide_view", lake
    )


def test_non_ascii_text_is_preserved_with_ascii_jvm_charset(spark, tmp_path):
    """Run the CLI in a subprocess, because a JVM's default charset is fixed at startup."""
    record = {
        "goodsName": "[특가] 크림",
        "flagList": ["세일"],
        "reviewDetail": [{"type": "향"}],
    }
    write_files(tmp_path, {"in/a.json": json.dumps([record], ensure_ascii=False)})
    ascii_jvm_conf = "spark.driver.extraJavaOptions=-Dfile.encoding=US-ASCII"
    command = [
        sys.executable,
        "-m",
        "shelfline",
        "--master",
        "local[2]",
        "--conf",
        ascii_jvm_conf,
    ]
    subprocess.run(
        [*command, "clean", tmp_path / "in", tmp_path / "out"],
        cwd=Path(cli.__file__).parents[1],
        check=True,
        timeout=600,
    )
    for kind, column, expected in (
        ("flag", "flagname", "세일"),
        ("reviewDetail", "type", "향"),
    ):
        df = spark.read.parquet(str(tmp_path / "out" / f"pp_a_{kind}"))
        assert_rows_equal(df.select("goodsname", column), [("크림", expected)])


def test_backfill_requires_groups_option(run, lake):
    with pytest.raises(SystemExit, match="--groups"):
        run("backfill", lake)


def test_reload_loads_rejected_row_once(spark, run, tmp_path, schema):
    write_files(
        tmp_path,
        {
            RAW_FILE_PATH: json.dumps(
                [{**SAMPLE_RECORD, "totalComment": "far too many words"}]
            )
        },
    )
    daily_args = (
        tmp_path,
        "--groups",
        "pb=acme",
        "--date",
        "20250716",
        "--schema",
        schema,
    )
    assert "pb_product_table: 1 rows rejected" in run("run-day", *daily_args)
    for _ in range(2):
        run("reload", tmp_path / "load_journal", "--feeds", "pb", "--schema", schema)
    loaded_df = spark.table(f"{schema}.pb_product_table")
    assert_rows_equal(
        loaded_df.select("goodsname", "totalcomment"), [("Gel", "far too many words")]
    )


def test_file_ledger_excludes_pipeline_output(run, lake):
    write_files(
        lake, {"notes/.todo": "x", RAW_FILE_PATH.replace("acme_", "_empty_"): ""}
    )
    run("clean", lake, lake)
    assert run("publish", lake) == "0 rows published"
    for _ in range(2):
        output = run("account", lake, "--groups", "pb=acme")
    assert output == "cleaned: 1 files\nempty: 1 files\nunlisted_directory: 1 files"


@pytest.mark.parametrize("layout", ["dated", "folders"])
def test_resync_removes_duplicates_from_day_cleaned_twice(
    spark, run, lake, schema, layout
):
    daily_args = (
        lake,
        "--feed",
        "pb",
        "--groups",
        "pb=acme",
        "--date",
        "20250716",
        "--layout",
        layout,
    )
    run("clean-day", *daily_args)
    # This file has the same stem as the first, so both map to the same output folders.
    write_files(
        lake,
        {
            RAW_FILE_PATH.replace(".json", ".txt"): json.dumps(
                [{**SAMPLE_RECORD, "flagList": "c"}]
            )
        },
    )
    run("clean-day", *daily_args)
    run("load-day", *daily_args, "--schema", schema)
    output = run("resync", lake, "--layout", layout, "--schema", schema)
    assert "pb_flag_table: 2 rows removed, 0 added" in output
    assert_rows_equal(
        spark.table(f"{schema}.pb_flag_table").select("flagname"), ["a", "b", "c"]
    )
