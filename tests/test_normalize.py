"""Tests for normalizing records whose schema is inferred by Spark's JSON reader."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shelfline.config import FLAG_KIND, TABLE_KINDS, PRODUCT_KIND, REVIEW_KIND
from shelfline.operators import columns
from shelfline.operators.normalize import normalize_feeds, normalize_snapshots
from shelfline.operators.profile import halve_partitions, profile_input
from shelfline.sources import tables
from shelfline.sources.raw import capture_corrupt_json, scan_json_lenient
from tests.brute_force import write_files
from tests.compare import assert_rows_equal

SNAPSHOT_PATH = "raw_data/non_pb/skincare/rank_a+b (1)_20240105_093000.json"
SNAPSHOT = [
    {
        "brandName": "Acme",
        "goodsName": "[특가] 수분  크림 (증정)",
        "createdAt": "2024-01-05 09:41:07",
        "salePrice": "12,900",
        "originalPrice": "",
        "isPB": True,
        "isSoldout": False,
        "rank": 1,
        "category": "other",
        "numOfReviews": "1,204",
        "avgReview": "4.5",
        "pctOf5": "81%",
        "capacity": "50ml*2 + 10g",
        "ingredient": "water",
        "link": "x",
        "Convenience": "x",
        "made.in": "KR",
        "flagList": ["sale", "gift"],
        "review_detail": [
            {"type": "skin", "value": "dry", "gauge": "72%", "votes": 3},
            {"type": "skin", "value": "oily", "gauge": ""},
        ],
    },
    {
        "goodsName": "Toner",
        "createdAt": "2024-01-05 09:41:09",
        "salePrice": "8,000",
        "originalPrice": "10,000",
        "isPB": False,
        "isSoldout": True,
        "rank": 2,
        "flagList": [],
    },
    {
        "goodsName": "[tag only]",
        "createdAt": "2024-01-05 09:41:11",
        "flagList": ["sale"],
    },
]
MINIMAL_RECORD = {
    "goodsName": "a",
    "createdAt": "x",
    "salePrice": 1,
    "originalPrice": 0,
    "isPb": 1,
    "isSoldout": 0,
}


def read(spark, directory, records, path=SNAPSHOT_PATH):
    write_files(directory, {path: json.dumps(records)})
    return scan_json_lenient(spark, str(directory)).withColumn(
        "source_path", F.lit(path)
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_normalizes_snapshot_into_product_flag_and_review_tables(spark, tmp_path):
    cleaned = normalize_snapshots(read(spark, tmp_path, SNAPSHOT))
    created_at = "2024-01-05 09:30:00"
    expected = {
        "brandname": ("Acme", ""),
        "goodsname": ("수분 크림", "Toner"),
        "createdat": (created_at, created_at),
        "saleprice": (12900, 8000),
        "originalprice": (12900, 10000),
        "ispb": (1, 0),
        "issoldout": (0, 1),
        "rank": (1, 2),
        "category": ("스킨케어", "스킨케어"),
        "numofreviews": (1204, 0),
        "avgreview": (4.5, 0.0),
        "pctof5": (81, 0),
        "capacity": (110.0, None),
        "detail": ("", ""),
        "ingredients": ("water", ""),
        "made.in": ("KR", ""),
        "source_path": (SNAPSHOT_PATH, SNAPSHOT_PATH),
    }
    assert set(cleaned[PRODUCT_KIND].columns) == set(expected)
    assert_rows_equal(
        cleaned[PRODUCT_KIND].select(*map(columns.column, expected)),
        zip(*expected.values()),
    )
    assert_rows_equal(
        cleaned[FLAG_KIND],
        [(SNAPSHOT_PATH, "수분 크림", created_at, label) for label in ("sale", "gift")],
    )
    assert_rows_equal(
        cleaned[REVIEW_KIND].drop("source_path"),
        [
            ("수분 크림", created_at, "skin", "dry", 72, "스킨케어"),
            ("수분 크림", created_at, "skin", "oily", None, "스킨케어"),
        ],
    )


@pytest.mark.parametrize(
    "lists",
    [
        {},
        {"flagList": [], "reviewDetail": []},
        {"flagList": None, "reviewDetail": None},
    ],
)
def test_missing_or_empty_arrays_produce_empty_typed_tables(spark, tmp_path, lists):
    cleaned = normalize_snapshots(
        read(spark, tmp_path, [{**MINIMAL_RECORD, **lists}], "a.json")
    )
    assert_rows_equal(
        cleaned[PRODUCT_KIND].select(
            "createdat", "category", "originalprice", "capacity"
        ),
        [("", "", 1, None)],
    )
    assert cleaned[FLAG_KIND].isEmpty() and cleaned[REVIEW_KIND].isEmpty()
    assert dict(cleaned[REVIEW_KIND].dtypes)["gauge"] == "int"


def test_coalesces_review_column_aliases_with_different_schemas(spark, tmp_path):
    records = [
        {
            **MINIMAL_RECORD,
            "reviewDetail": [{"gauge": 72}],
            "review_detail": [{"type": "lost", "gauge": "1%"}],
        },
        {**MINIMAL_RECORD, "review_detail": [None, {"type": "t", "gauge": "5%"}]},
    ]
    reviews_df = normalize_snapshots(read(spark, tmp_path, records))[REVIEW_KIND]
    assert_rows_equal(
        reviews_df.select("type", "value", "gauge"), [(None, None, 72), ("t", None, 5)]
    )


def test_parses_reviews_from_json_strings(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a.json": json.dumps(
                [{**MINIMAL_RECORD, "reviewDetail": [{"type": "t", "gauge": "5%"}]}]
            )
        },
    )
    schema = ", ".join(f"{name} string" for name in (*MINIMAL_RECORD, "reviewDetail"))
    records_df, _ = capture_corrupt_json(
        scan_json_lenient(spark, str(tmp_path), schema)
    )
    assert_rows_equal(
        normalize_snapshots(records_df)[REVIEW_KIND].select("type", "gauge"), [("t", 5)]
    )


def test_error_lists_missing_required_columns(spark, tmp_path):
    with pytest.raises(
        ValueError, match="createdat, saleprice, originalprice, ispb, issoldout"
    ):
        normalize_snapshots(read(spark, tmp_path, [{"goodsName": "a"}]))


@pytest.mark.parametrize("schema", [None, "goodsName string, rank string"])
def test_json_reader_separates_corrupt_records(spark, tmp_path, schema):
    # The second file is intentionally truncated.
    write_files(
        tmp_path,
        {
            "a+b.json": "/* c */ [{goodsName: 'a\\%', rank: 007}]",
            "c.json": '[{"goodsName',
        },
    )
    parsed_df, corrupt_df = capture_corrupt_json(
        scan_json_lenient(spark, str(tmp_path), schema)
    )
    assert_rows_equal(
        parsed_df.select("goodsName", F.col("rank").cast("int"), "source_path"),
        [("a%", 7, f"{tmp_path}/a+b.json")],
    )
    assert_rows_equal(corrupt_df.select("_corrupt_record"), [('[{"goodsName',)])


def test_normalize_plan_has_no_shuffle_or_python_udfs(spark, sample_dir):
    cleaned = normalize_feeds(tables.read_listing_feeds(spark, sample_dir))
    for kind in TABLE_KINDS:
        plan = cleaned[kind]._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Python" not in plan


def test_profile_input_and_halve_partitions(spark):
    df = spark.range(0, 100, 1, 6)
    assert_rows_equal(profile_input(df), [(100, 6, 1, "id bigint")])
    assert_rows_equal(profile_input(halve_partitions(df)), [(100, 3, 1, "id bigint")])
    assert_rows_equal(
        profile_input(halve_partitions(df.limit(0))), [(0, 0, 1, "id bigint")]
    )
