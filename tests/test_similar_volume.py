"""Tests for the shuffle volume of set similarity joins and for latest formula selection."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from shelfline.analytics.facts import get_latest_formulas
from shelfline.operators.similarity import find_similar_sets
from tests.compare import assert_rows_equal
from tests.volumes import moved

SETS, ITEMS = 120, 300


def test_large_sets_are_not_shuffled_once_per_pair(spark):
    item_ids = F.array_append(
        F.sequence(F.lit(1), F.lit(ITEMS)).cast("array<bigint>"), -F.col("id")
    )
    items = F.sort_array(
        F.transform(item_ids, lambda item_id: F.md5(item_id.cast("string")))
    )
    sets_df = spark.range(SETS).select(F.col("id").alias("name"), items.alias("items"))
    expected = [
        (a, b, ITEMS, ITEMS / (ITEMS + 2)) for a, b in combinations(range(SETS), 2)
    ]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with moved(spark) as metrics:
            assert_rows_equal(find_similar_sets(sets_df), expected)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert 0 < metrics["shuffleWriteBytes"] < 8_000_000


def test_latest_formula_uses_max_timestamp_string_regardless_of_format(spark):
    rows = [
        ("usual", "0999-12-31 23:59:59", "b"),
        ("usual", "0999-12-31 23:59:59", "c"),
        ("usual", "0999-12-31 23:59:58", "a"),
        ("usual", "", "a"),
        ("usual", None, "a"),
        ("odd", "2025-06-02 10:00:00", "a"),
        ("odd", "2025-06-02 10:00:00\n", "b"),
        ("none", None, "a"),
    ]
    products_df = spark.createDataFrame(
        rows, "goodsname string, createdat string, ingredients string"
    )
    assert_rows_equal(
        get_latest_formulas(products_df),
        [("usual", ["b"]), ("odd", ["b"]), ("none", ["a"])],
    )
