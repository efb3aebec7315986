"""Tests for column expressions using examples and generated text, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfline import functions as fn
from shelfline.functions import paths, times
from tests import brute_force

hypothesis_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def apply(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def text_lists(*tokens: str):
    text = st.lists(st.sampled_from(tokens), max_size=12).map("".join)
    return st.lists(text, min_size=150, max_size=150)


EXAMPLES = {
    fn.clean_name: {
        "[a] {b} Cream (c)": "Cream",
        "  Aqua \t Gel\n": "Aqua Gel",
        "a(b) c": "ac",
        "[a[b]c] d": "c] d",
        "(a[b)c] d": "(ad",
        "[open Cream": "[open Cream",
        "[a\nb] c": "[a b] c",
        "[only]": "",
        "a\u00a0 b": "a\u00a0 b",
        None: None,
    },
    fn.total_capacity: {
        "50ml": 50.0,
        "1.5 g": 1.5,
        "25mL * 10": 250.0,
        "50ml*2 + 10g": 110.0,
        "10ml*2*3": 20.0,
        "50ml x2": 50.0,
        "200ml 옵션1 30ml+5g 옵션2 80ml": 35.0,
        "옵션1 로션 150ml": 0.0,
        "1,500ml": 500.0,
        "30 gummies": 30.0,
        "1L 2kg 500mg 50ML": 0.0,
        "": 0.0,
        None: None,
    },
    fn.extract_quantities: {
        "50ml * 2, 1.5g x3": ["50ml * 2", "1.5g"],
        "none": [],
        None: None,
    },
    fn.parse_price: {
        "12,900": 12900,
        " -99.9\n": -99,
        "5.": 5,
        "12,900원": None,
        "2147483648": None,
        "1e3": None,
        "": None,
    },
    fn.parse_percent: {"81%": 81, "12.7%": 12, "140": 140, "n/a": None, "1,0%": None},
    fn.parse_indicator: {
        "true": 1,
        "false": 0,
        "2": 2,
        "32768": None,
        "yes": None,
        None: None,
    },
    fn.coerce_rating: {
        "4.5": 4.5,
        " 47 ": 47.0,
        "": 0.0,
        None: 0.0,
        "4,5": None,
        "NaN": None,
    },
    fn.snapshot_time: {
        "x_20240105_093000.json": "09:30:00",
        "x_093000": "09:30:00",
        "x_20250716.json": "25:07:16",
        "x_093000_retry.json": "00:00:00",
        "x_093000.JSON": "00:00:00",
    },
    fn.source_stem: {
        "a.json": "a",
        "a.b.json": "a.b",
        "a": "a",
        ".json": ".json",
        "a.": "a",
    },
    fn.directory_of: {"a/b/c.json": "a/b", "c.json": ""},
    fn.strict_timestamp: {
        "2025-03-09 02:30:00": dt.datetime(2025, 3, 9, 2, 30),
        "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2025-02-29 00:00:00": None,
        "2025-7-6 9:00:00": None,
        "2025-07-06 24:00:00": None,
        "2025-07-06 09:00:00\n": None,
        "0000-01-01 00:00:00": None,
    },
    paths.name_date: {
        "x_20250716_093000": dt.date(2025, 7, 16),
        "x_123456789_20250716": dt.date(2025, 7, 16),
        "x_20250631_20250716": None,
        "latest": None,
    },
    paths.run_dates: {
        "x_20250716_093000.json": "20250716",
        "x_20250715_20250716": "20250715-20250716",
        "x_9202507169": "20250716",
        "latest": "none",
    },
}


@pytest.mark.usefixtures("any_ansi_mode")
@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function):
    examples = EXAMPLES[function]
    assert dict(zip(examples, apply(spark, function, examples))) == examples


def test_total_capacity_with_whole_marker_ignores_partial_marker_matches(spark):
    texts = ["옵션1 로션 150ml 옵션2 80ml", "옵션1 쿠션\n15g*2", "50ml"]
    assert apply(spark, lambda c: fn.total_capacity(c, whole_marker=True), texts) == [
        150,
        30,
        50,
    ]


@pytest.mark.usefixtures("any_ansi_mode")
def test_restamp_created_at_preserves_date_and_ignores_dst(spark):
    cases = [
        ("2024-01-05 09:41:07", "09:30:00", "2024-01-05 09:30:00"),
        ("2024-01-06 00:00:10", "23:59:00", "2024-01-06 23:59:00"),
        ("2025-03-09 12:00:00", "02:30:00", "2025-03-09 02:30:00"),
        ("2025-07-16 09:41:07", "25:07:16", None),
        ("junk", "09:30:00", None),
    ]
    df = spark.createDataFrame(cases, "own string, time string, expected string")
    result_df = df.select(
        fn.restamp_created_at(F.col("own"), F.col("time")), "expected"
    )
    assert all(actual == expected for actual, expected in result_df.collect())


def test_seconds_between_uses_wall_clock_time(spark):
    start = times.timestamp_ntz_literal("2025-03-09 01:00:00")
    end = times.timestamp_ntz_literal("2025-03-09 04:00:00")
    assert (
        spark.range(1).select(times.seconds_between(start, end)).first()[0] == 3 * 3600
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_clean_review_gauges(spark):
    review_arrays = [
        None,
        [],
        [None],
        [("t", "v", "72%"), None, (None, "w", "72.5%"), ("u", None, " 0 ")],
    ]
    cleaned = apply(
        spark,
        fn.clean_review_gauges,
        review_arrays,
        "array<struct<type:string,value:string,gauge:string>>",
    )
    assert [[tuple(item) for item in items] for items in cleaned] == [
        [],
        [],
        [],
        [(72, "t", "v"), (None, None, "w"), (0, "u", None)],
    ]


@hypothesis_settings
@given(text_lists(*"[]{}()", " ", "\t", "\n", "\x0b", "\x85", " ", " ", "a", "크림"))
def test_clean_name_matches_reference(spark, names):
    assert apply(spark, fn.clean_name, names) == [
        brute_force.clean_name(name) for name in names
    ]


@hypothesis_settings
@given(text_lists("1", "25", ".", " ", "ml", "mL", "g", "*", "옵션", "션", "L", ","))
def test_total_capacity_matches_reference(spark, texts):
    expected = [brute_force.parse_capacity(text) for text in texts]
    assert apply(spark, fn.total_capacity, texts) == pytest.approx(expected)


@hypothesis_settings
@given(text_lists("0", "9", "21474", ",", ".", "-", "+", " ", "\n", "e"))
def test_parse_price_matches_reference(spark, texts):
    assert apply(spark, fn.parse_price, texts) == [
        brute_force.parse_integer(text, ",") for text in texts
    ]


@hypothesis_settings
@given(
    st.lists(st.floats(-1e30, 1e30, allow_subnormal=False), min_size=100, max_size=100)
)
def test_plain_decimal_round_trips_without_exponent(spark, numbers):
    for number, text in zip(numbers, apply(spark, fn.plain_decimal, numbers, "double")):
        assert float(text) == number
        assert text.lstrip("-").replace(".", "", 1).isdigit() and "." in text


@pytest.mark.usefixtures("any_ansi_mode")
def test_plain_decimal_uses_shortest_representation(spark):
    numbers = [110.0, 30.5, 0.1 + 0.2, 1e7, -12345678.5, 2e23, 0.0001, 1.25e-7]
    expected = [format(Decimal(repr(number)), "f") for number in numbers]
    expected = [text if "." in text else f"{text}.0" for text in expected]
    assert apply(spark, fn.plain_decimal, [*numbers, -0.0, None], "double") == [
        *expected,
        "0.0",
        None,
    ]
