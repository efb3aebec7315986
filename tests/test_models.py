"""Tests for models and estimates against exact results, synthetic ground truth or held-out rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.analytics import assortment
from shelfline.analytics import queries as reports
from shelfline.models import (
    categories,
    forecast,
    matching,
    price_levels,
    queries,
    segments,
)
from shelfline.quality.anomalies import score_snapshots, flag_anomalous_deliveries
from shelfline.sources.tables import read_staged
from tests import brute_force as plain
from tests.compare import assert_rows_equal, collect_rows

FIRST_FORECAST_DAY = dt.date(2025, 6, 23)


def load_dated_products(data_dir: str) -> list[dict]:
    rows = (
        {**row, "time": plain.parse_timestamp(row["createdat"])}
        for row in plain.read_rows(data_dir, "staged_products")
    )
    return [{**row, "day": row["time"].date()} for row in rows if row["time"]]


def test_price_levels_match_full_least_squares_fit(spark, data_dir):
    prices_by_group = defaultdict(dict)
    for row in load_dated_products(data_dir):
        if row["feed"] == "rank" and row["saleprice"] > 0:
            min_prices, key = prices_by_group[row["source_group"]], (
                row["goodsname"],
                row["day"],
            )
            min_prices[key] = min(row["saleprice"], min_prices.get(key, math.inf))
    fitted = {
        (row.source_group, row.day): row
        for row in queries.product_adjusted_price_levels(spark, data_dir).collect()
    }
    assert set(fitted) == {
        (group, day)
        for group, min_prices in prices_by_group.items()
        for _, day in min_prices
    }

    for group, min_prices in prices_by_group.items():
        names, days = (sorted(set(values)) for values in zip(*min_prices))
        design_matrix = np.array(
            [
                [n == x for x in names] + [d == x for x in days[1:]]
                for n, d in min_prices
            ],
            float,
        )
        day_effects = [
            0,
            *np.linalg.lstsq(design_matrix, np.log(list(min_prices.values())))[0][
                len(names) :
            ],
        ]
        connected_days = {days[0]}
        for _ in days:
            connected_names = {n for n, day in min_prices if day in connected_days}
            connected_days |= {day for n, day in min_prices if n in connected_names}
        for day, effect in zip(days, day_effects):
            assert fitted[group, day].names == sum(d == day for _, d in min_prices)
            assert fitted[group, day].price_level == (
                pytest.approx(100 * math.exp(effect)) if day in connected_days else None
            )


def test_price_levels_ignore_assortment_changes_and_disconnected_days(spark):
    offers = [
        ("cheap", 1, 100),
        ("cheap", 3, 110),
        ("dear", 2, 9000),
        ("dear", 3, 9900),
        ("island", 4, 5),
        ("island", 5, 6),
    ]
    rows = [
        ("rank", "g", name, f"2025-06-0{day} 10:00:00", price)
        for name, day, price in offers
    ]
    products_df = spark.createDataFrame(
        rows,
        "feed string, source_group string, goodsname string, createdat string, saleprice int",
    )
    levels_df = price_levels.compute_adjusted_price_levels(products_df).select(
        F.day("day"), "price_level"
    )
    assert_rows_equal(
        levels_df, [(1, 100.0), (2, 100.0), (3, 110.0), (4, None), (5, None)]
    )


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, sample_dir):
    result = queries.product_segments(spark, sample_dir).toPandas()
    priced_rows = [
        row
        for row in plain.read_rows(sample_dir, "staged_products")
        if row["saleprice"] > 0
    ]
    assert sorted(result.goodsname) == sorted({row["goodsname"] for row in priced_rows})
    assert set(result.segment) == set(range(8))
    points = result[list(segments.FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), result.segment].sum()
        <= 0.42 * (points**2).sum()
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 8, 9])
def test_segmentation_handles_few_distinct_points_and_constant_features(
    spark, distinct
):
    rows = [
        (f"name {n}", 100 * (min(n, distinct - 1) + 1), 0, 0, None)
        for n in range(distinct * 30)
    ]
    products_df = spark.createDataFrame(
        rows,
        "goodsname string, saleprice int, originalprice int, issoldout int, numofreviews int",
    )
    result = segments.segment_products(products_df).collect()
    assert len(result) == len(rows)
    assert {row.segment for row in result} == set(range(min(distinct, 8)))


def test_build_product_features(spark):
    rows = [
        ("a", 100, 200, 2, -4),
        ("a", 300, 300, 0, None),
        ("a", 0, 5, 1, 99),
        ("b", 10, 0, 0, 9),
    ]
    products_df = spark.createDataFrame(
        rows,
        "goodsname string, saleprice int, originalprice int, issoldout int, numofreviews int",
    )
    assert_rows_equal(
        segments.build_product_features(products_df),
        [
            ("a", math.log(200), 0.5, 0.5, 0.0),
            ("b", math.log(10), 0.0, 0.0, math.log(10)),
        ],
    )


def test_predicted_categories_match_held_out_labels(spark, sample_dir):
    products_df = read_staged(spark, sample_dir)
    predictions = categories.predict_categories(products_df).collect()
    labeled_rows = [row for row in predictions if row.stated]
    assert len(labeled_rows) >= 50
    assert sum(row.predicted == row.stated for row in labeled_rows) >= 0.75 * len(
        labeled_rows
    )

    masked_df = products_df.withColumn(
        "category", F.when(F.col("feed") == "rank", F.col("category"))
    )
    assert_rows_equal(
        categories.predict_categories(masked_df).drop("stated"),
        [(row.goodsname, row.predicted) for row in predictions],
    )


def test_predict_categories_uses_majority_class_for_unseen_words_and_is_empty_without_labels(
    spark,
):
    rows = [
        ("rank", "green tea", "food", ""),
        ("rank", "black tea", "food", ""),
        ("rank", "sun gel", "sun", "zinc"),
    ]
    rows += [
        ("pb", "???", None, ""),
        ("pb", "stick", "food", "zinc"),
        ("pb", "sun gel", "other", ""),
    ]
    products_df = spark.createDataFrame(
        rows, "feed string, goodsname string, category string, ingredients string"
    )
    products_df = products_df.withColumn("createdat", F.lit(""))
    assert_rows_equal(
        categories.predict_categories(products_df),
        [("???", "food", None), ("stick", "sun", "food")],
    )
    assert categories.predict_categories(products_df.where("feed = 'pb'")).isEmpty()


def test_forecasts_cover_expected_days_and_beat_naive_baseline(spark, sample_dir):
    ranks = {}
    for row in load_dated_products(sample_dir):
        if row["feed"] == "rank" and (row["rank"] or 0) > 0:
            key = (row["source_group"], row["goodsname"], row["day"])
            ranks[key] = min(row["rank"], ranks.get(key, math.inf))
    previous_ranks = {
        key: ranks.get((*key[:2], key[2] - dt.timedelta(days=1))) for key in ranks
    }
    expected = [
        (*key, previous_ranks[key], rank)
        for key, rank in ranks.items()
        if key[2] >= FIRST_FORECAST_DAY and previous_ranks[key]
    ]
    result = queries.forecast_next_day_rank(spark, sample_dir).collect()
    assert_rows_equal([tuple(row)[:-1] for row in result], expected)
    assert min(row.forecast for row in result) >= 1
    forecast_sse, baseline_sse = (
        sum((row[col_name] - row["rank"]) ** 2 for row in result)
        for col_name in ("forecast", "previous_rank")
    )
    assert forecast_sse <= 0.98 * baseline_sse


def test_forecast_does_not_leak_same_day_or_future_data(spark, sample_dir):
    def forecast_first_day(products_df):
        forecasts_df = forecast.forecast_ranks(products_df, FIRST_FORECAST_DAY)
        return forecasts_df.where(F.col("day") == FIRST_FORECAST_DAY).drop("rank")

    products_df = read_staged(spark, sample_dir)
    in_forecast_period = F.col("createdat") >= str(FIRST_FORECAST_DAY)
    perturbed_df = products_df.withColumn(
        "rank", F.when(in_forecast_period, F.col("rank") * 7).otherwise(F.col("rank"))
    )
    assert_rows_equal(
        forecast_first_day(perturbed_df), collect_rows(forecast_first_day(products_df))
    )


def test_forecast_falls_back_to_previous_rank_without_history(spark, odd_dir):
    forecasts = forecast.forecast_ranks(
        read_staged(spark, odd_dir), dt.date(2000, 1, 1)
    ).collect()
    assert forecasts and all(row.forecast == row.previous_rank for row in forecasts)


def test_listings_match_spelling_variants_but_not_different_products(spark):
    ranked_names = [
        "아크메 수분 크림",
        "아크메 수분 크림",
        "아크메 수분 크림 리뉴얼",
        "Acme Deep Gel",
        "Acme Sun Stick Red",
        "★",
    ]
    expected = {
        "아크메 수분 크림 리뉴얼": ("아크메 수분 크림 리뉴얼", "exact"),
        "★": ("★", "exact"),
        unicodedata.normalize("NFD", "아크메 수분 크림"): (
            "아크메 수분 크림",
            "normalised",
        ),
        "[한정 아크메 수분 크림 3세대": ("아크메 수분 크림", "normalised"),
        "특가] ＡＣＭＥ deep gel ★": ("Acme Deep Gel", "normalised"),
        "Acme Deep Gel Refill": ("Acme Deep Gel", "extra_word"),
        "Acme Sun Stick Blue": (None, None),
        "아크메 진정 크림": (None, None),
        "☆": (None, None),
    }
    rows = [("rank", name) for name in ranked_names] + [
        ("pb", name) for name in expected
    ] * 2
    matches_df = matching.match_listings(
        spark.createDataFrame(rows, "feed string, goodsname string")
    )
    assert_rows_equal(
        matches_df.drop("ranking_rows"),
        [(name, *match) for name, match in expected.items()],
    )


def test_detects_injected_crawler_faults_without_false_positives(spark):
    rng = random.Random(5)
    faults = {3: "size", 8: "price_level", 11: "no_price", 15: "no_name", 18: "no_time"}

    def generate_snapshot(path, size, fault=None):
        for i in range(size // 3 if fault == "size" else size + rng.randint(-2, 2)):
            price = rng.randint(5, 30) * (100_000 if fault == "price_level" else 1000)
            row_fault = fault if i % 2 else None
            name = None if row_fault == "no_name" else "a"
            created_at = "?" if row_fault == "no_time" else "2025-07-01 10:00:00"
            yield (
                "rank",
                path,
                dt.datetime(2025, 7, 1),
                name,
                "" if row_fault == "no_price" else f"{price:,}",
                created_at,
            )

    rows = [
        row
        for day in range(20)
        for row in generate_snapshot(f"d/rank_l1_{day}.json", 60, faults.get(day))
    ]
    rows += [
        row
        for day in range(20)
        for row in generate_snapshot(f"d/rank_l2_{day}.json", 200)
    ]
    rows += [
        *generate_snapshot("new/a.json", 90),
        *generate_snapshot("new/b.json", 90, "no_price"),
    ]
    rows += generate_snapshot("d/rank_l3_0.json", 90)
    rows += [
        ("pb", *row[1:])
        for day in range(3)
        for row in generate_snapshot(f"brand/{day}.json", 9)
    ]
    schema = (
        "feed string, source_path string, landed_at timestamp_ntz, goodsname string, "
        "saleprice string, createdat string"
    )
    scored_df = score_snapshots(spark.createDataFrame(rows, schema)).cache()
    assert_rows_equal(
        scored_df.groupBy("compared_with", F.col("broken").isNull()).count(),
        [
            ("list", False, 40),
            ("directory", False, 1),
            ("feed", False, 2),
            (None, True, 3),
        ],
    )
    assert_rows_equal(
        scored_df.where("broken").select("source_path", "reasons"),
        [(f"d/rank_l1_{day}.json", fault) for day, fault in faults.items()]
        + [("new/b.json", "no_price")],
    )
    flagged_df = flag_anomalous_deliveries(
        spark.createDataFrame(rows, schema.replace("feed", "source"))
    )
    assert_rows_equal(
        flagged_df.where("broken IS NOT false").select("source_path"),
        [(f"d/rank_l1_{day}.json",) for day in faults],
    )


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, data_dir):
    names = defaultdict(set)
    for row in load_dated_products(data_dir):
        names[row["feed"], row["source_group"], row["day"]].add(row["goodsname"])

    def get_trailing_week_names(feed, group, day):
        return set().union(
            *(
                names.get((feed, group, day - dt.timedelta(days=lag)), ())
                for lag in range(7)
            )
        )

    assert_rows_equal(
        reports.approx_distinct_products(spark, data_dir),
        [
            (*key, len(daily_names), len(get_trailing_week_names(*key)))
            for key, daily_names in names.items()
        ],
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    products_df = spark.range(300_000).select(
        F.lit("rank").alias("feed"),
        F.lit("g").alias("source_group"),
        (F.col("id") % 200_000).cast("string").alias("goodsname"),
        F.when(F.col("id") < 150_000, "2025-06-01 10:00:00")
        .otherwise("2025-06-02 10:00:00")
        .alias("createdat"),
    )

    def estimate_counts(df):
        return (
            assortment.estimate_distinct_names(assortment.build_name_sketches(df))
            .orderBy("day")
            .select("names_day", "names_7d")
        )

    baseline = collect_rows(estimate_counts(products_df))
    assert np.allclose(baseline, [(150_000, 150_000), (150_000, 200_000)], rtol=0.05)
    assert (
        collect_rows(estimate_counts(products_df.union(products_df).repartition(7)))
        == baseline
    )


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    prices_by_group = defaultdict(list)
    for row in plain.read_rows(data_dir, "staged_products"):
        if row["saleprice"] > 0:
            prices_by_group[row["feed"], row["category"] or ""].append(row["saleprice"])
    result = reports.approx_price_quantiles(spark, data_dir).collect()
    assert len(result) == 6 * len(prices_by_group)
    for row in result:
        prices = sorted(prices_by_group[row.feed, row.category])
        assert row.row_count == len(prices) and row.price in prices
        assert 100 * bisect_left(prices, row.price) <= (row.percent + 1) * len(prices)
        assert 100 * bisect_right(prices, row.price) >= (row.percent - 1) * len(prices)
