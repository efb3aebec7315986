"""Forecast next-day rank from the current rank, with mean reversion to its trailing averages."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.analytics.facts import LISTED_PRODUCT_KEYS, get_daily_ranks
from shelfline.operators.sequences import with_previous_day
from shelfline.session import checkpoint_dataframe

# Window size of each trailing average, counted in a product's preceding ranked days.
HORIZONS = (2, 4, 7, 28)
# Shrinks the weights toward "no change", which matters only when training data is scarce.
RIDGE_PENALTY = 100.0


def _build_examples(products_df: DataFrame) -> DataFrame:
    """Build one row per product and day that follows a ranked day, using only lagged features."""
    product_window = Window.partitionBy(*LISTED_PRODUCT_KEYS).orderBy("day")
    trailing_averages = {
        f"mean_{n}": F.avg("rank").over(product_window.rowsBetween(-n, -1))
        for n in HORIZONS
    }
    return with_previous_day(
        get_daily_ranks(products_df).withColumns(trailing_averages),
        LISTED_PRODUCT_KEYS,
        "rank",
    )


def _feature_columns() -> list[Column]:
    previous_rank = F.col("previous_rank").cast("double")
    return [
        F.lit(1.0),
        previous_rank,
        *(F.col(f"mean_{n}") - previous_rank for n in HORIZONS),
    ]


def fit_weights(examples_df: DataFrame) -> list[float]:
    """Fit a ridge regression of the rank change, aggregating the normal equations in one pass."""
    features = _feature_columns()
    rank_change = (F.col("rank") - F.col("previous_rank")).cast("double")
    sum_exprs = [
        F.sum(left * right) for left in features for right in (*features, rank_change)
    ]
    sums = np.array([value or 0.0 for value in examples_df.agg(*sum_exprs).first()])
    sums = sums.reshape(len(features), -1)
    return np.linalg.lstsq(
        sums[:, :-1] + RIDGE_PENALTY * np.eye(len(features)), sums[:, -1]
    )[0].tolist()


def forecast_ranks(products_df: DataFrame, first_day: dt.date) -> DataFrame:
    """Train on the days before `first_day` and return one-day-ahead forecasts from that day on."""
    examples_df = checkpoint_dataframe(_build_examples(products_df))
    weights = fit_weights(examples_df.filter(F.col("day") < first_day))
    predicted_change = sum(
        weight * feature for weight, feature in zip(weights, _feature_columns())
    )
    forecast = F.greatest(F.col("previous_rank") + predicted_change, F.lit(1.0))
    return examples_df.filter(F.col("day") >= first_day).select(
        *LISTED_PRODUCT_KEYS, "day", "previous_rank", "rank", forecast.alias("forecast")
    )
