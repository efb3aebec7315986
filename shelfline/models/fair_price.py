"""Log-log regression of list price on pack size, fitted per ranking category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.analytics.facts import LISTED_PRODUCT_KEYS, filter_by_feed
from shelfline.config import RANK_FEED
from shelfline.functions.times import epoch_seconds
from shelfline.operators.joins import join_aggregate
from shelfline.operators.sequences import filter_dated_rows


def estimate_fair_prices(products_df: DataFrame) -> DataFrame:
    """Compare each product's latest list price with the price predicted for its size and category.

    The model is a least-squares fit of log price on log size; the slope is 0 if all sizes are equal.
    """
    valid_df = filter_by_feed(products_df, RANK_FEED).filter(
        (F.col("originalprice") > 0) & (F.col("capacity") > 0)
    )
    sort_key = F.struct(
        epoch_seconds(F.col("createdat")),
        -F.col("originalprice"),
        "capacity",
        "originalprice",
    )
    offers_df = (
        filter_dated_rows(valid_df)
        .groupBy(*LISTED_PRODUCT_KEYS)
        .agg(F.max(sort_key).alias("offer"))
    )
    offers_df = offers_df.select(
        *LISTED_PRODUCT_KEYS, "offer.capacity", "offer.originalprice"
    )

    log_size = F.log("capacity")
    log_price = F.log("originalprice")
    slope = F.when(
        F.min(log_size) < F.max(log_size), F.regr_slope(log_price, log_size)
    ).otherwise(0.0)
    coefficients_df = offers_df.groupBy("source_group").agg(
        slope.alias("slope"),
        F.avg(log_size).alias("mean_size"),
        F.avg(log_price).alias("mean_price"),
    )
    expected_price = F.exp(
        F.col("mean_price") + F.col("slope") * (log_size - F.col("mean_size"))
    )
    return join_aggregate(offers_df, coefficients_df, ["source_group"]).select(
        *offers_df.columns,
        "slope",
        expected_price.alias("expected_price"),
        F.try_divide("originalprice", expected_price).alias("price_ratio"),
    )
