"""Daily price levels from a regression of log prices on product and day fixed effects.

Demeaning by product removes the product effects, which leaves one linear equation per day. The
size of the system therefore depends on the number of days, not the number of products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.analytics.facts import LISTED_PRODUCT_KEYS, get_daily_ranking_prices

# Sums per category and pair of days. `names` and `deviation` are nonzero only on the diagonal.
CELL_SCHEMA = "source_group string, day int, other int, overlap double, names bigint, deviation double"
EFFECT_SCHEMA = "source_group string, day int, names bigint, effect double"


def compute_adjusted_price_levels(products_df: DataFrame) -> DataFrame:
    """Compute a daily price index (base 100) per ranking category, controlling for product mix.

    The level is null for days not connected to the first day through a chain of shared products.
    """
    observation = F.struct(
        F.unix_date("day").alias("day"), F.log("price").alias("log_price")
    )
    histories_df = (
        get_daily_ranking_prices(products_df)
        .groupBy(*LISTED_PRODUCT_KEYS)
        .agg(F.collect_list(observation).alias("points"))
        .select("source_group", "points.day", "points.log_price")
    )
    cells_df = (
        histories_df.mapInPandas(_compute_partial_sums, CELL_SCHEMA)
        .groupBy("source_group", "day", "other")
        .agg(*(F.sum(name).alias(name) for name in ("overlap", "names", "deviation")))
    )
    return (
        cells_df.groupBy("source_group")
        .applyInPandas(_solve_day_effects, EFFECT_SCHEMA)
        .select(
            "source_group",
            F.date_from_unix_date("day").alias("day"),
            "names",
            (100 * F.exp("effect")).alias("price_level"),
        )
    )


def _compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's partial sums for the normal equations.

    `overlap` counts the products priced on both days, each weighted by one over its number of days.
    `deviation` is the sum of their log prices after demeaning by product.
    """
    for batch in batches:
        for source_group, histories in batch.groupby("source_group"):
            day_counts = histories["day"].map(len).to_numpy()
            product_idx = np.repeat(np.arange(len(histories)), day_counts)
            days, day_idx = np.unique(
                np.concatenate(histories["day"].to_list()), return_inverse=True
            )
            log_price = np.concatenate(histories["log_price"].to_list())
            deviation = (
                log_price
                - (np.bincount(product_idx, log_price) / day_counts)[product_idx]
            )

            incidence_matrix = np.zeros((len(histories), len(days)))
            incidence_matrix[product_idx, day_idx] = 1
            overlap = (incidence_matrix.T / day_counts) @ incidence_matrix
            row_idx, col_idx = np.nonzero(overlap)
            yield pd.DataFrame(
                {
                    "source_group": source_group,
                    "day": days[row_idx],
                    "other": days[col_idx],
                    "overlap": overlap[row_idx, col_idx],
                    "names": np.bincount(day_idx)[row_idx] * (row_idx == col_idx),
                    "deviation": np.bincount(day_idx, deviation)[row_idx]
                    * (row_idx == col_idx),
                }
            )


def _solve_day_effects(cells: pd.DataFrame) -> pd.DataFrame:
    days = cells[cells["day"] == cells["other"]].sort_values("day", ignore_index=True)
    overlap = np.zeros((len(days), len(days)))
    row_idx, col_idx = (
        np.searchsorted(days["day"], cells[name]) for name in ("day", "other")
    )
    overlap[row_idx, col_idx] = cells["overlap"]

    connected = np.zeros(len(days), dtype=bool)
    frontier = np.arange(len(days)) == 0
    while frontier.any():
        connected |= frontier
        frontier = overlap[frontier].any(axis=0) & ~connected

    free_idx = np.flatnonzero(connected)[1:]
    normal_matrix = np.diag(days["names"].to_numpy(dtype=float)) - overlap
    day_effects = np.where(connected, 0.0, np.nan)
    day_effects[free_idx] = np.linalg.solve(
        normal_matrix[np.ix_(free_idx, free_idx)],
        days["deviation"].to_numpy()[free_idx],
    )
    return days[["source_group", "day", "names"]].assign(effect=day_effects)
