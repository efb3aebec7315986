"""Lagged values, runs and streaks over per-key time series.

The data can be heavily skewed towards one product, so no window partition holds a key's full
observation history. Each partition holds either at most one week of a key, bounded by the number
of seconds in a week, or at most two rows per day of that key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.times import strict_timestamp
from shelfline.operators.columns import with_column_no_pushdown


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Parse `createdat` as a timestamp, drop rows where it is invalid, and add its date as `day`."""
    parsed_df = with_column_no_pushdown(
        df, "createdat", strict_timestamp(F.col("createdat"))
    )
    return parsed_df.filter(F.col("createdat").isNotNull()).withColumn(
        "day", F.col("createdat").cast("date")
    )


def with_previous_value(
    observations_df: DataFrame, keys: Sequence[str], time_col: str, value: Column
) -> DataFrame:
    """Add `previous`, the `value` of the key's preceding observation, or null for its first.

    Requires one row per key and timestamp.
    """
    day = F.col(time_col).cast("date")
    within_day_window = Window.partitionBy(*keys, day).orderBy(time_col)
    flagged_df = observations_df.withColumns(
        {
            "previous": F.lag(value).over(within_day_window),
            "_first": F.lag(time_col).over(within_day_window).isNull(),
            "_last": F.lead(time_col).over(within_day_window).isNull(),
        }
    )
    # Only each day's first and last observations share a window partition with other days.
    interior_row_day = F.when(~F.col("_first") & ~F.col("_last"), day)
    across_days_window = Window.partitionBy(*keys, interior_row_day).orderBy(time_col)
    previous_value = F.when(
        F.col("_first"), F.lag(value).over(across_days_window)
    ).otherwise(F.col("previous"))
    return flagged_df.withColumn("previous", previous_value).drop("_first", "_last")


def find_value_runs(
    observations_df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return one row per maximal run of equal values in each key's time-ordered observations.

    The output has `run` (1-based), the value, `started_at`, `ended_at` (the start of the next run,
    or null) and `observations`. Requires one row per key and timestamp, and no null keys or values.

    Runs are detected within each week, then numbered and merged across weeks using one summary
    row per week.
    """
    week_keys = [*keys, "_week"]
    within_week_window = Window.partitionBy(*week_keys).orderBy(time_col)
    has_changed = F.coalesce(
        F.col(value_col) != F.lag(value_col).over(within_week_window), F.lit(False)
    )
    partial_runs_df = (
        observations_df.withColumn(
            "_week", F.trunc(F.col(time_col).cast("date"), "week")
        )
        # The join below implies these filters. Making them explicit lets both sides reuse one shuffle.
        .filter(reduce(and_, (F.col(name).isNotNull() for name in week_keys)))
        .withColumns(
            {
                "_changed": has_changed.cast("int"),
                "_next": F.lead(time_col).over(within_week_window),
            }
        )
        .withColumn("_step", F.sum("_changed").over(within_week_window))
        .groupBy(*week_keys, "_step", value_col)
        .agg(
            F.min(time_col).alias("started_at"),
            F.count("*").alias("observations"),
            F.max_by("_next", time_col).alias("_next"),
        )
    )
    weekly_df = partial_runs_df.groupBy(*week_keys).agg(
        F.min_by(value_col, "_step").alias("_opening"),
        F.max_by(value_col, "_step").alias("_closing"),
        F.max("_step").alias("_steps"),
        F.min("started_at").alias("_opens_at"),
    )
    across_weeks_window = Window.partitionBy(*keys).orderBy("_week")
    starts_new_run = ~F.col("_opening").eqNullSafe(
        F.lag("_closing").over(across_weeks_window)
    )
    weekly_df = weekly_df.withColumn(
        "_started", F.col("_steps") + starts_new_run.cast("int")
    ).select(
        *week_keys,
        (F.sum("_started").over(across_weeks_window) - F.col("_steps")).alias(
            "_opening_run"
        ),
        F.lead("_opens_at").over(across_weeks_window).alias("_next_week_opens_at"),
    )
    return (
        partial_runs_df.join(weekly_df, week_keys)
        .groupBy(
            *keys, (F.col("_opening_run") + F.col("_step")).alias("run"), value_col
        )
        .agg(
            F.min("started_at").alias("started_at"),
            F.max_by(F.coalesce("_next", "_next_week_opens_at"), "started_at").alias(
                "ended_at"
            ),
            F.sum("observations").alias("observations"),
        )
    )


def find_day_streaks(
    daily_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return `first_day`, `last_day` and `days` for each maximal run of consecutive calendar days.

    Requires one row per key and `day`. `aggregates` are computed over the rows of each run.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    return (
        daily_df.withColumn("_streak", F.unix_date("day") - row_number)
        .groupBy(*keys, "_streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            *aggregates,
        )
        .drop("_streak")
    )


def with_previous_day(
    daily_df: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Add `previous_<column>` values from the previous calendar day's row for the same key.

    Rows with no such row are dropped. Requires one row per key and `day`.
    """
    across_days_window = Window.partitionBy(*keys).orderBy("day")
    lag_exprs = {
        f"previous_{name}": F.lag(name).over(across_days_window)
        for name in (*columns, "day")
    }
    lagged_df = daily_df.withColumns(lag_exprs)
    return lagged_df.filter(F.datediff("day", "previous_day") == 1).drop("previous_day")
