"""Input profiling and partition tuning."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def profile_input(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, non-empty partition count and schema of `df`."""
    partition_counts_df = df.groupBy(F.spark_partition_id().alias("partition")).count()
    return partition_counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        F.count("*").alias("partitions"),
        *(F.lit(value).alias(name) for name, value in _describe_schema(df).items()),
    )


def observe_profile(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach an observation that profiles `df` as it is written, with no extra job or scan.

    Returns the observed DataFrame and a callable that returns `row_count`, `column_count`,
    `columns` and the value of each aggregate in `metrics`. The callable blocks until the write
    completes.
    """
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    observed_df = df.observe(
        observation, F.count("*").alias("row_count"), *metric_exprs
    )
    return observed_df, lambda: {**observation.get, **_describe_schema(df)}


def _describe_schema(df: DataFrame) -> dict:
    columns = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
    return {"column_count": len(df.columns), "columns": columns}


def halve_partitions(df: DataFrame) -> DataFrame:
    """Coalesce `df` to half as many partitions without a shuffle.

    This halves the number of output files, but also the parallelism of the upstream scan.
    """
    return df.coalesce(max(1, df.rdd.getNumPartitions() // 2))
