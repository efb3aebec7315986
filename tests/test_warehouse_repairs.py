"""Tests for load routing, column widening and resyncs in Spark's catalog and an embedded database."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from shelfline.operators.profile import observe_profile
from shelfline.session import new_id

DAY = dt.date(2025, 3, 9)
OVERSIZED_TEXT = "가" * 34


def add_staging_columns(df, hour: int = 1, folder: str = "f"):
    written_at = F.lit(f"2025-03-09 {hour:02}:00:00").cast("timestamp_ntz")
    source_columns = {
        "feed": F.lit("pb"),
        "source_group": F.lit("g"),
        "folder": F.lit(folder),
    }
    return df.withColumns({**source_columns, "written_at": written_at})


def count_spark_jobs(spark, action) -> int:
    job_group_id = new_id()
    spark.sparkContext.setJobGroup(job_group_id, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


def test_observe_profile_triggers_no_extra_spark_job(spark, tmp_path):
    df, get_profile = observe_profile(
        spark.range(10), odd=F.count_if(F.col("id") % 2 == 1)
    )
    assert count_spark_jobs(spark, lambda: df.write.parquet(str(tmp_path / "out"))) == 1
    assert count_spark_jobs(spark, get_profile) == 0
    assert get_profile() == {
        "row_count": 10,
        "odd": 5,
        "column_count": 1,
        "columns": "id bigint",
    }
