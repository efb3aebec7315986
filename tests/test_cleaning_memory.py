"""Test that cleaning limits Arrow batches to a few megabytes, regardless of files per task."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from shelfline.plans import cleaning
from shelfline.session import (
    ARROW_BATCH_BYTES,
    ARROW_BYTES_SETTING,
    small_arrow_batches,
)

FILES, BODY_BYTES = 200, 100_000


def test_arrow_batches_sent_to_python_workers_are_bounded(spark):
    def check_batch_sizes(batches):
        for batch in batches:
            assert batch.nbytes < 2 * ARROW_BATCH_BYTES
            yield pa.record_batch(
                [batch["path"], ['{"goodsName": "a"}'] * len(batch)], columns
            )

    columns = ["path", "body"]
    path_col = F.format_string("raw_data/pb/acme/%d_20250716.json", "id")
    files_df = (
        spark.range(0, FILES, 1, 1)
        .select(path_col, F.repeat(F.lit("x"), BODY_BYTES))
        .toDF(*columns)
    )
    report = cleaning.clean_files(
        files_df.mapInArrow(check_batch_sizes, files_df.schema), lambda tables: None
    )
    assert report == cleaning.CleaningReport(files=FILES, records=FILES)
    assert spark.conf.get(ARROW_BYTES_SETTING, None) is None


def test_explicitly_configured_batch_size_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BYTES_SETTING, "1234567")
    with small_arrow_batches(session):
        assert session.conf.get(ARROW_BYTES_SETTING) == "1234567"
    assert session.conf.get(ARROW_BYTES_SETTING) == "1234567"
