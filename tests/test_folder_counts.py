"""Test row counts across many small folders."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from shelfline.plans import results
from tests.compare import assert_rows_equal
from tests.volumes import moved

NUM_FOLDERS = 400


def test_counts_rows_with_fewer_tasks_than_folders(spark, tmp_path):
    expected = []
    for i in range(NUM_FOLDERS):
        folder = f"g {i % 2}%/pp_[{i}]_flag"
        (tmp_path / folder).mkdir(parents=True)
        column = ("goodsname", "GoodsName", "other")[i % 3]
        for file_name in ("part-0.parquet", ".draft"):
            pq.write_table(
                pa.table({column: ["a", "a", "가", None]}),
                tmp_path / folder / file_name,
            )
        (tmp_path / folder / "empty.parquet").touch()
        expected.append((folder, "flag", 4, 0 if column == "other" else 2))
    with moved(spark) as metrics:
        assert_rows_equal(results.count_rows_by_folder(spark, str(tmp_path)), expected)
    assert 0 < metrics["numCompleteTasks"] < NUM_FOLDERS
