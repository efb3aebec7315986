"""Test recovery when publishing per-snapshot folders fails partway through the file renames."""

from __future__ import annotations

import json
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from shelfline.config import FLAG_KIND, PRODUCT_KIND, FeedGroup
from shelfline.plans import cleaning
from shelfline.sinks import drafts
from shelfline.sinks.drafts import PendingFileCommitter
from shelfline.sinks.layouts import SnapshotFolders
from shelfline.sinks.parquet import append_to_folders
from shelfline.sources.curated import scan_folders
from tests import brute_force as plain
from tests.compare import assert_rows_equal

FEED_GROUPS = [FeedGroup.standard("pb", "acme")]


@contextmanager
def stop_after_two_renames(monkeypatch):
    original_rename = drafts.rename_drafts
    original_read = PendingFileCommitter._read

    def rename_two_then_fail(batches, target):
        yield from original_rename([next(batches)[:2]], target)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(drafts, "rename_drafts", rename_two_then_fail)
        patch.setattr(
            PendingFileCommitter,
            "_read",
            lambda *args: original_read(*args).coalesce(1),
        )
        yield


def append(spark, root, start: int, end: int, tasks: int) -> int:
    folder_col = F.concat(F.lit("f"), F.floor(F.col("id") / 10))
    return append_to_folders(spark.range(start, end, 1, tasks), str(root), folder_col)


def read_stored_ids(spark, root) -> list[int]:
    return sorted(
        row.id for row in scan_folders(spark, str(root), [""], "id long").collect()
    )


def test_rerun_completes_interrupted_cleaning_run(spark, tmp_path, monkeypatch):
    for name in "abc":
        body = json.dumps({"goodsName": name, "flagList": "x", "stock": 1})
        plain.write_files(tmp_path, {f"raw_data/pb/acme/{name}_20250716.json": body})
    layout = SnapshotFolders(spark, str(tmp_path))
    job_args = (spark, str(tmp_path), "pb", "20250716", FEED_GROUPS)
    with stop_after_two_renames(monkeypatch):
        cleaning.run_daily_cleaning(*job_args, layout=layout)
    assert len(list(tmp_path.glob("preprocessed_data/**/part-*"))) == 2

    cleaning.run_daily_cleaning(*job_args, layout=layout)
    for kind in (PRODUCT_KIND, FLAG_KIND):
        assert_rows_equal(
            layout.read_day(kind, FEED_GROUPS, "20250716").select("goodsname"), "abc"
        )
    assert spark.read.parquet(f"{tmp_path}/preprocessed_data/files").count() == 3
    assert not layout.drafts.unfinished() and not list(
        tmp_path.glob("preprocessed_data/**/.*")
    )


def test_only_first_retry_with_identical_rows_is_deduplicated(
    spark, tmp_path, monkeypatch
):
    with stop_after_two_renames(monkeypatch):
        append(spark, tmp_path, 0, 40, tasks=3)
    append(spark, tmp_path, 0, 5, tasks=1)
    with stop_after_two_renames(monkeypatch):
        append(spark, tmp_path, 20, 60, tasks=2)
    assert append(spark, tmp_path, 0, 60, tasks=7) == 60
    assert read_stored_ids(spark, tmp_path) == sorted([*range(60), *range(5)])
    append(spark, tmp_path, 50, 60, tasks=1)
    assert read_stored_ids(spark, tmp_path) == sorted(
        [*range(60), *range(5), *range(50, 60)]
    )


def test_publishing_resumes_without_source_data(spark, tmp_path, monkeypatch):
    with stop_after_two_renames(monkeypatch):
        append(spark, tmp_path, 0, 50, tasks=2)
    assert [PendingFileCommitter(spark, str(tmp_path)).resume() for _ in range(2)] == [
        50,
        0,
    ]
    assert read_stored_ids(spark, tmp_path) == list(range(50))
