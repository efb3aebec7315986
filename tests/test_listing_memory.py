"""Tests for batching, memory usage and symlink handling when listing directories."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from shelfline.sources import listing
from shelfline.storage import ExecutorPath

NUM_FILES = 10_000


def test_large_directory_is_listed_in_batches(tmp_path):
    for i in range(NUM_FILES):
        (tmp_path / f"{i}.json").touch()
    (tmp_path / "later").mkdir()
    root_batch = pa.RecordBatch.from_pylist([{"path": "", "rest": []}])
    batches = list(
        listing._walk(
            [root_batch], ExecutorPath(f"file:{tmp_path}"), listing.ListingOptions(), 0
        )
    )
    assert max(map(len, batches)) < NUM_FILES / 2
    listed_paths = sorted(
        path for batch in batches for path in batch["path"].to_pylist()
    )
    assert listed_paths == sorted([*(f"{i}.json" for i in range(NUM_FILES)), "later"])


def test_filtered_listing_memory_does_not_grow_with_directory_size(tmp_path):
    def measure_peak_bytes(num_files: int) -> int:
        directory = tmp_path / str(num_files)
        directory.mkdir()
        for i in range(num_files):
            (directory / f"{i}.json").touch()
        root_batch = pa.RecordBatch.from_pylist([{"path": "", "rest": []}])
        options = listing.ListingOptions(name_glob="7.*")
        batches = listing._walk(
            [root_batch], ExecutorPath(f"file:{directory}"), options, 0
        )
        tracemalloc.start()
        try:
            assert [batch["path"].to_pylist() for batch in batches] == [["7.json"]]
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(4 * NUM_FILES) < 1.5 * measure_peak_bytes(NUM_FILES)


def test_listing_follows_symlinks_and_skips_broken_ones(tmp_path):
    (tmp_path / "스킨케어").mkdir()
    (tmp_path / "스킨케어" / "a.json").write_text("[]")
    (tmp_path / "linked").symlink_to(tmp_path / "스킨케어")
    (tmp_path / "broken.json").symlink_to(tmp_path / "nowhere")
    root_batch = pa.RecordBatch.from_pylist(
        [{"path": path, "rest": []} for path in ("", "absent")]
    )
    batches = listing._walk(
        [root_batch], ExecutorPath(f"file:{tmp_path}"), listing.ListingOptions(), 2
    )
    size_by_path = {
        entry["path"]: entry["bytes"]
        for batch in batches
        for entry in batch.to_pylist()
    }
    assert size_by_path == {"스킨케어/a.json": 2, "linked/a.json": 2}
