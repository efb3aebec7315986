"""Tests for the memory usage of type inference on a large batch of files."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from shelfline.functions.inference import infer_types

FILES, MEMBERS = 1000, 100


def test_infer_types_does_not_materialize_full_batch_as_python_objects():
    def make_members(file_index: int) -> list[dict]:
        values = (f" {'long ' * 60}{file_index}-{n}" for n in range(MEMBERS))
        return [{"name": "note", "key": "Note", "value": value} for value in values]

    member_type = pa.struct(dict.fromkeys(("name", "key", "value"), pa.string()))
    files = pa.array(
        [None, [], *map(make_members, range(FILES))], pa.list_(member_type)
    )
    tracemalloc.start()
    try:
        types = infer_types(files)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert types.to_pylist() == [None, [], *[[("Note", "STRING")]] * FILES]
    assert peak_bytes < files.nbytes / 4
