"""Test reading unknown fields back from per-snapshot folders."""

from __future__ import annotations

from shelfline.plans import cleaning, results
from tests.compare import assert_rows_equal


def test_only_product_files_with_unknown_fields_are_scanned(spark, tmp_path):
    raw_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    raw_dir.mkdir()
    # Synthetic snapshots, with and without an unknown field.
    for name, extra_json in (("plain", ""), ("extra", ', "shade": 3')):
        record = f'"goodsname": "{name}", "flaglist": ["sale"]{extra_json}'
        (raw_dir / f"{name}.json").write_text(f"[{{{record}}}]")
    cleaning.clean_snapshot_files(spark, str(raw_dir), output_dir)
    values_df = results.extract_file_field_values(spark, output_dir)
    assert_rows_equal(values_df.drop("path"), [("extra", "shade", "bigint", "3")])
    assert [file.split("/")[-2] for file in values_df.inputFiles()] == [
        "pp_extra_product"
    ]
