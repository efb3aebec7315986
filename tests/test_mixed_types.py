"""Tests for reading Parquet files with conflicting schemas as one table via Spark's native reader."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfline.config import PRODUCT_KIND
from shelfline.operators.evolution import group_by_compatible_types
from shelfline.sinks.batches import BatchStore
from shelfline.sources.curated import scan_folder, scan_parquet
from tests.compare import assert_rows_equal, explain_plan


def write(folder, **columns) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    table = pa.table({name: pa.array([value]) for name, value in columns.items()})
    pq.write_table(table, folder / f"part-{len(list(folder.iterdir()))}.parquet")


def test_schemas_differing_only_by_missing_columns_are_grouped():
    schemas = {
        1: {"a": "int"},
        2: {"b": "text"},
        3: {"a": "text"},
        4: {"a": "text", "b": "text"},
    }
    assert [keys for _, keys in group_by_compatible_types(schemas)] == [[1, 2], [3, 4]]


@pytest.mark.usefixtures("any_ansi_mode")
def test_columns_are_cast_to_narrowest_common_type(spark, tmp_path):
    small_int = pa.scalar(7, pa.int16())
    day = dt.date(2025, 7, 16)
    write(
        tmp_path / "pp_a[1]_product",
        lot=12,
        size=small_int,
        box={"w": 1},
        tags=[1],
        seller="x",
    )
    write(
        tmp_path / "pp_b=2 %_product",
        LOT="X7",
        size=Decimal("0.25"),
        box={"w": 0.5, "h": True},
    )
    write(
        tmp_path / "pp_c_product",
        lot=Decimal("1.50"),
        tags=["t"],
        seller={"id": 1},
        since=day,
    )
    write(tmp_path / "pp_c_flag", other=1)
    df = scan_parquet(spark, f"{tmp_path}/*_product")
    assert dict(df.dtypes) == {
        "lot": "string",
        "size": "decimal(7,2)",
        "box": "struct<h:boolean,w:double>",
        "tags": "array<string>",
        "seller": "string",
        "since": "date",
    }
    expected = [
        ("12", Decimal("7.00"), None, 1.0, ["1"], "x", None),
        ("X7", Decimal("0.25"), True, 0.5, None, None, None),
        ("1.50", None, None, None, ["t"], '{"id":1}', day),
    ]
    assert_rows_equal(
        df.select("lot", "size", "box.*", "tags", "seller", "since"), expected
    )


def test_scan_preserves_partition_columns_and_avoids_python_workers(spark, tmp_path):
    for i in range(6):
        capacity = "50ml" if i % 2 else 1e7
        write(tmp_path / f"feed=f{i}", capacity=capacity, **{f"only{i}": i})
    expected = [(f"f{n}", "50ml" if n % 2 else "1.0E7") for n in range(6)]
    assert_rows_equal(
        scan_parquet(spark, str(tmp_path)).select("feed", "capacity"), expected
    )

    products_df = scan_folder(spark, str(tmp_path), PRODUCT_KIND)
    assert_rows_equal(
        products_df.select("capacity").distinct(), [("50ml",), ("10000000.0",)]
    )
    plan = explain_plan(products_df)
    assert plan.count("FileScan parquet") == plan.count("Batched: true") == 2
    assert "Python" not in plan and "Arrow" not in plan


def test_scan_folder_handles_aliases_and_boolean_strings_and_ignores_other_conflicts(
    spark, tmp_path
):
    write(tmp_path, goodsName="a", isPB="true", ingredient="water", rank=[1], lot=1)
    write(tmp_path, goodsName="b", isPB=False, ingredients="oil", rank=2**40, lot="x")
    df = scan_folder(spark, str(tmp_path), PRODUCT_KIND)
    expected = [("a", 1, "water", None), ("b", 0, "oil", None)]
    assert_rows_equal(df.select("goodsname", "ispb", "ingredients", "rank"), expected)


def test_batch_store_widens_column_types_across_batches(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    store.commit({"t": spark.sql("SELECT 1 AS n, map('a', 1) AS m, true AS mixed")})
    store.commit(
        {"t": spark.sql("SELECT 5000000000 AS N, map('b', 0.5D) AS m, 2 AS mixed")}
    )
    assert_rows_equal(
        store.read("t"), [(1, {"a": 1.0}, "true"), (5 * 10**9, {"b": 0.5}, "2")]
    )
