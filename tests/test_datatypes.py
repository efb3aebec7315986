"""Test type inference against Spark's JSON reader, and the algebraic properties of widening."""

from __future__ import annotations

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shelfline.datatypes import (
    MAX_NESTING_DEPTH,
    VOID,
    to_ddl,
    from_ddl,
    storable,
    wider,
)
from shelfline.quality.files import infer_field_types
from tests.compare import assert_rows_equal

SCALAR_TYPES = st.sampled_from(
    [VOID, StringType(), BooleanType(), IntegerType(), LongType(), DoubleType()]
    + [
        DecimalType(*precision_scale)
        for precision_scale in ((1, 0), (3, 3), (25, 0), (17, 15), (38, 19))
    ]
)
DATA_TYPES = st.recursive(
    SCALAR_TYPES,
    lambda children: children.map(ArrayType)
    | st.dictionaries(st.sampled_from("ab"), children).map(
        lambda field_types: StructType(
            [StructField(n, field_types[n]) for n in sorted(field_types)]
        )
    ),
    max_leaves=4,
)
JSON_VALUES = (
    *'null "" true 7 -9223372036854775808 9223372036854775808 1.50 0.005 1.25e1'.split(),
    *'"0" "0.25" "0.05" "0082" "1,200.5" "1e3" "x" 51.333333333333336'.split(),
    *(
        "1" + "0" * 24,
        "[]",
        '[1, "2.5", ""]',
        "[[1], []]",
        '{"b": 1, "a": null}',
        '{"a": [0.10]}',
    ),
)


@settings(max_examples=500, deadline=None)
@given(DATA_TYPES, DATA_TYPES, DATA_TYPES)
def test_widening_is_commutative_associative_and_idempotent(a, b, c):
    assert wider(a, b) == wider(b, a) == wider(wider(a, b), a)
    assert wider(wider(a, b), c) == wider(a, wider(b, c))


def test_inferred_types_match_spark_json_reader_for_all_value_pairs(spark, tmp_path):
    pairs = list(itertools.combinations_with_replacement(JSON_VALUES, 2))
    records = (
        ", ".join(f'"f{i}": {value}' for i, value in enumerate(values))
        for values in zip(*pairs)
    )
    body = "[" + ", ".join(f"{{{record}}}" for record in records) + "]"
    (tmp_path / "a.json").write_text(body)
    expected_schema = spark.read.json(
        str(tmp_path), multiLine=True, prefersDecimal=True
    ).schema
    inferred_df = infer_field_types(
        spark.createDataFrame([("a", body)], "path string, body string")
    )
    assert_rows_equal(
        inferred_df.drop("path"),
        [(field.name, to_ddl(field.dataType)) for field in expected_schema],
    )


def test_types_unsupported_by_parquet_fall_back_to_string(spark):
    ddl = "STRUCT<`a`: VOID, `b``c`: ARRAY<STRUCT<>>, `d`: STRUCT<`x`: BIGINT, `X`: BIGINT>>"
    assert to_ddl(from_ddl(ddl)) == ddl
    assert (
        storable(from_ddl(ddl)).simpleString()
        == "struct<a:string,b`c:array<string>,d:string>"
    )
    body = '{"VOID": {"VOID": null}, "deep": ' + "[" * 500 + "]" * 500 + "}"
    max_depth_ddl = "ARRAY<" * MAX_NESTING_DEPTH + "STRING" + ">" * MAX_NESTING_DEPTH
    inferred_df = infer_field_types(
        spark.createDataFrame([("a", body)], "path string, body string")
    )
    assert_rows_equal(
        inferred_df.drop("path"),
        [("VOID", "STRUCT<`VOID`: STRING>"), ("deep", max_depth_ddl)],
    )
