"""Fuzz tests comparing the JSON parser to the reference parser, with and without value kinds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfline.functions import json
from tests import brute_force as plain

STRING_PIECES = [
    "a",
    " ",
    "크",
    "😀",
    *"[]{}:,1E",
    "//",
    "/*",
    "*/",
    r"\\",
    r"\n",
    r"\%",
    r"A",
]
TOKEN_SEPARATORS = ["", "", "", " ", "\n", "/* ' \" : */", "// \" '\n"]
FLOAT_LITERALS = [
    "1.5",
    "1.50",
    "1e3",
    "1.29e7",
    "-1E-4",
    "12345678.5",
    "0.0001",
    "01.5",
    "2.0",
]
LITERALS = [
    *FLOAT_LITERALS,
    "12345678901234567890.5",
    "1",
    "-2",
    "007",
    "true",
    "false",
    "null",
]
KEYS = ["goodsName", '"goodsName"', "'GOODSNAME'", "flagList", '"flagList"']


class JsonBodyGenerator(random.Random):
    """Generate random bodies with JSON syntax in strings and comments. About 20% are truncated."""

    def spaced(self, text: str) -> str:
        return self.choice(TOKEN_SEPARATORS) + text + self.choice(TOKEN_SEPARATORS)

    def several(self, make_item) -> str:
        return ",".join(self.spaced(make_item()) for _ in range(self.randint(0, 3)))

    def string(self) -> str:
        quote, other_quote = self.sample("\"'", 2)
        fragments = self.choices(
            [*STRING_PIECES, f"\\{quote}", other_quote], k=self.randint(0, 4)
        )
        return quote + "".join(fragments) + quote

    def value(self, depth: int) -> str:
        rand = self.random()
        if rand < 0.5 or depth > 2:
            return self.string()
        if rand < 0.75:
            return self.choice(LITERALS)
        if rand < 0.9:
            return f"[{self.several(lambda: self.value(depth + 1))}]"
        return self.record(depth + 1)

    def record(self, depth: int = 0) -> str:
        def make_member() -> str:
            key = self.choice([*KEYS, self.string()])
            return f"{self.spaced(key)}:{self.spaced(self.value(depth))}"

        return "{" + self.several(make_member) + "}"

    def body(self) -> str:
        value = (
            self.record() if self.random() < 0.3 else f"[{self.several(self.record)}]"
        )
        body = self.spaced(value) + self.choice(["", "", " x '"])
        return body[: self.randrange(len(body))] if self.random() < 0.2 else body


@pytest.mark.parametrize("with_kinds", [False, True])
def test_parse_records_matches_reference(spark, with_kinds):
    def extract_fields(record):
        name = json.get_field_text(record, "goodsname")
        kind = json.get_field_kind(record, "goodsname")
        return F.struct(name, kind, json.extract_flag_labels(record))

    generator = JsonBodyGenerator(1)
    bodies_df = spark.createDataFrame(
        [(generator.body(),) for _ in range(5000)], "body string"
    )
    records = json.parse_records(F.col("body"), with_kinds=with_kinds)
    for body, parsed in bodies_df.select(
        "body", F.transform(records, extract_fields)
    ).collect():
        expected = plain.parse_records(body)
        assert (parsed is None) == (expected is None), body
        for record, (name, kind, labels) in zip(
            expected or [], parsed or [], strict=True
        ):
            value = record.last("goodsname")
            flags = record.last("flaglist")
            if not isinstance(value, list):
                assert name == plain.to_text(value), body
            if with_kinds and value is not None:
                assert kind == plain.json_type_name(value), body
            if isinstance(flags, str):
                assert labels == flags.split(","), body
            elif plain.json_type_name(flags) == "array":
                for flag, label in zip(flags, labels, strict=True):
                    if not isinstance(flag, list):
                        assert label == plain.to_text(flag), body


def test_record_parsing_is_independent_of_adjacent_records(spark):
    generator = JsonBodyGenerator(2)
    pairs = [(generator.record(), generator.record()) for _ in range(2000)]
    pairs += [
        (f'{{"salePrice": {number}}}', '{"detail": "v1.000 "}') for number in LITERALS
    ]

    def parse_first_record(body):
        record = json.parse_records(body)[0]
        return F.struct(
            record["keys"], record["texts"], json.extract_flag_labels(record)
        )

    pairs_df = spark.createDataFrame(pairs, "ours string, other string")
    array_body = F.format_string("[%s,%s]", "ours", "other")
    parsed_cols = (parse_first_record(F.col("ours")), parse_first_record(array_body))
    for body, standalone, in_array in pairs_df.select(
        array_body, *parsed_cols
    ).collect():
        assert tuple(standalone) == tuple(in_array), body
