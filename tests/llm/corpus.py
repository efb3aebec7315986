"""Small synthetic corpora and pure-Python reference implementations for the operators."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally or for their outputs.
CLASHING_COLUMNS = (
    "row",
    "row_order",
    "row_hash",
    "node",
    "first",
    "shard",
    "data",
    "found",
    "cut",
)
SYLLABLES = "ka lo mi nu pe ra si to vu ze é ß 한".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental passage overlap."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 4) for _ in range(num_words))
    return " ".join("".join(rng.choices(SYLLABLES, k=length)) for length in lengths)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty and blank texts, and duplicate rows, IDs and texts."""
    duplicate_text = generate_text(900, 90)
    return [
        (101, None),
        (102, ""),
        (103, " \t\n "),
        (None, None),
        (None, duplicate_text),
        (104, duplicate_text),
        (105, generate_text(901, 80)),
        (105, generate_text(901, 80)),
        (106, generate_text(902, 80)),
        (106, generate_text(902, 80) + " " + generate_text(903, 40)),
        (-7, "x"),
    ]


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_columns_preserved(result_df) -> None:
    assert result_df.select(*CLASHING_COLUMNS).distinct().collect() == [
        CLASHING_COLUMNS
    ]


def row_multiset(df, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_component_ids(ids: list, has_edge) -> list:
    """Return the smallest ID in each row's connected component, with edges from `has_edge(i, j)`."""
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                old_label = labels[i]
                labels = [
                    labels[j] if label == old_label else label for label in labels
                ]
    return [
        min(
            (row_id for row_id, row_label in zip(ids, labels) if row_label == label),
            key=order,
        )
        for label in labels
    ]
