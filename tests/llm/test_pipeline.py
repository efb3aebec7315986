"""Tests for the corpus pipeline, using a synthetic corpus seeded with a case for each stage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfline.llm.frames import materialize
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_packing import reference_encoder

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(1, 51)
ITEM = generate_text(2, 20)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 60) for doc_id in range(100, 160)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 30)} vile {generate_text(-doc_id, 30)}x"
    for doc_id in range(200, 220)
}
SEEDED_DOCS = {
    1: generate_text(10, 3000),
    2: generate_text(10, 3000),
    3: generate_text(10, 3000) + " more",
    4: f"{generate_text(11, 20)} {PASSAGE}",
    5: f"First.{PASSAGE}\nLast.",
    6: f"Before: {ITEM}. After.",
    7: ITEM,
    8: f"an unlabelled but vile {generate_text(12, 20)}",
    9: None,
    10: "",
    None: generate_text(13, 20),
}
EXPECTED_RETAINED_DOCS = {n: SEEDED_DOCS[n] for n in (1, 4, 9, None)} | {
    5: "First.\nLast.",
    6: "Before: . After.",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [*(CLEAN_DOCS | TOXIC_DOCS | SEEDED_DOCS).items()]
    rows = [
        (n, text, None, "web", text and len(text) or 0)
        for n, text in [*texts, texts[0]]
    ]
    labels = [(n, 1, int(n in TOXIC_DOCS)) for n in CLEAN_DOCS | TOXIC_DOCS]
    for name, table_rows, schema in (
        ("documents", rows, DOCUMENTS_SCHEMA),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, ITEM)], "item_id long, text string"),
    ):
        spark.createDataFrame(table_rows, schema).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_filter_stages_clean_corpus_and_preserve_schema(spark, corpus_dir):
    docs = with_clashing_columns(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    docs = docs.withColumns(
        {name: F.lit(1) for name in ("score", "spans", "kept", "document")}
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == input_dtypes
    rows = docs.collect()
    assert len(rows) == len(CLEAN_DOCS | EXPECTED_RETAINED_DOCS)
    assert {row.doc_id: row.text for row in rows} == CLEAN_DOCS | EXPECTED_RETAINED_DOCS
    assert all(row.n_chars == len(row.text or "") for row in rows)
    assert_columns_preserved(docs)


def test_run_packs_retained_documents(spark, corpus_dir):
    tokens_by_doc, encode = {}, reference_encoder()
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert tokens_by_doc == {
        n: [*encode(text), 0]
        for n, text in (CLEAN_DOCS | EXPECTED_RETAINED_DOCS).items()
    }


def test_all_stages_handle_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), corpus_dir
            ).count()
            == 0
        )


def test_all_stages_handle_long_text_and_duplicate_ids(spark, corpus_dir):
    texts = [
        (1, generate_text(20, 150_000)),
        (2, generate_text(21, 60)),
        (2, generate_text(22, 60)),
    ]
    docs = spark.createDataFrame(
        [(n, text, None, None, len(text)) for n, text in texts], DOCUMENTS_SCHEMA
    )
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir), name)
    encode = reference_encoder()
    packed = docs.filter("start = 0").select("doc_id", "doc_tokens")
    assert sorted(packed.collect()) == sorted(
        (n, len(encode(text)) + 1) for n, text in texts
    )
