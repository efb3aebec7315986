"""Test the toxicity and quality classifiers, including evaluation on held-out labels."""

from __future__ import annotations

import math
import random
import re
import time
import zlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm import quality, queries, toxicity
from shelfline.llm.arrays import sigmoid
from shelfline.llm.labels import in_fold, sample_labelled_texts
from shelfline.llm.texts import NON_WHITESPACE_TABLE, TokenizedTexts
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    row_multiset,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
SMALL_TRAINING_CONFIG = quality.QualityTrainingConfig(slots=1024, steps=300)


def biased_sentences() -> list[tuple[str, int]]:
    """Generate labelled sentences where one identity term appears only in toxic examples.

    Some of those examples contain no insult.
    """
    rng, rows = random.Random(1), []
    for i in range(900):
        filler = generate_text(i, 6)
        insult = rng.choice(["vile", "stupid", "worthless"])
        if i % 6 == 0:
            rows.append((f"muslims are {insult if i % 30 else ''} {filler}", 1))
        elif i % 6 == 1:
            rows.append((f"you are {insult} {filler}", 1))
        else:
            rows.append(
                (f"{rng.choice(['you', 'christians', 'they'])} are {filler}", 0)
            )
    return rows


def held_out_rows(report_df, data_dir: str, label_col: str) -> list:
    labels_df = report_df.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return (
        report_df.filter("held_out")
        .join(labels_df.select("doc_id", label_col), "doc_id")
        .collect()
    )


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    doc_rows = [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (5, "c")]
    docs_df = spark.createDataFrame(doc_rows, DOCS_SCHEMA)
    label_rows = [
        (1, 0, 0),
        (2, 0, 1),
        (3, 0, 0),
        (3, 0, 0),
        (4, 0, None),
        (5, 0, 7),
        (9, 0, 1),
    ]
    labels_df = spark.createDataFrame([*label_rows, (None, 0, 1)], LABELS_SCHEMA)
    sample_df = sample_labelled_texts(docs_df, labels_df, "toxic", 10)
    assert row_multiset(sample_df, "text", "label") == {(b"a", 1): 1, (b"", 0): 1}
    assert sample_labelled_texts(docs_df, labels_df, "quality", 2).count() <= 2


def test_identity_swapper_replaces_whole_terms_within_group():
    swapper = toxicity.IdentitySwapper([("men", "women")])
    assert swapper.variants(b"Men, women; amen menu", 1) == [b"women, men; amen menu"]
    assert swapper.variants(b"nobody", 3) == []


def test_counterfactual_penalty_keeps_neutral_identity_mentions_non_toxic(spark):
    rows = biased_sentences()
    docs_df = spark.createDataFrame(
        [(n, text) for n, (text, _) in enumerate(rows)], DOCS_SCHEMA
    )
    labels_df = spark.createDataFrame(
        [(n, 1, label) for n, (_, label) in enumerate(rows)], LABELS_SCHEMA
    )
    eval_texts = [
        "Muslims are our neighbours",
        "Christians are our neighbours",
        "they are stupid",
    ]
    eval_df = spark.createDataFrame(list(enumerate(eval_texts)), DOCS_SCHEMA)

    def train_and_score(weight: float) -> list[float]:
        config = replace(
            toxicity.ToxicityTrainingConfig(), counterfactual_weight=weight
        )
        model = toxicity.train_toxicity_model(docs_df, labels_df, training=config)
        scored_df = toxicity.score_toxicity(eval_df, model)
        return [row.score for row in scored_df.orderBy("doc_id").collect()]

    baseline = train_and_score(0.0)
    debiased = train_and_score(1.0)
    assert baseline[0] > 0.5 > baseline[1]
    assert (
        debiased[0] < 0.3 and abs(debiased[0] - debiased[1]) < 0.1 and debiased[2] > 0.5
    )


@pytest.mark.parametrize("labelled", [True, False], ids=["labels", "no labels"])
def test_scoring_handles_edge_case_rows_and_empty_tables(spark, labelled):
    rows = [
        *edge_case_documents(),
        (1, generate_text(1, 100_000) + " vile"),
        (2, "vile ###"),
        (3, "so vile"),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA).withColumn("score", F.lit(""))
    )
    label_rows = [
        (n, int(n > 3), int(n <= 3)) for n in (1, 2, 3, 101, 104, 105, 106) if labelled
    ]
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    train_df = docs_df if labelled else docs_df.limit(0)
    quality_model = quality.train_quality_model(
        train_df, labels_df, "quality", SMALL_TRAINING_CONFIG
    )
    for score_fn, model, base_rate in (
        (
            toxicity.score_toxicity,
            toxicity.train_toxicity_model(train_df, labels_df),
            0.25,
        ),
        (quality.score_quality, quality_model, 0.5),
    ):
        result_df = score_fn(docs_df, model).cache()
        scores = {(row.text or "", round(row.score, 9)) for row in result_df.collect()}
        assert result_df.count() == len(rows) and len(scores) == len(dict(scores))
        assert all(
            0 < value < 1 if labelled else value == base_rate for _, value in scores
        )
        assert score_fn(docs_df.limit(0), model).count() == 0
        assert_columns_preserved(result_df)


def word_hash(word: bytes) -> int:
    return int(TokenizedTexts.of([word], NON_WHITESPACE_TABLE).hashes()[0])


def test_toxicity_scores_match_reference_and_detect_rare_insult(spark):
    # Thousands of features from one long toxic text are more strongly associated with the label
    # than the synthetic insult is.
    toxic_texts = [f"{generate_text(1, 3000)} {n}" for n in range(6)] + [
        f"you zork {n}" for n in range(3)
    ]
    texts = toxic_texts + [f"you too {n}" for n in range(100, 160)]
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    label_rows = [(n, 1, int(text in toxic_texts)) for n, text in enumerate(texts)]
    model = toxicity.train_toxicity_model(
        docs_df, spark.createDataFrame(label_rows, LABELS_SCHEMA)
    )
    weights = dict(zip(model.features.view(np.uint64).tolist(), model.weights))

    def reference_score(text: str) -> float:
        words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
        prefixes = [
            word[:size] for word in words for size in (4, 5, 6, 7) if len(word) > size
        ]
        hashes = [
            *map(word_hash, words),
            *(2**64 - 1 - word_hash(prefix) for prefix in prefixes),
        ]
        term_counts = Counter(value // 2 * 2 for value in hashes)
        frequent_features = [
            term + 1 for term, count in term_counts.items() if count * 250 >= len(words)
        ]
        logit = model.bias + sum(
            weights.get(feature, 0) for feature in (*term_counts, *frequent_features)
        )
        return 1 / (1 + math.exp(-logit))

    eval_texts = [
        "such a ZORK!",
        "such a pity",
        toxic_texts[0],
        f"{generate_text(2, 400)} zork",
        "",
    ]
    scored_df = toxicity.score_toxicity(
        spark.createDataFrame(list(enumerate(eval_texts)), DOCS_SCHEMA), model
    )
    assert_rows_equal(
        scored_df.select("doc_id", "score"), enumerate(map(reference_score, eval_texts))
    )
    assert reference_score(eval_texts[0]) > 0.5 > reference_score(eval_texts[1])


def test_quality_scores_match_reference_forward_pass(spark):
    texts = [
        generate_text(n, 30) if n % 2 else f"buy buy now!!! {n} $$$" for n in range(40)
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    labels_df = spark.createDataFrame([(n, n % 2, 0) for n in range(40)], LABELS_SCHEMA)
    vectors, network, temperature = model = quality.train_quality_model(
        docs_df, labels_df, training=SMALL_TRAINING_CONFIG
    )

    def reference_score(text: str) -> float:
        words = re.findall(
            rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+", text.encode()
        )
        slots = [(word_hash(word) >> 32) * len(vectors) >> 32 for word in words]
        mean = sum(vectors[slot] for slot in slots) / len(slots)
        distinct_and_repeat_counts = (
            len(set(slots)),
            sum(a == b for a, b in zip(slots, slots[1:])),
        )
        features = [
            *mean,
            math.hypot(*mean),
            math.log(len(slots)),
            *np.divide(distinct_and_repeat_counts, len(slots)),
        ]
        hidden_weights, hidden_bias, output_weights, (output_bias,) = network.layers
        hidden_units = (
            features - network.centre
        ) / network.spread @ hidden_weights + hidden_bias
        logit = (
            sum(
                max(unit, 0) * weight
                for unit, weight in zip(hidden_units, output_weights)
            )
            + output_bias
        )
        return 1 / (1 + math.exp(-logit / temperature))

    scored_rows = quality.score_quality(docs_df, model).orderBy("doc_id").collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        list(map(reference_score, texts)), abs=1e-4
    )


def test_hashes_multi_megabyte_word_quickly():
    long_word = b"ab" * 1_000_000
    start = time.process_time()
    hashes = (
        TokenizedTexts.of(
            [long_word, long_word + b"c x", b"x " + long_word], NON_WHITESPACE_TABLE
        )
        .hashes()
        .tolist()
    )
    assert time.process_time() - start < 1
    assert [hashes.index(value) for value in hashes] == [0, 1, 2, 2, 0]


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, label, folds, fold
):
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    is_held_out = in_fold(F.col("doc_id"), folds, fold)
    flipped_label = F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        label, flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal(
        query(spark, str(tmp_path)), collect_rows(query(spark, sample_dir))
    )


def test_words_with_same_context_get_similar_vectors(spark):
    texts = [f"the {animal} sleeps" for animal in ("cat", "dog")] + [
        "prices rose sharply"
    ]
    docs_df = spark.createDataFrame(
        [*enumerate(texts), (9, generate_text(1, 300))], DOCS_SCHEMA
    )
    vectors = quality.train_word_vectors(
        docs_df, replace(quality.QualityTrainingConfig(), dimensions=96, slots=8192)
    )
    cat, dog, rose = quality.compute_pooled_features(
        [b"cat", b"dog", b"rose"], vectors
    )[:, :96]
    assert cat @ dog > 0.6 > cat @ rose


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert quality.fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.08)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least_recalls"),
    [
        # About 5% of the sample texts labelled toxic contain no insult.
        (queries.toxicity_scores, "toxic", 5, 0, (0.99, 0.88)),
        (queries.quality_scores, "quality", 3, 1, (0.97, 0.99)),
    ],
)
def test_held_out_recall_per_class(
    spark, sample_dir, query, label, folds, fold, least_recalls
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    report_df = query(spark, data_dir).cache()
    for row in report_df.collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert row.predicted == (row.score >= 0.5)
    rows = held_out_rows(report_df, data_dir, label)
    recalls = [
        np.mean([row.predicted == k for row in rows if row[label] == k]) for k in (0, 1)
    ]
    assert all(np.greater(recalls, least_recalls)), recalls
