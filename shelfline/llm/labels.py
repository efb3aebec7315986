"""Deterministic, size-bounded samples of labelled texts for training the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import text_to_bytes

MAX_TRAINING_ROWS = 20_000


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo `folds` equals `fold`. A null id is in no fold."""
    assigned_fold = F.crc32(doc_id.cast("string").cast("binary")) % folds
    return F.coalesce(assigned_fold == fold, F.lit(False))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct texts, with a `label` of 0 or 1 and a `text_hash` sort key.

    Ids are sampled by hash, so the result does not depend on partitioning. The sample is small
    enough to broadcast, which avoids shuffling the corpus. Labels that are null, out of range or
    have no matching document are ignored. Conflicting labels for an id or a text resolve to 1.
    """
    label_value = F.col(label_column).cast("int")
    valid_labels = labels.filter(label_value.isin(0, 1)).select(
        "doc_id", label_value.alias("label")
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    label_per_id = matched_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = label_per_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", text_to_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    text_per_id = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    distinct_texts = text_per_id.groupBy("text").agg(F.max("label").alias("label"))
    return distinct_texts.withColumn("text_hash", F.xxhash64("text"))
