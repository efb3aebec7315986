"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing `labels`
and `benchmark`, and processes the full output of the previous stage. All stages except the last
preserve the input columns, regardless of their names. Nulls and duplicate rows are handled as
documented by each operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.decontamination import decontaminate
from shelfline.llm.frames import materialize
from shelfline.llm.packing import pack_documents
from shelfline.llm.queries import add_checksums
from shelfline.llm.simhash import drop_near_duplicates
from shelfline.llm.suffix_dedup import PASSAGE_BYTES, remove_duplicate_substrings
from shelfline.llm.toxicity import drop_toxic_documents, train_toxicity_model
from shelfline.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those it predicts as toxic."""
    return drop_toxic_documents(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents left blank."""
    return _apply_span_removals(
        remove_duplicate_substrings(_wrap_documents(docs), PASSAGE_BYTES)
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark, and drop documents left blank."""
    return _apply_span_removals(
        decontaminate(_wrap_documents(docs), read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return add_checksums(pack_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator's inputs and nest the original row in a struct to avoid name clashes."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def _apply_span_removals(removals_df: DataFrame) -> DataFrame:
    """Unwrap documents, updating `text` and `n_chars` from `kept` only where spans were removed."""
    is_modified = F.size("spans") > 0
    remaining_text = F.col("kept").cast("string")
    updates = {"text": remaining_text, "n_chars": F.length(remaining_text)}

    def build_output_column(field) -> Column:
        value = F.col("document")[field.name]
        if field.name in updates:
            value = F.when(
                is_modified, updates[field.name].cast(field.dataType)
            ).otherwise(value)
        return value.alias(field.name)

    # Drop blank documents with explode: a pushed-down filter would evaluate the span removal twice.
    keep_marker = F.array_repeat(
        F.lit(0), (~is_modified | remaining_text.rlike(r"\S")).cast("int")
    )
    retained_df = removals_df.select(
        "document", "spans", "kept", F.explode(keep_marker)
    )
    return retained_df.select(
        *map(build_output_column, removals_df.schema["document"].dataType.fields)
    )
