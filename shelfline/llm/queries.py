"""Queries that run each operator with its production settings on the tables in a data directory.

The results are audit tables: they report counts and digests in place of the texts, tokens and
payloads that the operators return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.bpe import decode_ids, encode_texts
from shelfline.llm.decontamination import decontaminate
from shelfline.llm.embedding_dedup import mark_near_duplicate_vectors
from shelfline.llm.extraction import extract_main_text
from shelfline.llm.frames import ROW_KEY_COLUMNS, wrap_with_row_key, text_to_bytes
from shelfline.llm.labels import in_fold
from shelfline.llm.lexical_search import search
from shelfline.llm.packing import pack_documents
from shelfline.llm.quality import score_quality, train_quality_model
from shelfline.llm.simhash import find_near_duplicate_groups
from shelfline.llm.spans import apply_span_removal
from shelfline.llm.substring_dedup import remove_duplicate_passages
from shelfline.llm.suffix_dedup import (
    MIN_BYTES,
    PASSAGE_BYTES,
    find_duplicate_substrings,
)
from shelfline.llm.toxicity import score_toxicity, train_toxicity_model
from shelfline.llm.warc import read_records, write_archives
from shelfline.session import new_work_dir
from shelfline.sources.tables import read_table


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    texts_df = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the smallest id in its group."""
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return mark_near_duplicate_vectors(vectors_df).drop("embedding")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap a benchmark phrase, and which items match."""
    overlap_df = decontaminate(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = _texts(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), folds=5, fold=0)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared storage, and read back each record's metadata."""
    archive_dir = new_work_dir(spark, "warc")
    records_df = read_records(
        write_archives(read_table(spark, data_dir, "pages"), archive_dir), archive_dir
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    return add_checksums(pack_documents(_texts(spark, data_dir))).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of three folds from training."""
    docs = _texts(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), folds=3, fold=1)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return find_near_duplicate_groups(_texts(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is duplicated in the corpus, and its deduplicated text.

    The first five columns audit the corpus: they describe what remains after removing every
    occurrence of each duplicated 400-byte substring. `kept_text` is the text to train on, and
    `n_later_removed` is the number of bytes removed from it. These two columns keep the first
    occurrence and use the pipeline's minimum passage length of 200 bytes.
    """
    keyed_df = wrap_with_row_key(_texts(spark, data_dir))
    num_bytes = F.length(text_to_bytes("row.text")).cast("long")
    all_duplicates_df = find_duplicate_substrings(keyed_df, MIN_BYTES, keep_first=False)
    later_duplicates_df = find_duplicate_substrings(
        keyed_df, PASSAGE_BYTES, keep_first=True
    )
    audit = F.struct(
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    audited_df = apply_span_removal(
        keyed_df.join(all_duplicates_df, list(ROW_KEY_COLUMNS), "left")
    ).withColumn("audit", audit)
    with_spans_df = audited_df.drop("spans").join(
        later_duplicates_df, list(ROW_KEY_COLUMNS), "left"
    )
    return apply_span_removal(with_spans_df, whole_characters=True).select(
        "row.doc_id",
        "audit.*",
        (num_bytes - F.length("kept")).alias("n_later_removed"),
        F.col("kept").cast("string").alias("kept_text"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 13-grams that occur in an earlier document."""
    deduplicated_df = remove_duplicate_passages(_texts(spark, data_dir))
    # Normalise whitespace. The pattern skips single spaces, which are the common case.
    normalized_text = F.trim(F.regexp_replace("kept", r"\s{2,}|[\t-\r]", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item."""
    return search(_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    decoded_df = decode_ids(encode_texts(_texts(spark, data_dir)))
    return decoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def add_checksums(pieces_df: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed pieces so that readers can verify the token ids."""
    position_columns = ("doc_tokens", "sequence_id", "offset")
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, *position_columns, "ids"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
