"""Ranked lexical search that scores each distinct bag of query terms once.

For a given set of queries, a document's score depends only on its query term frequencies and its
length norm. Documents that match on both form an *equivalence class*: exact duplicates, as well as
documents that differ only in terms that appear in no query. The steps are:

1. Reduce each text to a bag of words over the query vocabulary. Only bags are stored or shuffled.
2. Compute the document count, total term count and document frequencies over all rows.
3. Group the bags by hash and then by their bytes, so hash collisions never merge distinct bags.
4. Score each class against all queries. Each task keeps only its top-k classes per query.
5. Expand the top classes into their member documents, in ascending `doc_id` order.

BM25 scores are computed in 64-bit integers, so they do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    deduplicate_sorted,
)
from shelfline.llm.frames import (
    broadcast_object,
    id_to_sort_key,
    sort_key_to_id,
    materialize,
    text_to_bytes,
    text_udf,
)
from shelfline.llm.texts import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    to_bytes_list,
    to_binary_array,
)
from shelfline.operators.groups import top_n_per_group
from shelfline.operators.joins import broadcast_if_small
from shelfline.operators.normalize import union_all

BLOCK_BYTES = 4 << 20
SCAN_BYTES = 1 << 20
MAX_POSTINGS_PER_BATCH = 1 << 19

#: A bag of words is a sequence of these entries, sorted by term id (index in the vocabulary).
BAG_ENTRY_DTYPE = np.dtype([("term", "<u4"), ("count", "<u4")])
BAG_OF_WORDS_TYPE = "struct<length: long, bag: binary>"
CLASS_KEY_COLUMNS = ["digest", "norm", "bag"]
SCORED_SCHEMA = "item long, score long, doc long, row long, digest long"


@dataclass(frozen=True)
class BM25Config:
    """BM25's k1 in tenths and b in hundredths, and the number of documents to return per query."""

    k1_tenths: int = 20
    b_percent: int = 50
    top: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100 or self.top < 1:
            raise ValueError(
                "k1 must not be negative, b lie between 0 and 1, and top be positive"
            )


def search(
    docs: DataFrame,
    items: DataFrame,
    ranking: BM25Config = BM25Config(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top documents for each item's `text` as `item_id`, `rank`, `doc_id` and `score`.

    Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z is lowercased.
    Given N documents with at least one term and L terms in total, a document with n terms has
    length norm m = 100 - b + b*n*N div L. A term with document frequency df has IDF weight
    floor(1000 ln((2N+2) / (2df+1))). Each distinct term of an item contributes
    weight * (10^9 tf div (1000 tf + k1 m)). Only positive scores are returned, and ties are broken
    by ascending `doc_id`, nulls last.

    A null text has no terms, so an item or document with one never matches. Duplicate documents
    are counted and ranked separately. Rows that share an `item_id`, including null, are merged into
    one item with the union of their terms. Other columns are ignored; empty input returns no rows.

    Items are broadcast in blocks of about `block_bytes`; each block requires one corpus scan.
    """
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    texts = docs.select(
        id_to_sort_key("doc_id").alias("doc"), text_to_bytes().alias("text")
    )
    results = [
        spark.createDataFrame(
            [], f"item_id {id_type}, rank int, doc_id long, score long"
        )
    ]
    for block in _iter_item_blocks(items, block_bytes):
        item_ids = block["item_id"].unique()
        item_indices = pc.index_in(block["item_id"], item_ids).to_numpy()
        queries = broadcast_object(
            spark, QueryIndex.of(to_bytes_list(block["text"]), item_indices)
        )
        id_lookup = spark.createDataFrame(
            pa.table({"item": np.arange(len(item_ids)), "item_id": item_ids})
        )
        hits = _search_block(texts, queries, ranking).join(
            F.broadcast(id_lookup), "item"
        )
        doc_id = sort_key_to_id(F.col("doc")).alias("doc_id")
        results.append(
            hits.select("item_id", F.col("place").alias("rank"), doc_id, "score")
        )
    return union_all(results)


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition items by `item_id` into blocks of about `block_bytes` and yield each block."""
    distinct_items = items.select("item_id", text_to_bytes().alias("text")).distinct()
    total_bytes = distinct_items.agg(
        F.sum(F.length("text") + F.length(F.to_json(F.struct("item_id"))))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 0) / block_bytes)
    for block_id in range(num_blocks):
        if len(
            block := distinct_items.filter(
                F.pmod(F.xxhash64("item_id"), num_blocks) == block_id
            ).toArrow()
        ):
            yield block


@dataclass(frozen=True)
class QueryIndex:
    """Inverted index for a block of items: the vocabulary and each term's posting list of items."""

    vocabulary: pa.Array
    posting_offsets: np.ndarray
    postings: np.ndarray
    item_count: int

    @classmethod
    def of(cls, texts: Sequence[bytes], item_indices: np.ndarray) -> QueryIndex:
        tokens = _tokenize(texts)
        item_count = int(item_indices.max()) + 1
        encoded = tokens.spellings().dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        term_item_keys = deduplicate_sorted(
            term_ids * item_count + item_indices[tokens.owners()]
        )
        offsets = np.searchsorted(
            term_item_keys, np.arange(len(encoded.dictionary) + 1) * item_count
        )
        return cls(encoded.dictionary, offsets, term_item_keys % item_count, item_count)


def _tokenize(texts: Sequence[bytes]) -> TokenizedTexts:
    return TokenizedTexts.of([text.lower() for text in texts], ALPHANUMERIC_TABLE)


def _search_block(
    texts: DataFrame, queries: Broadcast, ranking: BM25Config
) -> DataFrame:
    """Return the rank (`place`), `doc` and `score` of the top documents per `item` in a block."""
    bag_col = text_udf(
        partial(_build_bags_of_words, queries=queries), BAG_OF_WORDS_TYPE, SCAN_BYTES
    )("text")
    doc_bags = texts.select("doc", bag_col.alias("restricted")).select(
        "doc", "restricted.*"
    )
    bags = materialize(
        doc_bags.withColumn("row", F.monotonically_increasing_id()), "bags"
    )
    num_docs, total_terms = bags.agg(
        F.count_if(F.col("length") > 0), F.sum("length")
    ).first()
    weights = _compute_idf_weights(bags, num_docs, len(queries.value.vocabulary))

    # Use a decimal because the product can overflow 64 bits before the division.
    b = ranking.b_percent
    norm = F.expr(f"{100 - b} + ({b * num_docs}BD * length) div {total_terms or 1}")
    members = bags.filter(F.length("bag") > 0).withColumn("norm", norm)
    members = members.withColumn("digest", class_digest())
    classes = members.groupBy(*CLASS_KEY_COLUMNS).agg(
        F.min(F.struct("doc", "row")).alias("first")
    )

    # A class ranks at least as high as its members, so the top classes contain the top documents.
    scorer = partial(
        _select_top_classes, queries=queries, weights=weights, ranking=ranking
    )
    scored = classes.select(*CLASS_KEY_COLUMNS, "first.*").mapInArrow(
        scorer, SCORED_SCHEMA
    )
    sort_order = [F.desc("score"), "doc"]
    top_classes = materialize(
        top_n_per_group(scored, ["item"], sort_order, ranking.top), "classes"
    )
    expanded = top_classes.select(
        "item", "score", F.col("row").alias("first_row")
    ).join(_select_first_class_members(members, top_classes, ranking.top), "first_row")
    return top_n_per_group(expanded, ["item"], sort_order, ranking.top)


def class_digest() -> Column:
    return F.xxhash64("norm", "bag")


def _select_first_class_members(
    members: DataFrame, classes: DataFrame, limit: int
) -> DataFrame:
    """Return the `limit` smallest `doc` values per class, with `first_row` as the class join key."""
    digests = broadcast_if_small(classes.select("digest").distinct())
    candidates = members.join(digests, "digest", "left_semi")
    first_members = top_n_per_group(
        candidates, CLASS_KEY_COLUMNS, ["doc", "row"], limit
    )
    class_window = Window.partitionBy(*CLASS_KEY_COLUMNS).orderBy("place")
    return first_members.select(
        "doc", F.first("row").over(class_window).alias("first_row")
    )


def _build_bags_of_words(texts: Sequence[bytes], queries: Broadcast) -> pa.Array:
    """Return each text's total term count and its bag of words over the query vocabulary."""
    tokens = _tokenize(texts)
    term_ids = (
        pc.index_in(tokens.spellings(), queries.value.vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    in_vocabulary = term_ids >= 0
    keys, counts = np.unique(
        tokens.owners()[in_vocabulary] << 32 | term_ids[in_vocabulary],
        return_counts=True,
    )
    entries = np.empty(len(keys), BAG_ENTRY_DTYPE)
    entries["term"], entries["count"] = keys & 0xFFFFFFFF, counts
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    bags = to_binary_array(entries.tobytes(), offsets * BAG_ENTRY_DTYPE.itemsize)
    return pa.StructArray.from_arrays([tokens.counts, bags], ["length", "bag"])


def _unpack_bag_entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated entries of all bags and the offsets that delimit each bag."""
    serialized_bags = to_bytes_list(bags)
    offsets = (
        sizes_to_offsets([len(bag) for bag in serialized_bags])
        // BAG_ENTRY_DTYPE.itemsize
    )
    return np.frombuffer(b"".join(serialized_bags), BAG_ENTRY_DTYPE), offsets


def _compute_idf_weights(
    bags: DataFrame, num_docs: int, vocabulary_size: int
) -> np.ndarray:
    """Compute the IDF weight of each vocabulary term from its document frequency."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            doc_freqs += np.bincount(
                _unpack_bag_entries(batch["bag"])[0]["term"], minlength=vocabulary_size
            )
        seen_terms = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"term": seen_terms, "holders": doc_freqs[seen_terms]})

    partial_counts = bags.select("bag").mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    totals = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    weights = np.zeros(vocabulary_size, np.int64)
    weights[totals["term"].to_numpy()] = [
        math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in totals["holders"].to_pylist()
    ]
    return weights


def _select_top_classes(
    batches: Iterator[pa.RecordBatch],
    queries: Broadcast,
    weights: np.ndarray,
    ranking: BM25Config,
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k classes for each item within a partition."""
    # An item's threshold is the score of its k-th best class so far.
    thresholds = np.ones(queries.value.item_count, np.int64)
    candidates = []
    for batch in batches:
        for classes, scores in _score_classes(batch, queries.value, weights, ranking):
            rows, items = np.nonzero(scores >= thresholds)
            id_columns = {
                name: classes[name].take(rows) for name in ("doc", "row", "digest")
            }
            candidates.append(
                pa.record_batch(
                    {"item": items, "score": scores[rows, items], **id_columns}
                )
            )
            if sum(map(len, candidates)) + len(candidates) ** 2 > 2 * ranking.top * len(
                thresholds
            ):
                candidates = [_prune_candidates(candidates, thresholds, ranking.top)]
    if candidates:
        yield _prune_candidates(candidates, thresholds, ranking.top)


def _prune_candidates(
    candidates: list[pa.RecordBatch], thresholds: np.ndarray, top_k: int
) -> pa.RecordBatch:
    """Keep the top-k candidates per item, updating `thresholds` in place for items that have k."""
    sort_order = [("item", "ascending"), ("score", "descending"), ("doc", "ascending")]
    ranked = pa.concat_batches(candidates).sort_by(sort_order)
    items = ranked["item"].to_numpy()
    ranks = np.arange(len(items)) - np.searchsorted(items, items) + 1
    thresholds[items[ranks == top_k]] = ranked["score"].to_numpy()[ranks == top_k]
    return ranked.filter(ranks <= top_k)


def _score_classes(
    classes: pa.RecordBatch,
    queries: QueryIndex,
    weights: np.ndarray,
    ranking: BM25Config,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of classes, each with its class-by-item score matrix."""
    entries, offsets = _unpack_bag_entries(classes["bag"])
    class_indices = np.repeat(np.arange(len(classes)), np.diff(offsets))
    term_ids = entries["term"]
    term_freqs = entries["count"].astype(np.int64)
    scaled_norms = ranking.k1_tenths * classes["norm"].to_numpy()[class_indices]
    term_scores = weights[term_ids] * (
        10**9 * term_freqs // (1000 * term_freqs + scaled_norms)
    )

    posting_starts = queries.posting_offsets[term_ids]
    posting_counts = np.diff(queries.posting_offsets)[term_ids]
    cumulative_cost = sizes_to_offsets(posting_counts)[
        offsets[:-1]
    ] + queries.item_count * np.arange(len(classes))
    chunk_starts = np.flatnonzero(
        run_start_mask(cumulative_cost // MAX_POSTINGS_PER_BATCH)
    )
    for start, end in pairwise([*chunk_starts.tolist(), len(classes)]):
        chunk = slice(offsets[start], offsets[end])
        row_offsets = np.repeat(
            (class_indices[chunk] - start) * queries.item_count, posting_counts[chunk]
        )
        flat_indices = (
            row_offsets
            + queries.postings[
                concat_ranges(posting_starts[chunk], posting_counts[chunk])
            ]
        )
        scores = np.zeros((end - start) * queries.item_count, np.int64)
        np.add.at(
            scores, flat_indices, np.repeat(term_scores[chunk], posting_counts[chunk])
        )
        yield classes[start:end], scores.reshape(end - start, -1)
