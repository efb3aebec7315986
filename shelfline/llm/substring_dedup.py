"""Removal of word sequences that occur in an earlier document, using fixed-size blocks as anchors.

Every run of `2b - 1` words contains one of its document's non-overlapping blocks of `b` words. It
is therefore enough to index those blocks, `1/b` of all positions, and to probe the index with every
rolling window of `b` words. Documents are hash-partitioned into shards, which are written once to
shared storage and read by four passes:

1. *Probe.* Each shard sends the fingerprints of its blocks and rolling windows to the index, and
   receives the ones that hit.
2. *Extend.* Each hit is extended to the full window length, in every left/right split, and matched
   against the equally extended blocks by a 64-bit hash. Comparing extensions rather than pairs of
   hits avoids quadratic cost for hot blocks, such as one shared by a third of all documents.
3. *Claim.* Extensions whose hash occurs in an earlier document are merged into candidate passages.
4. *Verify.* Each candidate is shuffled to that document's shard and compared word by word, so a
   hash collision never removes a word. Verified matches are merged into maximal duplicate spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.anchor_index import (
    EXTENSION_DTYPE,
    MESSAGE_SCHEMA,
    ExtensionResolver,
    ProbeResolver,
)
from shelfline.llm.arrays import (
    lookup_sorted,
    merge_spans,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
)
from shelfline.llm.frames import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    wrap_with_row_key,
    materialize,
    text_to_bytes,
    text_udf,
    unwrap_rows,
)
from shelfline.llm.spans import (
    SPANS_TYPE,
    compute_word_coverage,
    remove_spans,
    flatten_spans,
)
from shelfline.llm.texts import (
    NON_WHITESPACE_TABLE,
    TokenizedTexts,
    to_bytes_list,
    chunk_by_bytes,
)
from shelfline.session import new_id, new_work_dir
from shelfline.sinks.parquet import split_batch_by_column
from shelfline.storage import ExecutorPath, get_executor_path

WINDOW_WORDS = 13
SHARD_BYTES = 3 << 20
SHARDS_PER_TASK = 3

CANDIDATE_SCHEMA = f"origin long, {ROW_KEY_SCHEMA}, start long, text binary"
SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start long, end long"
RESULT_TYPE = (
    f"struct<n_words: long, n_removed: long, spans: {SPANS_TYPE}, kept: binary>"
)


def remove_duplicate_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every run of `window_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Runs are matched against the original
    input, before any removal. Adds `n_words`, `n_removed`, `spans` (the maximal duplicate byte
    spans), and `kept` (the text without those spans, with all other whitespace preserved).

    A null text has no words and is kept as an empty string. Rows with the same id, including null,
    are never deduplicated against each other or against themselves.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    spark = docs.sparkSession
    keyed_df = wrap_with_row_key(docs)
    texts_df = keyed_df.select(
        *ROW_KEY_COLUMNS, text_to_bytes("row.text").alias("text")
    )
    num_shards = (
        texts_df.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    ) // shard_bytes + 1
    probe_resolver = ProbeResolver.among(num_shards)
    extension_resolver = ExtensionResolver.among(num_shards)
    shard_dir = get_executor_path(spark, new_work_dir(spark, "shards"))
    anchors = BlockAnchors(window_words, shard_dir, probe_resolver, extension_resolver)
    num_tasks = max(
        num_shards // SHARDS_PER_TASK,
        min(num_shards, spark.sparkContext.defaultParallelism),
    )

    def repartition_by_shard(df: DataFrame) -> DataFrame:
        task_id = F.pmod("sender", F.lit(num_tasks)).cast("int")
        return df.withColumn("task", task_id).repartitionById(num_tasks, "task")

    def apply_per_shard(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        shards = repartition_by_shard(materialize(df, "parcels")).groupBy(
            "task", "sender"
        )
        return shards.applyInArrow(
            lambda key, table: func(key[1].as_py(), table), schema
        )

    sharded_df = repartition_by_shard(
        texts_df.withColumn("sender", F.pmod(F.xxhash64(*ROW_KEY_COLUMNS), num_shards))
    )
    shards = sharded_df.dropDuplicates(["task", "sender", *ROW_KEY_COLUMNS]).groupBy(
        "task", "sender"
    )
    saved_shards_df = shards.applyInArrow(
        lambda shard: anchors.save(shard), "sender long"
    )
    hits_df = probe_resolver.replies(
        apply_per_shard(saved_shards_df, anchors.probe, MESSAGE_SCHEMA)
    )
    matches_df = extension_resolver.replies(
        apply_per_shard(hits_df, anchors.extend, MESSAGE_SCHEMA)
    )
    # Rebalance to split skewed partitions, where very many documents duplicate one shard's passages.
    candidates_df = apply_per_shard(matches_df, anchors.claim, CANDIDATE_SCHEMA).hint(
        "rebalance", "origin"
    )
    verified_df = candidates_df.sortWithinPartitions("origin").mapInArrow(
        anchors.verify, SPAN_SCHEMA
    )
    duplicate_spans_df = verified_df.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )

    with_spans_df = keyed_df.join(
        materialize(duplicate_spans_df, "repeats"), list(ROW_KEY_COLUMNS), "left"
    )
    text = text_to_bytes("row.text")
    return unwrap_rows(
        with_spans_df.withColumn(
            "cut", text_udf(_remove_word_spans, RESULT_TYPE)(text, "spans")
        ),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        spans=F.col("cut.spans"),
        kept=F.coalesce("cut.kept", text).cast("string"),
    )


@dataclass(frozen=True)
class BlockAnchors:
    """Implements the per-shard passes: probe, extend, claim and verify."""

    window: int
    folder: ExecutorPath
    probes: ProbeResolver
    extensions: ExtensionResolver

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def save(self, shard: pa.Table) -> pa.Table:
        """Write a shard sorted by row key. The write is atomic and idempotent, so retries are safe."""
        (fs, base_path), shard_id = self.folder.open(), shard["sender"][0].as_py()
        temp_path = f"{base_path}/.{new_id()}"
        fs.create_dir(base_path)
        sorted_shard = shard.sort_by([(name, "ascending") for name in ROW_KEY_COLUMNS])
        pq.write_table(
            sorted_shard,
            temp_path,
            filesystem=fs,
            compression="zstd",
            use_dictionary=False,
        )
        fs.move(temp_path, f"{base_path}/{shard_id}.parquet")
        return pa.table({"sender": [shard_id]})

    def probe(self, shard_id: int, _: pa.Table) -> pa.Table:
        words = _words(self._load(shard_id))
        positions, keys = self._block_keys(words, words.hashes())
        is_aligned = (
            positions - words.first_words[words.owners()[positions]]
        ) % self.block == 0
        return self.probes.send(keys, is_aligned, shard_id)

    def extend(self, shard_id: int, hits: pa.Table) -> pa.Table:
        """Emit the hash of every full-length window that contains a probe hit."""
        shard = self._load(shard_id)
        words = _words(shard)
        word_hashes = words.hashes()
        text_indices = words.owners()
        positions, keys = self._block_keys(words, word_hashes)
        anchors = positions[
            lookup_sorted(np.sort(self.probes.receive(hits)[0]), keys)[0]
        ]

        text_starts, text_ends = (
            words.first_words[text_indices[anchors] + offset] for offset in (0, 1)
        )
        starts = np.maximum(anchors - (self.window - self.block), text_starts)
        ends = np.minimum(anchors + 1, text_ends - self.window + 1)
        starts, ends = merge_spans(starts[starts < ends], ends[starts < ends])
        windows = concat_ranges(starts, ends - starts)

        records = np.empty(len(windows), EXTENSION_DTYPE)
        records["hash"] = rolling_hashes(word_hashes, self.window)[windows]
        records["order"], records["origin"] = (
            shard["row_order"].to_numpy()[text_indices[windows]],
            shard_id,
        )
        return self.extensions.send(records, shard_id)

    def claim(self, shard_id: int, matches: pa.Table) -> pa.Table:
        """Return candidate passages whose window hashes all occur earlier in one `origin` shard."""
        shard = self._load(shard_id)
        first_occurrences = self.extensions.firsts(matches)
        words = _words(shard)
        windows, hashes, row_orders = self._windows(shard, words)
        matched, match_indices = lookup_sorted(first_occurrences["hash"].copy(), hashes)
        is_later = row_orders[matched] > first_occurrences["order"][match_indices]
        windows = windows[matched[is_later]]
        origins = first_occurrences["origin"][match_indices[is_later]]
        text_indices = words.owners()[windows]

        run_ids = windows - np.arange(len(windows))
        is_passage_start = (
            run_start_mask(run_ids)
            | run_start_mask(origins)
            | run_start_mask(text_indices)
        )
        starts = words.starts[windows[is_passage_start]]
        ends = words.ends[windows[np.roll(is_passage_start, -1)] + self.window - 1]
        return pa.table(
            {
                "origin": origins[is_passage_start].astype(np.int64),
                **{
                    name: shard[name].take(text_indices[is_passage_start])
                    for name in ROW_KEY_COLUMNS
                },
                "start": starts - words.text_starts[text_indices[is_passage_start]],
                "text": pa.array(
                    [words.data[start:end] for start, end in zip(starts, ends)],
                    pa.binary(),
                ),
            }
        )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the byte spans of candidate windows that match an earlier document word for word."""
        runs = (
            run for batch in batches for run in split_batch_by_column(batch, "origin")
        )
        for origin, origin_runs in groupby(runs, lambda run: run[0]):
            verify_batch = self._verifier(self._load(origin))
            for _, candidates in origin_runs:
                yield from (
                    verify_batch(candidates[chunk])
                    for chunk in chunk_by_bytes(candidates["text"], SHARD_BYTES)
                )

    def _verifier(self, shard: pa.Table) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        source_words = _words(shard)
        encoded_words = source_words.spellings().dictionary_encode()
        source_ids = encoded_words.indices.to_numpy()
        source_windows, source_hashes, source_orders = self._windows(
            shard, source_words
        )
        # The shard is sorted by row key, so a stable sort puts the earliest of equal hashes first.
        hash_order = np.argsort(source_hashes, kind="stable")
        sorted_hashes = source_hashes[hash_order]

        def verify_batch(candidates: pa.RecordBatch) -> pa.RecordBatch:
            words = _words(candidates)
            word_ids = (
                pc.index_in(words.spellings(), encoded_words.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            windows, hashes, row_orders = self._windows(candidates, words)
            matched, match_indices = lookup_sorted(sorted_hashes, hashes)
            candidate_starts = windows[matched]
            source_starts = source_windows[hash_order[match_indices]]
            is_duplicate = (
                row_orders[matched] > source_orders[hash_order[match_indices]]
            )
            for offset in range(self.window):
                is_duplicate &= (
                    word_ids[candidate_starts + offset]
                    == source_ids[source_starts + offset]
                )
            starts, ends, rows = flatten_spans(
                compute_word_coverage(
                    words, candidate_starts[is_duplicate], self.window
                )[1]
            )
            passage_offsets = candidates["start"].to_numpy()[rows]
            row_keys = {name: candidates[name].take(rows) for name in ROW_KEY_COLUMNS}
            return pa.record_batch(
                {
                    **row_keys,
                    "start": passage_offsets + starts,
                    "end": passage_offsets + ends,
                }
            )

        return verify_batch

    def _load(self, shard_id: int) -> pa.Table:
        fs, base_path = self.folder.open()
        with pq.ParquetFile(f"{base_path}/{shard_id}.parquet", filesystem=fs) as file:
            return file.read(use_threads=False)

    def _block_keys(
        self, words: TokenizedTexts, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and probe key of every block-length rolling window."""
        positions = words.windows(self.block)
        return positions, self.probes.keys(
            rolling_hashes(word_hashes, self.block)[positions]
        )

    def _windows(
        self, texts: pa.Table | pa.RecordBatch, words: TokenizedTexts
    ) -> tuple[np.ndarray, ...]:
        """Return the start position, hash and document `row_order` of every window."""
        windows = words.windows(self.window)
        hashes = rolling_hashes(words.hashes(), self.window)[windows]
        return windows, hashes, texts["row_order"].to_numpy()[words.owners()[windows]]


def _words(texts: pa.Table | pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts.of(to_bytes_list(texts["text"]), NON_WHITESPACE_TABLE)


def _remove_word_spans(texts: list[bytes], spans: pa.ListArray) -> pa.Array:
    """Merge spans whose words are adjacent or overlap, then count and remove the covered words."""
    words, (starts, ends, rows) = TokenizedTexts.of(
        texts, NON_WHITESPACE_TABLE
    ), flatten_spans(spans)
    text_offsets = words.text_starts[rows]
    word_starts, word_ends = (
        np.searchsorted(words.starts, text_offsets + offsets)
        for offsets in (starts, ends)
    )
    removed_counts, merged_spans = compute_word_coverage(
        words, word_starts, word_ends - word_starts
    )
    columns = [
        words.counts,
        removed_counts,
        merged_spans,
        remove_spans(texts, merged_spans),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_removed", "spans", "kept"]
    )
