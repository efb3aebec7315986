"""Hard negative mining for contrastive training, using a secondary sort of scored pairs.

Every anchor is scored against every row, with one tile of anchors by rows per task. Each tile emits
only candidate pairs: its top positives in the first pass and, once an anchor's positives are known,
its top negatives within each positive's score window. The pairs are packed into composite keys of
anchor, descending score and id, and sorted in the shuffle. An iterator then scans each anchor's
pairs once, opens a score window at every positive, and emits the negatives that fall within it.

The search is exact, so its cost is O(anchors * rows). A task holds one tile in memory and the
iterator only a few pairs, regardless of how many rows share a label or a vector.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import materialize
from shelfline.operators.groups import top_n_per_group

BLOCK_ROWS = 32_768
MAX_SCORES_PER_BATCH = 1 << 19
SIGN_BIT = 1 << 63
KEY_FORMAT = ">QQQ"

PAIR_SCHEMA = "anchor long, score long, id long"
RESULT_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
    "negative_score long"
)


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and the score range of hard negatives.

    A negative is hard if its score is between `low_percent` and `high_percent` of its positive's.
    Anything higher is too likely to be a mislabelled positive.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256

    def __post_init__(self):
        if not 0 <= self.low_percent < self.high_percent <= 100:
            raise ValueError("the percentages must rise and lie between 0 and 100")
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("counts and scale must be positive")

    def window(self, score):
        """Return the inclusive hard negative bounds for a positive's score, without int64 overflow."""
        quotient, remainder = divmod(score, 100)
        low = quotient * self.low_percent - (-remainder * self.low_percent) // 100
        return low, quotient * self.high_percent + remainder * self.high_percent // 100


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    rules: MiningConfig = MiningConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Build training triples from rows of `vec_id`, `embedding` and `label`.

    Each component x is quantized to floor(scale * x), and a row's score is its inner product with
    the anchor. Rows are ranked by descending score, with ties broken by the smaller id. An anchor's
    positives are the top-ranked other rows with the same label. The result has one row per anchor,
    positive and top-ranked hard negative with a different label: `anchor_id`, `positive_id`, `rank`
    (1-based), `negative_id`, `positive_score` and `negative_score`. A positive that scores below
    zero has no hard negatives.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if
    the vector's norm is so large that a score could overflow 64 bits. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the minimum by label and vector. Other columns
    are ignored, and empty input yields no triples.
    """
    rows = materialize(_select_valid_rows(vectors, is_anchor, rules.scale), "vectors")
    row_count, anchor_count = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    sc = vectors.sparkSession.sparkContext
    anchor_blocks = max(ceil(anchor_count / block_rows), 1)
    row_blocks = max(
        ceil(row_count / block_rows), ceil(sc.defaultParallelism / anchor_blocks)
    )
    build_tiles = partial(_partition_into_tiles, rows, anchor_blocks, row_blocks)

    anchors = rows.filter("is_anchor")
    positive_candidates = build_tiles(anchors).mapInArrow(
        partial(_select_top_positives, rules=rules), PAIR_SCHEMA
    )
    ranked = top_n_per_group(
        positive_candidates, ["anchor"], [F.desc("score"), "id"], rules.positives
    )
    positives = materialize(ranked.drop("place"), "positives")

    positive_scores = F.collect_set("score").alias("positive_scores")
    anchors_with_scores = anchors.join(
        positives.groupBy(F.col("anchor").alias("id")).agg(positive_scores), "id"
    )
    negatives = build_tiles(anchors_with_scores).mapInArrow(
        partial(_select_top_negatives, rules=rules), PAIR_SCHEMA
    )

    pairs = _pack_sort_keys(positives, True).union(_pack_sort_keys(negatives, False))
    keyed_rdd = pairs.rdd.map(lambda pair: (bytes(pair[0]), pair[1]))
    sorted_rdd = keyed_rdd.repartitionAndSortWithinPartitions(
        anchor_blocks * row_blocks, lambda key: zlib.crc32(key[:8])
    )
    triples = sorted_rdd.mapPartitions(partial(sweep_pairs, rules=rules))
    return vectors.sparkSession.createDataFrame(
        triples, RESULT_SCHEMA, verifySchema=False
    )


def _select_valid_rows(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    def add_square(acc: Column, component: Column) -> Column:
        return acc + F.pow(F.abs(component.cast("double")) * scale + 1, 2)

    # Also rejects null and NaN components: a null makes the sum null, and Spark orders NaN above
    # every number.
    fits_int64 = F.aggregate("embedding", F.lit(0.0), add_square) < 2.0**62
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits_int64
    )
    row = F.struct(
        F.col("label").cast("string").alias("label"), F.col("embedding").alias("vector")
    )
    deduplicated_df = valid_df.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min(row).alias("row"), F.max(is_anchor).alias("is_anchor")
    )
    return deduplicated_df.select("id", "row.*", "is_anchor")


def _partition_into_tiles(
    rows: DataFrame, anchor_blocks: int, row_blocks: int, anchors: DataFrame
) -> DataFrame:
    """Create one partition per (anchor block, row block) pair, containing both blocks."""

    def replicate_to_tiles(
        df: DataFrame, blocks: int, other_blocks: int, stride: int, other_stride: int
    ) -> DataFrame:
        first_tile = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int") * stride
        tile_ids = F.sequence(
            first_tile,
            first_tile + (other_blocks - 1) * other_stride,
            F.lit(other_stride),
        )
        return df.withColumn("tile", F.explode(tile_ids))

    tiled_anchors = replicate_to_tiles(
        anchors, anchor_blocks, row_blocks, row_blocks, 1
    )
    tiled_rows = replicate_to_tiles(rows, row_blocks, anchor_blocks, 1, row_blocks)
    combined_df = tiled_anchors.unionByName(
        tiled_rows.withColumn("is_anchor", F.lit(False)), allowMissingColumns=True
    )
    return combined_df.repartitionById(anchor_blocks * row_blocks, "tile")


class _Tile:
    """The anchors and candidate rows of one partition, each sorted by id."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("id")
        is_anchor = table["is_anchor"].to_numpy()
        ids = table["id"].to_numpy()
        labels = pc.index_in(table["label"], table["label"].unique()).to_numpy()
        self.anchors = table.filter(is_anchor)
        self.rows = table.filter(~is_anchor)
        self.anchor_ids = ids[is_anchor]
        self.row_ids = ids[~is_anchor]
        self.anchor_labels = labels[is_anchor]
        self.row_labels = labels[~is_anchor]

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[_Tile]:
        """Yield the partition's tile, or nothing if it has no anchors or no candidate rows."""
        if batches := list(batches):
            tile = cls(pa.Table.from_batches(batches))
            if len(tile.anchors) and len(tile.rows):
                yield tile

    def scores(self, scale: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Score batches of anchors against all rows, using the fastest dtype that is still exact."""
        left, right = (
            np.floor(_pad_lists(side["vector"], np.float64) * scale)
            for side in (self.anchors, self.rows)
        )
        dimension = min(left.shape[1], right.shape[1])
        score_bound = (
            np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
        )
        dtype = (
            np.float32
            if score_bound < 2**23
            else np.float64 if score_bound < 2**52 else np.int64
        )
        left = left[:, :dimension].astype(dtype)
        right = right[:, :dimension].astype(dtype)
        batch_size = max(MAX_SCORES_PER_BATCH // len(right), 1)
        for start in range(0, len(left), batch_size):
            yield slice(start, start + batch_size), left[
                start : start + batch_size
            ] @ right.T

    def pairs(
        self, anchor_slice: slice, scores: np.ndarray, flat_indices: np.ndarray
    ) -> pa.RecordBatch:
        anchor_indices, row_indices = np.divmod(flat_indices, len(self.row_ids))
        return pa.record_batch(
            {
                "anchor": self.anchor_ids[anchor_slice][anchor_indices],
                "score": scores[anchor_indices, row_indices].astype(np.int64),
                "id": self.row_ids[row_indices],
            }
        )


def _pad_lists(lists: pa.ChunkedArray, dtype: type, fill_value: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), lengths.max()), fill_value, dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _top_k_flat_indices(scores: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    """Return the flat indices of each row's top `k` scores where `mask` is true.

    Ties are broken by the lowest column index.
    """
    sentinel = -np.inf if scores.dtype.kind == "f" else -SIGN_BIT
    remaining = np.where(mask, scores, scores.dtype.type(sentinel))
    row_offsets = np.arange(len(remaining)) * remaining.shape[1]
    selected = []
    for _ in range(k):
        flat_indices = row_offsets + remaining.argmax(axis=1)
        selected.append(flat_indices[remaining.flat[flat_indices] > sentinel])
        remaining.flat[flat_indices] = sentinel
    return np.concatenate(selected)


def _select_top_positives(
    batches: Iterator[pa.RecordBatch], rules: MiningConfig
) -> Iterator[pa.RecordBatch]:
    for tile in _Tile.of(batches):
        for anchor_slice, scores in tile.scores(rules.scale):
            same_label = tile.anchor_labels[anchor_slice, None] == tile.row_labels
            is_candidate = same_label & (
                tile.anchor_ids[anchor_slice, None] != tile.row_ids
            )
            yield tile.pairs(
                anchor_slice,
                scores,
                _top_k_flat_indices(scores, is_candidate, rules.positives),
            )


def _select_top_negatives(
    batches: Iterator[pa.RecordBatch], rules: MiningConfig
) -> Iterator[pa.RecordBatch]:
    for tile in _Tile.of(batches):
        # Pad with a score whose window is empty, so the padding matches no negatives.
        lows, highs = rules.window(
            _pad_lists(tile.anchors["positive_scores"], np.int64, -100)
        )
        for anchor_slice, scores in tile.scores(rules.scale):
            different_label = tile.anchor_labels[anchor_slice, None] != tile.row_labels
            flat_indices = []
            for low, high in zip(lows[anchor_slice].T, highs[anchor_slice].T):
                low, high = (
                    bound[:, None].astype(scores.dtype) for bound in (low, high)
                )
                is_hard = different_label & (scores >= low) & (scores <= high)
                flat_indices.append(
                    _top_k_flat_indices(scores, is_hard, rules.negatives)
                )
            yield tile.pairs(
                anchor_slice, scores, np.unique(np.concatenate(flat_indices))
            )


def _pack_sort_keys(pairs: DataFrame, is_positive: bool) -> DataFrame:
    """Encode each pair as a 24-byte sort key (anchor, descending score, id) and `is_positive`."""
    key_fields = (F.col("anchor"), F.bitwise_not("score"), F.col("id"))
    hex_fields = (
        F.lpad(F.hex(field.bitwiseXOR(F.lit(-SIGN_BIT))), 16, "0")
        for field in key_fields
    )
    return pairs.select(F.unhex(F.concat(*hex_fields)), F.lit(is_positive))


@dataclass
class _NegativeWindow:
    positive_id: int
    positive_score: int
    low: int
    high: int
    emitted: int = 0


def sweep_pairs(
    pairs: Iterable[tuple[bytes, bool]], rules: MiningConfig
) -> Iterator[tuple]:
    """Yield training triples from a sorted stream of (packed key, is_positive) pairs."""
    for anchor_key, anchor_pairs in groupby(pairs, lambda pair: pair[0][:8]):
        anchor_id = int.from_bytes(anchor_key) - SIGN_BIT
        yield from (
            (anchor_id, *triple) for triple in _sweep_anchor(anchor_pairs, rules)
        )


def _sweep_anchor(
    pairs: Iterable[tuple[bytes, bool]], rules: MiningConfig
) -> Iterator[tuple]:
    windows: list[_NegativeWindow] = []
    # A window can include its positive's own score, so buffer tied negatives that sort before it.
    tied_score, tied_ids = None, []
    for key, is_positive in pairs:
        _, encoded_score, encoded_id = struct.unpack(KEY_FORMAT, key)
        score, row_id = SIGN_BIT - 1 - encoded_score, encoded_id - SIGN_BIT
        if score != tied_score:
            tied_score, tied_ids = score, []
        if not is_positive:
            tied_ids = [*tied_ids, row_id][: rules.negatives]
            candidates = [(window, row_id) for window in windows]
        elif len(windows) < rules.positives:
            windows.append(_NegativeWindow(row_id, score, *rules.window(score)))
            candidates = [(windows[-1], tied_id) for tied_id in tied_ids]
        else:
            continue
        for window, negative_id in candidates:
            if window.low <= score <= window.high and window.emitted < rules.negatives:
                window.emitted += 1
                yield window.positive_id, window.emitted, negative_id, window.positive_score, score
