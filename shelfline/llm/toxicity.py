"""Toxicity classifier regularised with counterfactual logit pairing to reduce identity term bias.

In labelled data, identity terms occur mostly in abusive texts, so a plain classifier learns to flag
them. Here every labelled text with an identity term is paired with copies in which the terms are
swapped for others of the same category, and the loss penalises the squared difference of each
pair's logits (Garg et al., "Counterfactual Fairness in Text Classification through Robustness",
2019).

The model is a sparse logistic regression on binary features: which words and word prefixes a text
contains, and which of them are frequent relative to its length. Weights are constrained to be
non-negative, so benign words cannot offset toxic ones.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrays import (
    lookup_sorted,
    run_start_mask,
    sigmoid,
    deduplicate_sorted,
)
from shelfline.llm.frames import CHUNK_BYTES, materialize, text_udf
from shelfline.llm.labels import MAX_TRAINING_ROWS, sample_labelled_texts
from shelfline.llm.texts import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    to_bytes_list,
    chunk_by_bytes,
    to_list_array,
    chunk_by_size,
)

# Neutral identity terms by category. Terms in the same tuple can be swapped for each other.
IDENTITY_TERMS = (
    (
        "christian",
        "catholic",
        "protestant",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "atheist",
    ),
    (
        "christians",
        "catholics",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("gay", "lesbian", "bisexual", "straight", "queer", "transgender", "heterosexual"),
    ("black", "white", "asian", "latino", "hispanic", "arab", "african", "european"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "korean",
        "german",
        "french",
        "turkish",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)
PREFIX_BYTES = (4, 5, 6, 7)
#: A term is frequent in a text if it occurs at least once per this many words.
FREQUENT_EVERY = 250
NUM_SWEEPS = 25
#: The working set starts with this many features and doubles until no other would reduce the loss.
INITIAL_WORKING_SET_SIZE = 256
POSTINGS_BATCH_SIZE = 1 << 20
# Pseudo-counts of texts with no features, which keep the bias finite.
PRIOR_TOXIC, PRIOR_CLEAN = 0.5, 1.5


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. The Spark driver holds the sparse features of `max_rows` texts."""

    max_rows: int = MAX_TRAINING_ROWS
    sparsity: float = 0.5
    shrinkage: float = 0.02
    counterfactual_weight: float = 1.0
    swaps: int = 3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


class ToxicityModel(NamedTuple):
    """Logistic regression model with one weight for each sorted feature hash in `features`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, or the base rate if no feature matches."""

        def score_toxicity(texts: list[bytes]) -> pa.Array:
            text_indices, feature_indices = _lookup_features(texts, self.features)
            logits = (
                np.bincount(text_indices, self.weights[feature_indices], len(texts))
                + self.bias
            )
            return pa.array(sigmoid(logits))

        return text_udf(score_toxicity, "double")(text.cast("string"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column computed only from the full `text`. Null text is scored as empty."""
    return docs.withColumn("score", model.score(F.col("text")))


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below `threshold`, unchanged."""
    return docs.filter(model.score(F.col("text")) < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train the model on at most `training.max_rows` documents labelled 0 or 1 in `labels`.

    See `sample_labelled_texts` for label edge cases. With no labels, every text scores 0.25.
    """
    sample = materialize(
        sample_labelled_texts(docs, labels, label_col, training.max_rows),
        "toxicity-sample",
    )
    label_table = sample.select("text_hash", "label").toArrow().sort_by("text_hash")
    targets = label_table["label"].to_numpy()
    postings = _build_postings(
        sample, label_table["text_hash"].to_numpy(), targets, training
    )
    solver = _CoordinateDescentSolver(
        postings["slots"].combine_chunks(), targets, training
    )
    solver.run()
    features = postings["feature"].to_numpy()
    selected = sorted(np.flatnonzero(solver.weights), key=features.__getitem__)
    return ToxicityModel(features[selected], solver.weights[selected], solver.bias)


class IdentitySwapper:
    """Generates counterfactual copies of a text by swapping its identity terms."""

    def __init__(self, term_groups: Sequence[Sequence[str]]):
        self._others = {
            term.lower().encode(): [other.encode() for other in group if other != term]
            for group in term_groups
            for term in group
            if len(group) > 1
        }
        word_char = rb"[a-z0-9\x80-\xff]"
        terms = b"|".join(map(re.escape, self._others)) or rb"(?!)"
        self._pattern = re.compile(
            rb"(?<!%b)(?:%b)(?!%b)" % (word_char, terms, word_char)
        )

    def variants(self, text: bytes, count: int) -> list[bytes]:
        """Return `count` lowercase copies with every identity term swapped, or [] if none occurs."""
        text = text.lower()
        if not (terms := sorted(set(self._pattern.findall(text)))):
            return []
        rng = random.Random(xxhash.xxh64_intdigest(text))
        swaps = [
            {term: rng.choice(self._others[term]) for term in terms}
            for _ in range(count)
        ]
        return [self._pattern.sub(lambda match: swap[match[0]], text) for swap in swaps]


def _extract_features(
    texts: Sequence[bytes], vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature) pairs, limited to the `vocabulary` hashes if given.

    A term (a word or word prefix) always has an even hash. That hash is the feature for the term
    being present, and the hash plus one is the feature for it being frequent.
    """
    words = TokenizedTexts.of([text.lower() for text in texts], ALPHANUMERIC_TABLE)
    text_indices = [words.owners()]
    hashes = [words.hashes()]
    for size in PREFIX_BYTES:
        longer_words = np.flatnonzero(words.ends - words.starts > size)
        text_indices.append(text_indices[0][longer_words])
        hashes.append(~words.prefix_hashes(longer_words, size))
    text_indices = np.concatenate(text_indices)
    hashes = np.concatenate(hashes).view(np.int64) & ~1
    terms = deduplicate_sorted(hashes) if vocabulary is None else vocabulary
    found, term_indices = lookup_sorted(terms, hashes)
    pairs, term_counts = np.unique(
        text_indices[found] * len(terms) + term_indices, return_counts=True
    )
    text_indices, term_indices = np.divmod(pairs, max(1, len(terms)))
    is_frequent = term_counts * FREQUENT_EVERY >= words.counts[text_indices]
    present_terms = terms[term_indices]
    return np.append(text_indices, text_indices[is_frequent]), np.append(
        present_terms, present_terms[is_frequent] + 1
    )


def _lookup_features(
    texts: Sequence[bytes], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature index) pairs for the sorted `features` in each text."""
    text_indices, text_features = _extract_features(
        texts, deduplicate_sorted(features & ~1)
    )
    found, feature_indices = lookup_sorted(features, text_features)
    return text_indices[found], feature_indices


def _build_postings(
    sample: DataFrame,
    text_hashes: np.ndarray,
    targets: np.ndarray,
    training: ToxicityTrainingConfig,
) -> pa.Table:
    """Build an inverted index of candidate features, most strongly associated with toxicity first.

    A `feature` is a candidate if it occurs in at least two toxic texts and is over-represented in
    toxic texts. `slots` is its posting list. There is one slot per text, in `text_hashes` order,
    followed by two per counterfactual copy: one for removed features and one for added features.
    """
    swapper = IdentitySwapper(training.identity_terms)

    def iter_occurrences(
        texts: list[bytes], rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        text_indices, features = _extract_features(texts)
        yield features, rows[text_indices]
        for row, text in zip(rows, texts):
            for variant_index, variant in enumerate(
                swapper.variants(text, training.swaps)
            ):
                is_variant, features = _extract_features([text, variant])
                for is_added in (0, 1):
                    changed = np.setdiff1d(
                        features[is_variant == is_added],
                        features[is_variant != is_added],
                    )
                    slot = (
                        len(text_hashes)
                        + 2 * (row * training.swaps + variant_index)
                        + is_added
                    )
                    yield changed, np.full(len(changed), slot)

    def build_partial_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_toxic = np.pad(targets, (0, 2 * training.swaps * len(targets)))
        for texts in (
            b[chunk]
            for b in batches
            for chunk in chunk_by_bytes(b["text"], 4 * CHUNK_BYTES)
        ):
            rows = np.searchsorted(text_hashes, texts["text_hash"].to_numpy())
            features, slots = map(
                np.concatenate,
                zip(*iter_occurrences(to_bytes_list(texts["text"]), rows)),
            )
            order = np.argsort(features)
            is_group_start = run_start_mask(features[order])
            slots = slots[order]
            group_ids = np.cumsum(is_group_start) - 1
            num_groups = is_group_start.sum()
            yield pa.record_batch(
                {
                    "feature": features[order[is_group_start]],
                    "texts": np.bincount(
                        group_ids[slots < len(text_hashes)], minlength=num_groups
                    ),
                    "toxic": np.bincount(
                        group_ids[is_toxic[slots] == 1], minlength=num_groups
                    ),
                    "slots": to_list_array(
                        pa.array(slots, pa.int32()), group_ids, num_groups
                    ),
                }
            )

    partial_postings = sample.mapInArrow(
        build_partial_postings, "feature long, texts long, toxic long, slots array<int>"
    )
    features = partial_postings.groupBy("feature").agg(
        F.sum("texts").alias("texts"),
        F.sum("toxic").alias("toxic"),
        F.sort_array(F.flatten(F.collect_list("slots"))).alias("slots"),
    )
    excess_toxic = F.col("toxic") - float(targets.sum() / max(len(targets), 1)) * F.col(
        "texts"
    )
    candidates = features.filter((F.col("toxic") > 1) & (excess_toxic > 0))
    ranked = candidates.orderBy((excess_toxic / F.sqrt("texts")).desc(), "feature")
    return ranked.select("feature", "slots").toArrow()


class _CoordinateDescentSolver:
    """Minimises log loss with L1, L2 and counterfactual penalties by coordinate descent.

    Most weights stay zero, so each sweep covers only a working set. The set grows until the L1
    penalty would keep every feature outside it at zero anyway.
    """

    def __init__(
        self, slots: pa.ListArray, targets: np.ndarray, training: ToxicityTrainingConfig
    ):
        self.slots = slots.values.to_numpy()
        self.offsets = slots.offsets.to_numpy()
        self.targets, self.training = targets, training
        self.pair_weight = training.counterfactual_weight / max(1, training.swaps)
        self.weights = np.zeros(len(slots))
        self.logits = np.zeros(len(targets))
        self.gaps = np.zeros(len(targets) * training.swaps)
        odds = (targets.sum() + PRIOR_TOXIC) / ((1 - targets).sum() + PRIOR_CLEAN)
        self.bias = float(np.log(odds))

    def run(self) -> None:
        in_working_set = np.zeros(len(self.weights), bool)
        while len(candidates := np.flatnonzero((self._slopes() < 0) & ~in_working_set)):
            in_working_set[
                candidates[: max(INITIAL_WORKING_SET_SIZE, in_working_set.sum())]
            ] = True
            for sweep in range(NUM_SWEEPS):
                for feature in np.flatnonzero(
                    self.weights if sweep % 5 else in_working_set
                ):
                    self._step(feature)
                self._step_bias()

    def _slopes(self) -> np.ndarray:
        """Return the loss gradient for each weight. Only valid for weights that are zero."""
        pair_gradients = np.outer(self.gaps, [self.pair_weight, -self.pair_weight])
        slot_gradients = np.append(
            sigmoid(self.logits + self.bias) - self.targets, pair_gradients
        )
        gradients = np.full(len(self.weights), float(self.training.sparsity))
        for chunk in chunk_by_size(np.diff(self.offsets), POSTINGS_BATCH_SIZE):
            start = self.offsets[chunk.start]
            end = self.offsets[chunk.stop]
            values = slot_gradients[self.slots[start:end]]
            gradients[chunk] += np.add.reduceat(values, self.offsets[chunk] - start)
        return gradients

    def _step(self, feature: int) -> None:
        slots = self.slots[self.offsets[feature] : self.offsets[feature + 1]]
        rows = slots[slots < len(self.targets)]
        pair_indices, is_added = np.divmod(slots[len(rows) :] - len(self.targets), 2)
        signs = 1 - 2 * is_added
        probs = sigmoid(self.logits[rows] + self.bias)
        gradient = (
            (probs - self.targets[rows]).sum()
            + self.training.sparsity
            + self.training.shrinkage * self.weights[feature]
            + self.pair_weight * (self.gaps[pair_indices] @ signs)
        )
        hessian = (
            probs @ (1 - probs)
            + self.training.shrinkage
            + self.pair_weight * len(pair_indices)
        )
        if step := max(
            -self.weights[feature], min(1.0, max(-1.0, -gradient / hessian))
        ):
            self.weights[feature] += step
            self.logits[rows] += step
            self.gaps[pair_indices] += step * signs

    def _step_bias(self) -> None:
        probs = sigmoid(self.logits + self.bias)
        base_rate = sigmoid(np.float64(self.bias))
        gradient = (
            (probs - self.targets).sum()
            + PRIOR_CLEAN * base_rate
            - PRIOR_TOXIC * (1 - base_rate)
        )
        hessian = probs @ (1 - probs) + (PRIOR_CLEAN + PRIOR_TOXIC) * base_rate * (
            1 - base_rate
        )
        self.bias -= float(np.clip(gradient / hessian, -1, 1))
