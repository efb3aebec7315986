"""A quality classifier on random-indexing word vectors.

Every word has a fixed, sparse, random *index vector*. Its *context vector* is the sum of the index
vectors of its neighbours, over the whole corpus (Sahlgren, "An Introduction to Random Indexing",
2005). The word vectors of a document are mean-pooled, and a two-layer MLP maps the result to a
logit. Temperature scaling, fitted on a held-out calibration set, turns it into a probability
(Guo et al., "On Calibration of Modern Neural Networks", 2017).

Words are hashed into a fixed number of slots, so the model's size does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrays import sigmoid, deduplicate_sorted
from shelfline.llm.frames import CHUNK_BYTES, text_udf
from shelfline.llm.labels import MAX_TRAINING_ROWS, sample_labelled_texts
from shelfline.llm.texts import (
    WORD_AND_SYMBOL_TABLE,
    TokenizedTexts,
    to_bytes_list,
    chunk_by_bytes,
)

NUM_TEXT_STAT_FEATURES = 4
TEMPERATURE_GRID = np.geomspace(0.2, 20, 201)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Hyperparameters for the word vectors and the MLP. One in every `calibration_every` labelled
    texts is held out from training and used to fit the temperature."""

    max_rows: int = MAX_TRAINING_ROWS
    slots: int = 1 << 16
    dimensions: int = 48
    nonzeros: int = 4
    hidden_units: int = 48
    steps: int = 1500
    batch_rows: int = 128
    learning_rate: float = 0.005
    weight_decay: float = 0.002
    input_noise: float = 0.3
    calibration_every: int = 5
    seed: int = 0


class MLP(NamedTuple):
    """A network with one ReLU hidden layer and a linear output, applied to standardised inputs."""

    centre: np.ndarray
    spread: np.ndarray
    layers: Sequence[np.ndarray]

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.centre) / self.spread)[1]


class QualityModel(NamedTuple):
    vectors: np.ndarray
    network: MLP
    temperature: float


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train word vectors on all texts, and the MLP on at most `training.max_rows` labelled texts.

    See `sample_labelled_texts` for label edge cases. With no labels, every text scores 0.5.
    """
    vectors = train_word_vectors(docs, training)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(texts: list[bytes]) -> pa.Array:
        return pa.array(
            list(compute_pooled_features(texts, broadcast_vectors.value)),
            pa.list_(pa.float32()),
        )

    sample_df = sample_labelled_texts(docs, labels, label, training.max_rows)
    features_col = text_udf(extract_features, "array<float>")("text").alias("features")
    table = (
        sample_df.select("text_hash", "label", features_col)
        .toArrow()
        .sort_by("text_hash")
    )
    flat_features = table["features"].combine_chunks().flatten().to_numpy()
    features = flat_features.reshape(
        len(table), training.dimensions + NUM_TEXT_STAT_FEATURES
    )
    targets = table["label"].to_numpy()

    is_calibration = np.arange(1, len(table) + 1) % training.calibration_every == 0
    network = fit_network(features[~is_calibration], targets[~is_calibration], training)
    temperature = fit_temperature(
        network.logits(features[is_calibration]), targets[is_calibration]
    )
    return QualityModel(vectors, network, temperature)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` computed only from the full `text`. Null text is scored as empty."""
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.vectors)
    network = model.network
    temperature = model.temperature

    def score_texts(texts: list[bytes]) -> pa.Array:
        return pa.array(
            sigmoid(
                network.logits(compute_pooled_features(texts, broadcast_vectors.value))
                / temperature
            )
        )

    return docs.withColumn("score", text_udf(score_texts, "double")(_text_column()))


def train_word_vectors(
    docs: DataFrame, training: QualityTrainingConfig = QualityTrainingConfig()
) -> np.ndarray:
    """Return each slot's index vector plus its mean-centred context vector, both at unit length."""
    slots = training.slots
    dimensions = training.dimensions
    dim_columns = [f"d{dimension}" for dimension in range(dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonzero_dims, signs = _generate_index_entries(training)
        sums = np.zeros(slots * dimensions, np.int64)
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], CHUNK_BYTES):
                tokens, slot_ids = _hash_tokens(
                    to_bytes_list(batch["text"][chunk]), slots
                )
                bigram_starts = tokens.windows(2)
                centres = np.concatenate(
                    (slot_ids[bigram_starts], slot_ids[bigram_starts + 1])
                )
                neighbours = np.concatenate(
                    (slot_ids[bigram_starts + 1], slot_ids[bigram_starts])
                )
                flat_indices = centres[:, None] * dimensions + nonzero_dims.take(
                    neighbours, axis=0
                )
                np.add.at(
                    sums, flat_indices.ravel(), signs.take(neighbours, axis=0).ravel()
                )
        sums = sums.reshape(slots, dimensions)
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, *(column[nonzero_slots] for column in sums.T)],
            ["slot", *dim_columns],
        )

    schema = ", ".join(f"{name} long" for name in ("slot", *dim_columns))
    partial_sums_df = docs.select(_text_column().alias("text")).mapInArrow(
        sum_contexts, schema
    )
    totals = (
        partial_sums_df.groupBy("slot")
        .agg(*(F.sum(name).alias(name) for name in dim_columns))
        .toArrow()
    )

    vectors = np.zeros((slots, dimensions), np.float32)
    nonzero_dims, signs = _generate_index_entries(training)
    np.add.at(
        vectors,
        (np.arange(slots)[:, None], nonzero_dims),
        signs / np.sqrt(training.nonzeros),
    )
    if len(totals):
        totals = totals.sort_by("slot")
        contexts = _l2_normalize(
            np.column_stack([totals[name].to_numpy() for name in dim_columns])
        )
        vectors[totals["slot"].to_numpy()] += _l2_normalize(
            contexts - contexts.mean(axis=0)
        )
    return vectors


def compute_pooled_features(texts: Sequence[bytes], vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector and four summary statistics: the vector's L2 norm, the
    log token count, and the fractions of tokens that are distinct or repeat the previous token.
    """
    tokens, slot_ids = _hash_tokens(texts, len(vectors))
    text_indices = tokens.owners()
    token_counts = np.maximum(tokens.counts, 1)
    means = np.zeros((len(texts), vectors.shape[1]), np.float32)
    for text_index, text_slots in enumerate(
        np.split(slot_ids, tokens.first_words[1:-1])
    ):
        for start in range(0, len(text_slots), len(vectors)):
            means[text_index] += vectors.take(
                text_slots[start : start + len(vectors)], axis=0
            ).sum(axis=0)
    means /= token_counts[:, None]
    bigrams = tokens.windows(2)
    repeat_counts = np.bincount(
        text_indices[bigrams[slot_ids[bigrams] == slot_ids[bigrams + 1]]],
        minlength=len(texts),
    )
    distinct_token_text_indices = deduplicate_sorted(
        text_indices * len(vectors) + slot_ids
    ) // len(vectors)
    distinct_counts = np.bincount(distinct_token_text_indices, minlength=len(texts))
    stats = (
        np.linalg.norm(means, axis=1),
        np.log(token_counts),
        distinct_counts / token_counts,
        repeat_counts / token_counts,
    )
    return np.column_stack((means, *stats)).astype(np.float32)


def fit_network(
    features: np.ndarray, targets: np.ndarray, training: QualityTrainingConfig
) -> MLP:
    """Fit the MLP by minimising log loss with Adam, regularised by input noise and weight decay."""
    rng = np.random.default_rng(training.seed)
    num_features = features.shape[1]
    num_hidden = training.hidden_units
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, num_hidden))
    layers = [hidden_weights, np.zeros(num_hidden), np.zeros(num_hidden), np.zeros(1)]
    if not len(features):
        return MLP(np.zeros(num_features), np.ones(num_features), layers)
    feature_mean = features.mean(axis=0, dtype=float)
    feature_std = features.std(axis=0, dtype=float) + 1e-3
    inputs = (features - feature_mean) / feature_std
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    for step in range(1, training.steps + 1):
        batch_indices = rng.integers(len(inputs), size=training.batch_rows)
        batch = inputs[batch_indices] + rng.normal(
            0, training.input_noise, (len(batch_indices), num_features)
        )
        activations, logits = _forward(layers, batch)
        logit_grads = (sigmoid(logits) - targets[batch_indices]) / len(batch_indices)
        hidden_grads = np.outer(logit_grads, layers[2]) * (activations > 0)
        gradients = (
            batch.T @ hidden_grads + training.weight_decay * layers[0],
            hidden_grads.sum(axis=0),
            activations.T @ logit_grads + training.weight_decay * layers[2],
            logit_grads.sum(),
        )
        learning_rate = training.learning_rate * (1 - (step - 1) / training.steps)
        for layer, gradient, m, v in zip(
            layers, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            layer -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
    return MLP(feature_mean, feature_std, layers)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search for the temperature that minimises the log loss of the scaled logits.

    Targets are smoothed with one pseudo-count per class, so a perfectly classified sample does not
    produce overconfident scores. Returns 1 if there are no targets.
    """
    if not len(targets):
        return 1.0
    num_positive = targets.sum()
    smoothed = np.where(
        targets == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(targets) - num_positive + 2),
    )
    scaled = logits / TEMPERATURE_GRID[:, None]
    return float(
        TEMPERATURE_GRID[
            (np.logaddexp(0, scaled) - smoothed * scaled).sum(axis=1).argmin()
        ]
    )


def _text_column() -> Column:
    return F.col("text").cast("string")


def _forward(
    layers: Sequence[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    activations = np.maximum(inputs @ layers[0] + layers[1], 0)
    return activations, activations @ layers[2] + layers[3]


def _hash_tokens(
    texts: Sequence[bytes], slots: int
) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize texts into case-sensitive words and symbol runs, and hash each token to a slot."""
    tokens = TokenizedTexts.of(texts, WORD_AND_SYMBOL_TABLE)
    return tokens, ((tokens.hashes() >> 32) * slots >> 32).view(np.int64)


def _generate_index_entries(
    training: QualityTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions and signs of the non-zero entries of each slot's index vector."""
    rng = np.random.default_rng(training.seed)
    shape = (training.slots, training.nonzeros)
    return rng.integers(training.dimensions, size=shape), rng.choice(
        [-1, 1], size=shape
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
