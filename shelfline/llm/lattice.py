"""Multi-probe LSH of unit vectors on the E8 lattice, the densest packing in eight dimensions.

Each hash table randomly projects a vector onto one or more blocks of eight coordinates and decodes
each block to its nearest lattice point (Jegou et al., "Query-Adaptative Locality Sensitive
Hashing", 2008). Those points identify the vector's home cell. The nearest adjacent cells are also
probed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa

MIN_CELLS = 32
MAX_BLOCKS = 3
CALIBRATION_PAIRS = 8000


def _build_minimal_vectors() -> np.ndarray:
    """Build the 240 minimal vectors of E8, which are the offsets to a cell's neighbours."""
    basis = np.eye(8)
    integer_vectors = [
        a * basis[i] + b * basis[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer_vectors = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.array([*integer_vectors, *half_integer_vectors])


NEIGHBOUR_OFFSETS = _build_minimal_vectors()


def normalize_vectors(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Zero-pad vectors to `dimension` and L2-normalize them. Each must be finite and non-zero."""
    lengths = vectors.value_lengths().to_numpy()
    values = np.zeros((len(vectors), dimension))
    values[np.arange(dimension) < lengths[:, None]] = vectors.flatten().to_numpy()
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def find_nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each point along the last axis (Conway and Sloane, 1982)."""
    integer_points = _find_nearest_even_sum_points(points)
    half_integer_points = _find_nearest_even_sum_points(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer_points) ** 2).sum(-1) <= (
        (points - half_integer_points) ** 2
    ).sum(-1)
    return np.where(integer_is_nearer[..., None], integer_points, half_integer_points)


def compute_probe_keys(
    points: np.ndarray, multipliers: np.ndarray, probes: int
) -> np.ndarray:
    """Return the keys of the home cell and nearest neighbours of points shaped (rows, blocks, 8)."""
    home_points = find_nearest_lattice_points(points)
    home_keys = ((2 * home_points).astype(np.int64) * multipliers).sum(axis=(1, 2))
    key_offsets = ((2 * NEIGHBOUR_OFFSETS).astype(np.int64) @ multipliers.T).T.ravel()
    probe_scores = (
        (points - home_points).reshape(-1, 8) @ NEIGHBOUR_OFFSETS.T
    ).reshape(len(points), len(key_offsets))
    probe_keys = [home_keys]
    row_indices = np.arange(len(points))
    for _ in range(probes - 1):
        best = probe_scores.argmax(axis=1)
        probe_scores[row_indices, best] = -np.inf
        probe_keys.append(home_keys + key_offsets[best])
    return np.column_stack(probe_keys)


def probes_home_cell(
    probe_keys: np.ndarray, query_indices: np.ndarray, target_indices: np.ndarray
) -> np.ndarray:
    """Check whether each query probes its target's home cell, given one table's `probe_keys`."""
    home_keys = probe_keys[target_indices, 0]
    return np.logical_or.reduce(
        [probe[query_indices] == home_keys for probe in probe_keys.T]
    )


@dataclass(frozen=True)
class LatticeTables:
    """Random LSH tables for vectors of a fixed dimension.

    All inputs are quantized to a few fractional bits, so every sum is exact and cell assignment is
    deterministic across tasks and machines.
    """

    projections: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    probes: int

    @classmethod
    def plan(
        cls,
        dimension: int,
        cell_count: float,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> LatticeTables:
        """Build the fewest tables of about `cell_count` cells that find a pair at similarity
        `threshold` with probability `recall`. More similar pairs have higher recall."""
        rng = np.random.default_rng(seed)
        trials = []
        for blocks in range(1, MAX_BLOCKS + 1):
            # Two independent normal points collide in a unit-volume cell with probability
            # 1 / (4 pi scale^2)^4.
            scale = np.sqrt(
                max(cell_count, MIN_CELLS) ** (1 / (4 * blocks)) / (4 * np.pi)
            )
            trials.append(
                (
                    _estimate_collision_rate(rng, blocks, scale, threshold, probes),
                    blocks,
                    scale,
                )
            )
        collision_rate, blocks, scale = max(trials)
        table_count = int(
            np.ceil(
                np.log1p(-recall)
                / np.log1p(-np.clip(collision_rate, 1 / CALIBRATION_PAIRS, 0.99))
            )
        )
        return cls(
            _quantize(rng.normal(0, scale, (table_count, dimension, 8 * blocks)), 10),
            _quantize(rng.uniform(0, 2, (table_count, 8 * blocks)), 10),
            _generate_hash_multipliers(rng, (table_count, blocks, 8)),
            probes,
        )

    def __len__(self) -> int:
        return len(self.projections)

    def cells(self, unit_vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return the cell keys that each unit vector probes in one table, home cell first."""
        points = (
            _quantize(unit_vectors, 20) @ self.projections[table_index]
            + self.shifts[table_index]
        )
        multipliers = self.multipliers[table_index]
        return compute_probe_keys(
            points.reshape(-1, *multipliers.shape), multipliers, self.probes
        )


def _find_nearest_even_sum_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer points with an even coordinate sum.

    If rounding gives an odd sum, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(-1)[..., None]
    has_odd_sum = rounded.sum(-1, keepdims=True) % 2 != 0
    return rounded + np.where(errors >= 0, 1, -1) * (is_max_error & has_odd_sum)


def _estimate_collision_rate(
    rng: np.random.Generator, blocks: int, scale: float, cosine: float, probes: int
) -> float:
    """Estimate by simulation the probability that a pair collides in one table. Regardless of the
    input vectors, their projections are normally distributed with correlation `cosine`.
    """
    first, noise = rng.normal(0, scale, (2, CALIBRATION_PAIRS, blocks, 8))
    second = cosine * first + np.sqrt(1 - cosine**2) * noise
    points = np.concatenate([first, second] + rng.uniform(0, 2, first.shape))
    probe_keys = compute_probe_keys(
        points, _generate_hash_multipliers(rng, (blocks, 8)), probes
    )
    left, right = np.arange(2 * CALIBRATION_PAIRS).reshape(2, -1)
    return float(
        (
            probes_home_cell(probe_keys, left, right)
            | probes_home_cell(probe_keys, right, left)
        ).mean()
    )


def _generate_hash_multipliers(
    rng: np.random.Generator, shape: tuple[int, ...]
) -> np.ndarray:
    return rng.integers(-(2**63), 2**63 - 1, shape) | 1


def _quantize(values: np.ndarray, fractional_bits: int) -> np.ndarray:
    return np.rint(values * 2.0**fractional_bits) / 2.0**fractional_bits
