"""Scalar quantization of unit vectors, with error bounds for pruning dissimilar pairs.

A code uses four bits per coordinate (an eighth of a float32 vector) plus one byte for the
quantization error: the distance from the vector to its reconstruction, rounded up. By the triangle
inequality, the distance between two vectors is at least the distance between their reconstructions
minus both errors. Poor quantization therefore adds candidate pairs but never drops a true match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

QUANTIZATION_LEVELS = 16
#: Optimal step size of a 16-level uniform quantizer for a standard normal variable (Max, 1960).
QUANTIZATION_STEP = 0.3352
#: Unit vectors are at most 2 apart, so an error in these units fits in one byte.
ERROR_UNIT = 1 / 120
#: Tolerance well above the float32 rounding error of a cosine similarity.
MARGIN = 1e-3


@dataclass(frozen=True)
class VectorQuantizer:
    """Quantizer for vectors of a fixed dimension, parameterised by a random sign per coordinate."""

    signs: np.ndarray

    @classmethod
    def draw(cls, dimension: int, seed: int) -> VectorQuantizer:
        padded_dimension = dimension + dimension % 2
        return cls(np.random.default_rng(seed).choice((-1.0, 1.0), padded_dimension))

    @property
    def size(self) -> int:
        """The size of one code in bytes."""
        return len(self.signs) // 2 + 1

    def encode(self, unit_vectors: np.ndarray) -> pa.Array:
        rotated = self._turned(unit_vectors)
        steps = np.floor(rotated * np.sqrt(len(self.signs)) / QUANTIZATION_STEP)
        levels = np.clip(
            steps + QUANTIZATION_LEVELS // 2, 0, QUANTIZATION_LEVELS - 1
        ).astype(np.uint8)
        errors = np.ceil(
            np.linalg.norm(rotated - _dequantize(levels), axis=1) / ERROR_UNIT
        )
        high, low = np.hsplit(levels, 2)
        data = pa.py_buffer(
            np.column_stack((high << 4 | low, errors.astype(np.uint8))).tobytes()
        )
        codes = pa.Array.from_buffers(
            pa.binary(self.size), len(unit_vectors), [None, data]
        )
        return codes.cast(pa.binary())

    def decode(self, codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each code's reconstructed unit vector (in the rotated space) and error bound."""
        fixed_width = codes.cast(pa.binary(self.size))
        start = fixed_width.offset * self.size
        length = len(fixed_width) * self.size
        data = np.frombuffer(fixed_width.buffers()[1], np.uint8, length, start).reshape(
            -1, self.size
        )
        levels = np.hstack((data[:, :-1] >> 4, data[:, :-1] & 15))
        return _dequantize(levels), data[:, -1] * np.float32(ERROR_UNIT)

    def _turned(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Apply a randomised Hartley transform to spread out large values, preserving distances."""
        spectrum = np.fft.fft(
            unit_vectors * self.signs[: unit_vectors.shape[1]],
            len(self.signs),
            norm="ortho",
        )
        return spectrum.real - spectrum.imag


def may_reach_threshold(
    decoded: np.ndarray,
    errors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the (`left`, `right`) pairs whose cosine similarity may reach `threshold`."""
    radii = errors + np.float32(np.sqrt(2 - 2 * threshold) / 2)
    min_similarity = 1 - MARGIN - (radii[left, None] + radii[right]) ** 2 / 2
    return decoded[left] @ decoded[right].T >= min_similarity


def _dequantize(levels: np.ndarray) -> np.ndarray:
    values = levels - np.float32((QUANTIZATION_LEVELS - 1) / 2)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]
