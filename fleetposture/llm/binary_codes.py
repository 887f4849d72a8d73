"""Encode vectors as binary codes and index the code substrings in hash tables.

The codes are the sign bits after a rotation learned by iterative quantization (Gong and Lazebnik, 2011). The tables
implement multi-index hashing (Norouzi, Punjani and Fleet, 2012): two codes at Hamming distance ``r`` differ by at
most ``r / m`` bits in at least one of their ``m`` substrings.
"""

import math
from dataclasses import dataclass

import numpy as np

from fleetposture.llm.word_arrays import bounds_of, concat_ranges

MIN_SUBSTRING_BITS = 8
MAX_SUBSTRING_BITS = 16

_ANGLE_STEPS = 1024


@dataclass(frozen=True)
class Rotation:
    """A learned rotation. ``centre`` is the mean of the normalized vectors, and ``axes`` has one column per bit."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_bits: int, iterations: int, seed: int
    ) -> "Rotation":
        """Fit a randomly initialized rotation of the principal components to minimize binary quantization error.

        With more bits than dimensions, the axes form a tight frame. The sample is deduplicated before fitting.
        """
        points = np.unique(normalize_vectors(sample), axis=0)
        centre = points.sum(axis=0) / max(len(points), 1)
        components = np.linalg.eigh((points - centre).T @ (points - centre))[1][
            :, ::-1
        ][:, :num_bits]
        projected = (points - centre) @ components
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(components.shape[1], num_bits))
        )
        for _ in range(iterations):
            # Regularize toward the previous rotation to keep the axes spread in directions the sample does not span.
            rotation = _nearest_rotation(
                projected.T @ np.sign(projected @ rotation) + rotation
            )
        return cls(centre, components @ rotation)

    def offsets(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize each vector and subtract ``centre``."""
        return normalize_vectors(vectors) - self.centre

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a binary code packed into a row of 64-bit words."""
        return np.packbits(self.offsets(vectors) @ self.axes > 0, axis=1).view(
            np.uint64
        )


class MultiIndexHashTables:
    """One hash table per substring of ``codes``, with the substring width chosen for about one code per bucket."""

    def __init__(self, codes: np.ndarray):
        num_bits = 64 * codes.shape[1]
        substring_bits = min(
            max(len(codes).bit_length(), MIN_SUBSTRING_BITS), MAX_SUBSTRING_BITS
        )
        self._substrings = np.array_split(
            np.arange(num_bits), math.ceil(num_bits / substring_bits)
        )
        keys = self.keys(codes)
        self._rows = np.argsort(keys, axis=1, kind="stable")
        self._sizes = [
            np.bincount(key, minlength=1 << len(substring))
            for key, substring in zip(keys, self._substrings)
        ]
        self._starts = list(map(bounds_of, self._sizes))
        self._flipped = np.bitwise_count(np.arange(1 << substring_bits))

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's substrings as integer bucket keys, with one row per table."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        return np.stack(
            [
                bits[:, substring] @ (1 << np.arange(len(substring)))
                for substring in self._substrings
            ]
        )

    def probe(self, keys: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (query index in ``keys``, row index) pairs from the additional buckets needed to reach ``radius``.

        Each radius increment extends the next table's search distance by one bit. A code missed by all probes up to
        ``radius`` has a Hamming distance greater than ``radius``, summed over its substrings.
        """
        distance, table = divmod(radius, len(self._substrings))
        flip_masks = np.flatnonzero(
            self._flipped[: len(self._sizes[table])] == distance
        )
        buckets = (keys[table][:, None] ^ flip_masks).ravel()
        hit_indices = np.flatnonzero(self._sizes[table][buckets])
        starts = self._starts[table][buckets[hit_indices]]
        sizes = self._sizes[table][buckets[hit_indices]]
        return (
            np.repeat(hit_indices // len(flip_masks), sizes),
            self._rows[table][concat_ranges(starts, sizes)],
        )


def hamming_distance(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the row-wise Hamming distance between ``left[left_indices]`` and ``right[right_indices]``."""
    counts = (
        np.bitwise_count(x[left_indices] ^ y[right_indices])
        for x, y in zip(left.T, right.T)
    )
    return sum(counts, np.zeros(len(left_indices), np.int32))


def compute_radius_by_angle(num_bits: int, confidence: float) -> np.ndarray:
    """Return the ``confidence`` quantile of the Hamming distance between codes for evenly spaced angles from 0 to pi.

    A random hyperplane through the origin separates two vectors with probability ``angle / pi``.
    """
    flip_prob = np.linspace(0, 1, _ANGLE_STEPS + 1)[1:-1, None]
    distances = np.arange(num_bits + 1)
    log_binomials = np.array(
        [math.log(math.comb(num_bits, distance)) for distance in distances]
    )
    cdf = np.exp(
        log_binomials
        + distances * np.log(flip_prob)
        + (num_bits - distances) * np.log1p(-flip_prob)
    ).cumsum(axis=1)
    return np.concatenate(
        [[0], np.minimum((cdf < confidence).sum(axis=1), num_bits), [num_bits]]
    )


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0.0)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(lengths(vectors), np.finfo(float).smallest_subnormal)[:, None]
    )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
