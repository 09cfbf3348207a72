"""Binary codes for vectors, and a multi-index that finds all codes within a Hamming radius."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from offerloom.llm.arrays import segment_offsets, concat_ranges

SUBSTRING_BITS = 16
ROTATION_ITERATIONS = 20


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes a vector as the sign bits of its centred and rotated components."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int) -> BinaryEncoder:
        """Learn a rotation that minimizes quantization error (Gong and Lazebnik, CVPR 2011)."""
        centre = np.median(sample, axis=0)
        norms = np.linalg.norm(sample - centre, axis=1, keepdims=True)
        normalized = (sample - centre) / np.where(norms > 0, norms, 1)
        axes = np.linalg.eigh(normalized.T @ normalized).eigenvectors[:, -bits:]
        projected = normalized @ axes
        rotation = _nearest_rotation(
            np.random.default_rng(0).normal(size=(axes.shape[1], bits))
        )
        for _ in range(ROTATION_ITERATIONS):
            # Add the previous rotation to fix directions that a small sample leaves unconstrained.
            correlation = projected.T @ np.sign(projected @ rotation)
            rotation = _nearest_rotation(correlation + rotation)
        return cls(centre, axes @ rotation)

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 16-bit substrings."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1).view(
            "<u2"
        )


class MultiIndex:
    """An index with one hash table per code substring (Norouzi, Punjani and Fleet, CVPR 2012)."""

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        self._codes, self._radius = codes, radius
        n_tables = codes.shape[1]
        self._table_starts = np.arange(n_tables) << SUBSTRING_BITS
        buckets = (codes + self._table_starts).ravel()
        self._rows = np.argsort(buckets, kind="stable") // n_tables
        self._sizes = np.bincount(buckets, minlength=n_tables << SUBSTRING_BITS).astype(
            np.int32
        )
        self._offsets = segment_offsets(self._sizes)

        # The sum of (table radius + 1) over all tables exceeds the search radius. By the pigeonhole
        # principle, any code within the search radius is found in at least one table.
        popcounts = np.bitwise_count(np.arange(2**SUBSTRING_BITS))
        masks = [
            np.flatnonzero(popcounts <= (radius - table) // n_tables)
            for table in range(n_tables)
        ]
        self._masks = np.concatenate(masks)
        self._mask_counts = [len(part) for part in masks]

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Return the sorted indices of exactly those rows whose code is within the radius."""
        probes = np.repeat(code + self._table_starts, self._mask_counts) ^ self._masks
        probes = probes[self._sizes[probes] > 0]
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._rows[concat_ranges(self._offsets[probes], self._sizes[probes])]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[hamming(self._codes[candidates], code) <= self._radius]


def hamming(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each row of ``codes`` to ``code``."""
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int32)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
