"""NumPy helpers for hashing and for segmented flat arrays."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each integer; different seeds give uncorrelated hashes."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * GOLDEN_RATIO_64 % 2**64
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges that start at ``starts[i]`` and have ``sizes[i]`` elements."""
    offsets = segment_offsets(sizes) * step
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(0, offsets[-1], step)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or Booleans; uint64 hashes are summed modulo 2**64."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[segment_offsets(sizes)])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all columns."""
    n_rows = len(columns[0])
    is_run_start = np.ones(n_rows, bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=n_rows)


def window_hashes(values: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-element window starting at each element, truncated at the segment end."""
    positions = concat_ranges(segment_offsets(sizes + width)[:-1], sizes)
    length = len(values) + width * len(sizes)
    padded = np.zeros(length + width, np.uint64)
    padded[positions] = values
    rolling_hashes = padded[:length].copy()
    for shift in range(1, width):
        rolling_hashes *= np.uint64(GOLDEN_RATIO_64)
        rolling_hashes += padded[shift : shift + length]
    return hash64(rolling_hashes[positions], width)


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Flag the positions covered by a window of size ``width``; ``starts`` must be distinct."""
    deltas = np.zeros(length + width, np.int32)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:length], dtype=np.int32) > 0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
