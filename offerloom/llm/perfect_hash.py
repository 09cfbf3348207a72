"""A minimal perfect hash function over 128-bit keys, using about three bits per key.

Follows Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (SEA
2017). Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys
are rehashed into a smaller array at the next level. A key's slot is the rank of its bit: the number
of set bits before it.
"""

from __future__ import annotations

import numpy as np

from offerloom.llm.arrays import hash64, segment_offsets

BITS_PER_UNPLACED_KEY = 2


class PerfectHash:
    """Maps n keys to the slots 0 to n - 1. ``words`` holds the bit arrays of all levels."""

    def __init__(self, words: np.ndarray, level_bits: np.ndarray) -> None:
        self.words = words
        self.level_bits = level_bits
        self._set_before = segment_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """Build the hash function for one or more distinct keys, given as two 64-bit halves."""
        levels = []
        while len(high):
            size = 64 * -(-BITS_PER_UNPLACED_KEY * len(high) // 64)
            positions = _bit_positions(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            collided = ~levels[-1][positions]
            high, low = high[collided], low[collided]
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(words, np.array([len(level) for level in levels]))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to an arbitrary slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (start, size) in enumerate(
            zip(segment_offsets(self.level_bits), self.level_bits)
        ):
            word, bit = np.divmod(
                start + _bit_positions(high[pending], low[pending], level, size), 64
            )
            prefix_bits = self.words[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >= np.uint64(2**63)
            rank = self._set_before[word] + np.bitwise_count(prefix_bits)
            slots[pending[is_set]] = rank[is_set] - 1
            pending = pending[~is_set]
        return slots


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (hash64(high ^ hash64(low, level), level) % np.uint64(size)).view(np.int64)
