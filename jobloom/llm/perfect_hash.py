"""A minimal perfect hash function over 128-bit keys, using just over three bits per key.

Implements the cascading bit arrays (BBHash) of Limasset et al., "Fast and Scalable Minimal Perfect Hashing
for Massive Key Sets" (2017). Each key sets a bit in the first level where it has no collision, and
its slot is the rank of that bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

import numpy as np

from jobloom.llm.batches import lengths_to_offsets
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_LEVEL_BITS_PER_KEY = 2


class PerfectHash:
    """Maps a fixed set of n keys to 0..n-1. Each key is a row of two uint64 values."""

    def __init__(self, level_sizes: np.ndarray, words: np.ndarray):
        self.level_sizes = level_sizes
        self.words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for `keys`, which must be distinct."""
        levels = []
        while len(keys) or not levels:
            if len(levels) == 128:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = 64 * (len(keys) * _LEVEL_BITS_PER_KEY // 64 + 1)
            positions = _bit_positions(keys, len(levels), size)
            collision_free = np.bincount(positions, minlength=size) == 1
            levels.append(collision_free)
            keys = keys[~collision_free[positions]]
        words = np.packbits(np.concatenate(levels), bitorder="little").view(np.uint64)
        return cls(np.array([len(level) for level in levels], np.int64), words)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes.tolist())
        ):
            word_idx, bit_idx = np.divmod(
                start + _bit_positions(keys[pending], level, size), 64
            )
            prefix_bits = self.words[word_idx] << (63 - bit_idx).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._set_before[word_idx[is_set]]
                + np.bitwise_count(prefix_bits[is_set])
                - 1
            )
            pending = pending[~is_set]
        return slots


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        _splitmix64_mix(_splitmix64_mix(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
        % np.uint64(size)
    ).astype(np.int64)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
