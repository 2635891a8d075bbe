"""Minimal perfect hashing of 128-bit keys using multi-level bit arrays (Limasset et al., 2017)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from obsmill.llm.batches import sizes_to_bounds
from obsmill.session import register_module_by_value

register_module_by_value(__name__)

BITS_PER_KEY = 2


class PerfectHash:
    """Map n keys to unique slots from 0 to n - 1, using about 3.3 bits per key.

    At each level, a bit is set if exactly one remaining key hashes to it; colliding keys move to
    the next level. A key's slot is the rank of its bit (the number of set bits before it). Each
    key is a row of two uint64 values.
    """

    def __init__(self, level_sizes: Sequence[int], words: np.ndarray):
        self.level_sizes = list(level_sizes)
        self.words = words
        self._set_before = sizes_to_bounds(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a minimal perfect hash from `keys`, which must be distinct."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys")
        levels = []
        while len(keys):
            size = 64 * (len(keys) * BITS_PER_KEY // 64 + 1)
            positions = _places(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.concatenate([np.empty(0, bool), *levels])
        return cls(
            list(map(len, levels)), np.packbits(bits, bitorder="little").view("<u8")
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (size, offset) in enumerate(
            zip(self.level_sizes, sizes_to_bounds(self.level_sizes))
        ):
            word_idx, bit_idx = np.divmod(
                offset + _places(keys[unresolved], level, size), 64
            )
            bit_mask = np.uint64(1) << bit_idx.astype(np.uint64)
            found = (self.words[word_idx] & bit_mask) != 0
            rank = self._set_before[word_idx] + np.bitwise_count(
                self.words[word_idx] & (bit_mask - 1)
            )
            slots[unresolved[found]] = rank[found]
            unresolved = unresolved[~found]
        return slots


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = _mix64(keys[:, 0] + _mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(size)).astype(np.int64)


def _mix64(words: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    words = (words ^ (words >> 30)) * 0xBF58476D1CE4E5B9
    words = (words ^ (words >> 27)) * 0x94D049BB133111EB
    return words ^ (words >> 31)
