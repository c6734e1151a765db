"""A minimal perfect hash function using about 3.3 bits per key.

Each level is a bit array. A key that hashes to a position without a collision sets that bit, and
colliding keys move to the next level. A key's slot is its rank, the number of set bits before its
own (Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

from __future__ import annotations

import numpy as np

from tillstream.llm.batches import lengths_to_offsets
from tillstream.llm.words import mix64

_KEYS_PER_WORD = 32


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] + mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(64 * num_words)).astype(np.int64)


class PerfectHash:
    """Maps n distinct keys, each a row of two uint64 values, to slots 0 to n - 1."""

    def __init__(self, level_words: list[int], bits: np.ndarray):
        self.level_words = level_words
        self.bits = bits
        self._set_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            num_words = -(-len(keys) // _KEYS_PER_WORD)
            positions = _bit_positions(keys, len(levels), num_words)
            has_single_key = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").tobytes())
            keys = keys[~has_single_key[positions]]
        return cls(
            [len(level) // 8 for level in levels],
            np.frombuffer(b"".join(levels), "<u8"),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending_idx = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self.level_words):
            positions = _bit_positions(keys[pending_idx], level, num_words)
            word_idx = word_offset + positions // 64
            bit_mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            is_set = (self.bits[word_idx] & bit_mask) != 0
            rank = self._set_before[word_idx] + np.bitwise_count(
                self.bits[word_idx] & (bit_mask - np.uint64(1))
            )
            slots[pending_idx[is_set]] = rank[is_set]
            pending_idx = pending_idx[~is_set]
            word_offset += num_words
        return slots
