"""A wavelet matrix (Claude, Navarro and Ordóñez) with vectorized rank and select queries."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np

WORD_BITS = 64


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before_word = np.r_[
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        ]
        self.zeros = len(bits) - self._ones_before_word[-1]

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices, bit_offsets = np.divmod(positions, WORD_BITS)
        low_bits_mask = (np.uint64(1) << bit_offsets.astype(np.uint64)) - np.uint64(1)
        return self._ones_before_word[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletMatrix:
    """A sequence of symbols below 2 ** ``depth``, stored as one bit vector per bit level.

    Between levels, the symbols are stably partitioned so that those with a zero bit come first. A range of the
    sequence therefore narrows, level by level, to the range holding one symbol's occurrences within it.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self._rows = []
        for level in range(depth):
            is_set = symbols & (1 << level) != 0
            self._rows.append(RankBitVector(is_set))
            if level + 1 < depth:
                symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def count(
        self, symbols: Collection[int], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the occurrences of any of ``symbols`` in each range [start, end) by summing rank differences."""
        total = np.zeros(len(starts), np.int64)
        for symbol in symbols:
            bounds = np.stack([starts, ends])
            for level, bit_vector in enumerate(self._rows):
                ranks = bit_vector.ones_before(bounds)
                bounds = (
                    bit_vector.zeros + ranks if symbol >> level & 1 else bounds - ranks
                )
            total += bounds[1] - bounds[0]
        return total

    def select(
        self,
        symbols: Collection[int],
        starts: np.ndarray,
        ends: np.ndarray,
        skip: np.ndarray,
    ) -> np.ndarray:
        """Return each range's next position of any of ``symbols`` after ``skip`` occurrences, or its end if none."""
        low, high = starts, ends
        while (low < high).any():
            mid = (low + high + 1) // 2
            is_past_target = self.count(symbols, starts, mid) > skip
            low = np.where(is_past_target, low, mid)
            high = np.where(is_past_target, mid - 1, high)
        return low
