"""Elias-Fano encoding of sorted integers, with vectorised queries on the encoded data.

Each value's low bits are stored verbatim. Its high bits are stored in unary: the value at index
``i`` sets bit ``high + i``. This takes about ``2 + log2(universe / count)`` bits per value.
"""

from __future__ import annotations

import numpy as np

from fundloom.llm.arrays import lengths_to_offsets

# Lookup table for the position of the k-th set bit in a byte.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable"
).ravel()
_HEAD_WORDS = 3


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-negative, non-decreasing values as 64-bit words.

    The layout is a header (count, low-bit width, number of high words), the high bits, a 32-bit
    rank index (the number of set bits before each high word), and the low bits.
    """
    count = len(values)
    max_value = int(values.max(initial=0))
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    unary = np.zeros(((max_value >> width) + count) // 128 * 128 + 128, bool)
    unary[(values >> width) + np.arange(count)] = True
    high = np.packbits(unary, bitorder="little").view(np.uint64)
    ranks = (
        lengths_to_offsets(np.bitwise_count(high))[:-1]
        .astype(np.uint32)
        .view(np.uint64)
    )
    low_bits = np.zeros(count * width // 64 * 64 + 128, bool)
    for bit in range(width):
        low_bits[bit : count * width : width] = values >> bit & 1
    low = np.packbits(low_bits, bitorder="little").view(np.uint64)
    return np.concatenate(
        [np.array([count, width, len(high)], np.uint64), high, ranks, low]
    )


class EliasFano:
    """A view over the words returned by ``encode``, which may be memory-mapped."""

    def __init__(self, words: np.ndarray) -> None:
        self._count, self._width, high_size = words[:_HEAD_WORDS].tolist()
        self._high, ranks, low = np.split(
            words[_HEAD_WORDS:], [high_size, high_size + high_size // 2]
        )
        self._ranks = ranks.view(np.uint32)
        self._low = np.ndarray(low.nbytes - 7, "<i8", low, strides=(1,))

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        highs = self._select(positions, self._ranks, ones=True) - positions
        return highs << self._width | self._lows(positions)

    def successor(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the first position in each range with a value >= its target, or the range's end.

        Selecting zeros in the high bits locates the values that share the target's high part. A
        binary search on their low bits then finds the position.
        """
        zero_ranks = 64 * np.arange(len(self._high), dtype=np.uint32) - self._ranks
        max_zero_rank = 64 * len(self._high) - self._count - 1

        def find_bucket_starts(highs: np.ndarray) -> np.ndarray:
            ranks = np.clip(highs - 1, 0, max_zero_rank)
            positions = np.where(
                highs > 0, self._select(ranks, zero_ranks, ones=False) - ranks, 0
            )
            return np.clip(positions, starts, ends)

        highs = targets >> self._width
        lows = targets & ((1 << self._width) - 1)
        lower = find_bucket_starts(highs)
        upper = find_bucket_starts(highs + 1)
        active = np.flatnonzero(lower < upper)
        while len(active):
            middle = (lower[active] + upper[active]) >> 1
            below_target = self._lows(middle) < lows[active]
            lower[active[below_target]] = middle[below_target] + 1
            upper[active[~below_target]] = middle[~below_target]
            active = active[lower[active] < upper[active]]
        return lower

    def _lows(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return self._low[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    def _select(
        self, target_ranks: np.ndarray, ranks: np.ndarray, ones: bool
    ) -> np.ndarray:
        """Return the positions in the high bits of the ones (or zeros) with the target ranks."""
        word_indices = (
            np.searchsorted(ranks, target_ranks.astype(np.uint32), "right") - 1
        )
        remaining = target_ranks - ranks[word_indices]
        positions = word_indices * 64
        bits = self._high[word_indices] if ones else ~self._high[word_indices]
        for half_width in (32, 16, 8):
            lower_count = np.bitwise_count(bits & np.uint64((1 << half_width) - 1))
            skip = remaining >= lower_count
            remaining -= lower_count * skip
            positions += skip * np.uint8(half_width)
            bits >>= skip * np.uint8(half_width)
        return (
            positions
            + _SET_BITS[(bits & np.uint64(255)).astype(np.int64) * 8 + remaining]
        )
