"""Elias-Fano encoding of non-decreasing integer sequences, with vectorized lookups."""

from typing import NamedTuple

import numpy as np

_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1
_NTH_SET_BIT = np.argsort(-_BITS_OF_BYTE, axis=1, kind="stable").astype(np.uint8)
# A value's low bits must fit in one 8-byte read, regardless of their starting bit offset.
_MAX_LOW_BITS = 56


class EliasFano(NamedTuple):
    """Bit-packed low bits and unary-coded high bits, using 2 + log2(range / count) bits per value.

    Value `i` sets bit `i + 1 + (its high part)` of `highs`. `ones_before` counts the set bits
    before each word of `highs`. All four fields are flat arrays and can be memory-mapped.
    """

    low_bits: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        values = np.ascontiguousarray(values, "<i8")
        low_bits = min(
            max(0, (int(values[-1]) // len(values)).bit_length() - 1), _MAX_LOW_BITS
        )
        low_bytes = values.view(np.uint8).reshape(-1, 8)[:, : low_bits // 8 + 1]
        lows = np.unpackbits(low_bytes, axis=1, count=low_bits, bitorder="little")
        set_bits = (values >> low_bits) + np.arange(1, len(values) + 1)
        unary = np.zeros((set_bits[-1] // 64 + 2) * 64, bool)
        unary[set_bits] = True
        highs = np.packbits(unary, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(highs)
        return cls(
            np.array([low_bits]),
            np.pad(np.packbits(lows, bitorder="little"), (0, 8)),
            highs,
            np.cumsum(popcounts, dtype=np.uint32) - popcounts,
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at the given positions."""
        high = _select_set_bits(self.highs, self.ones_before, positions) - positions - 1
        return high << self.low_bits[0] | self._low(positions)

    def find(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Search `[start, end)` for each target and return its position, or -1 if not found.

        The unary part narrows the range to values that share the target's high bits. A binary
        search then compares the low bits.
        """
        zeros_before = 64 * np.arange(len(self.highs)) - self.ones_before
        high = np.minimum(targets >> self.low_bits[0], zeros_before[-1])
        low = targets & ((1 << self.low_bits[0]) - 1)
        inverted_highs = ~self.highs
        starts = np.maximum(
            starts, _select_set_bits(inverted_highs, zeros_before, high) - high
        )
        ends = np.minimum(
            ends, _select_set_bits(inverted_highs, zeros_before, high + 1) - high - 1
        )
        positions = np.full(len(targets), -1)
        active = np.arange(len(targets))
        while len(active := active[starts[active] < ends[active]]):
            middle = (starts[active] + ends[active]) >> 1
            diff = self._low(middle) - low[active]
            positions[active[diff == 0]] = middle[diff == 0]
            starts[active[diff <= 0]] = middle[diff <= 0] + 1
            ends[active[diff >= 0]] = middle[diff >= 0]
        return positions

    def _low(self, positions: np.ndarray) -> np.ndarray:
        words = np.ndarray(len(self.lows) - 7, "<i8", self.lows, strides=1)
        first_bit = positions * self.low_bits[0]
        return words[first_bit >> 3] >> (first_bit & 7) & ((1 << self.low_bits[0]) - 1)


def _select_set_bits(
    words: np.ndarray, ones_before: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the positions of the set bits with the given zero-based ranks."""
    word_idx = np.searchsorted(ones_before, ranks, side="right") - 1
    bits = words[word_idx]
    remaining = (ranks - ones_before[word_idx]).astype(np.uint8)
    shift = np.zeros(len(word_idx), np.uint8)
    for width in (32, 16, 8):
        popcount = np.bitwise_count(bits >> shift & np.uint64((1 << width) - 1))
        in_upper_half = remaining >= popcount
        remaining -= popcount * in_upper_half
        shift += np.uint8(width) * in_upper_half
    return (
        64 * word_idx
        + shift
        + _NTH_SET_BIT[(bits >> shift).astype(np.uint8), remaining]
    )
