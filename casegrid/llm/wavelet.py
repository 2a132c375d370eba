"""A wavelet matrix: a sequence of numbers as bit planes that answer access, count and search.

Plane k holds the k-th highest bit of every number, in an order in which the numbers with a 0 in
the plane before come first. Counting the ones before a position leads from plane to plane.
"""

from __future__ import annotations

import numpy as np


class BitPlane:
    """Bits with the number of ones before every 64th."""

    def __init__(self, packed: np.ndarray, size: int):
        self.packed, self.size = packed, size
        self.words = np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size, bitorder="little").astype(bool)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)


class WaveletMatrix:
    def __init__(self, planes: list[BitPlane], size: int):
        self.planes, self.size = planes, size
        self.zeros = [size - int(p.before[-1]) for p in planes]

    @classmethod
    def of(cls, values: np.ndarray, bits: int | None = None) -> WaveletMatrix:
        """The matrix of non-negative integers; ``bits`` defaults to what the largest needs."""
        bits = bits or max(int(values.max(initial=0)).bit_length(), 1)
        planes, row = [], values.astype(np.min_scalar_type((1 << bits) - 1))
        for k in reversed(range(bits)):
            ones = (row >> k & 1).astype(bool)
            planes.append(BitPlane(np.packbits(ones, bitorder="little"), len(values)))
            row = np.concatenate([row[~ones], row[ones]])
        return cls(planes, len(values))

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for k, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones, above = plane.bits(), np.empty_like(values)
            above[~ones] = values[:zeros]
            above[ones] = values[zeros:] | (1 << k)
            values = above
        return values.astype(np.int64)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The numbers at these positions."""
        at, values = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for plane, zeros in zip(self.planes, self.zeros):
            bit, ones = plane[at].astype(np.int64), plane.ones(at)
            at = np.where(bit, zeros + ones, at - ones)
            values = values << 1 | bit
        return values

    def narrow(self, value: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the occurrences of each value in ``low..high`` lie in the order after the last plane."""
        top = len(self.planes) - 1
        for k, (plane, zeros) in enumerate(zip(self.planes, self.zeros)):
            bit = value >> (top - k) & 1
            a, b = plane.ones(low), plane.ones(high)
            low, high = np.where(bit, zeros + a, low - a), np.where(bit, zeros + b, high - b)
        return low, high

    def count(self, value: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Occurrences of each value at positions ``low`` to ``high`` - 1."""
        a, b = self.narrow(value, low, high)
        return b - a

    def positions(self, value: int) -> np.ndarray:
        """All positions of a value, in order."""
        low, high = self.narrow(np.array([value]), np.array([0]), np.array([self.size]))
        at = np.arange(low[0], high[0])
        for k, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = plane.bits()
            at = np.flatnonzero(ones)[at - zeros] if value >> k & 1 else np.flatnonzero(~ones)[at]
        return at
