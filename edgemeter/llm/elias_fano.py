"""Elias-Fano coding of ascending numbers, with random access.

``n`` numbers up to ``u`` take about ``2 + log2(u / n)`` bits each: the low bits
lie side by side, the high bits are a bit string in which the i-th one stands at
``high(i) + i``. A count of ones before every 512 bits lets ``select`` find it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BLOCK = 64  # bytes


@dataclass
class EliasFano:
    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values``: ascending, from 0, repeats allowed."""
        values = values.astype(np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        size = -(-(int(positions[-1]) + 1 if n else 0) // (8 * _BLOCK)) * _BLOCK
        high = np.zeros(size, np.uint8)
        np.bitwise_or.at(high, positions >> 3, (1 << (positions & 7)).astype(np.uint8))
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        return cls(n, low_bits, low, high, _ones_before(high))

    def select(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given positions."""
        index = np.asarray(index, dtype=np.int64)
        if not len(index):
            return np.zeros(0, np.int64)
        block = np.searchsorted(self.ones_before, index, "right") - 1
        bits = np.unpackbits(self.high.reshape(-1, _BLOCK)[block], axis=1, bitorder="little")
        wanted = index - self.ones_before[block] + 1
        inside = np.argmax(np.cumsum(bits, axis=1, dtype=np.int16) == wanted[:, None], axis=1)
        high = block * (8 * _BLOCK) + inside - index
        if not self.low_bits:
            return high
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.low[at >> 3].astype(np.int64) >> (at & 7)) & 1
        return (high << self.low_bits) + (low << np.arange(self.low_bits)).sum(axis=1)

    def parts(self) -> list[np.ndarray]:
        """Header and bit strings, for a file."""
        return [np.array([self.count, self.low_bits, len(self.low), len(self.high)], "<i8"), self.low, self.high]

    @classmethod
    def read(cls, data: np.ndarray) -> tuple[EliasFano, int]:
        """What ``parts`` wrote at the start of ``data``, and its length in bytes."""
        count, low_bits, low, high = (int(x) for x in data[:32].view("<i8"))
        bits = data[32 + low : 32 + low + high]
        return cls(count, low_bits, data[32 : 32 + low], bits, _ones_before(bits)), 32 + low + high


def _ones_before(high: np.ndarray) -> np.ndarray:
    ones = np.bitwise_count(high.reshape(-1, _BLOCK)).sum(axis=1, dtype=np.int64)
    return (np.cumsum(ones) - ones).astype(np.uint32 if len(high) < 1 << 29 else np.int64)
