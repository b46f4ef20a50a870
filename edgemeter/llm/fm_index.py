"""An FM-index over integer sequences: backward search on a wavelet matrix.

The index holds many short sequences. It tells, for every place of a query, how
long a stretch beginning there also occurs in the index (the matching statistics),
without looking at the sequences again.
"""

from __future__ import annotations

import numpy as np


class BitRows:
    """Bits packed into 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros(len(bits) // 64 + 1, np.uint64)
        raw = np.packbits(bits, bitorder="little")
        packed.view(np.uint8)[: len(raw)] = raw
        self._words = packed
        ones = np.bitwise_count(packed)
        self._before = np.cumsum(ones, dtype=np.int64) - ones

    def ones(self, at: np.ndarray) -> np.ndarray:
        """The number of ones before each place."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & below)


class WaveletMatrix:
    """Counts a symbol before a place, in a step per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self._levels = []
        for bit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self._levels.append((bit, BitRows(ones), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self._starts = np.zeros(n_symbols, np.int64)
        self._starts = self.count(np.arange(n_symbols), self._starts)

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place."""
        start = self._starts[symbol]
        for bit, ones, zeros in self._levels:
            before = ones.ones(at)
            at = np.where(symbol >> bit & 1, zeros + before, at - before)
        return at - start


def _sorted_suffixes(text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``longest`` symbols, and what neighbours have in common.

    Prefix doubling: each round sorts by twice as many symbols as the round before.
    """
    n = len(text)
    ranks = [text]
    width = 1
    while True:
        behind = np.zeros(n, np.int64)
        behind[: n - width] = ranks[-1][width:] + 1
        key = ranks[-1] * (n + 1) + behind
        order = np.argsort(key)
        width *= 2
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.concatenate([[False], key[order[1:]] != key[order[:-1]]]))
        if width > longest:
            break
        ranks.append(new)
    # The common length is put together from the widths of the rounds, largest first.
    common = np.zeros(n, np.int64)
    a, b = order[1:].copy(), order[:-1].copy()
    for level in range(len(ranks) - 1, -1, -1):
        for _ in range(2 if level == len(ranks) - 1 else 1):
            inside = (a < n) & (b < n)
            same = inside.copy()
            same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
            common[1:][same] += 1 << level
            a[same] += 1 << level
            b[same] += 1 << level
    return order, common


class FMIndex:
    """Sequences of positive integers, each with a weight: how often it counts."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> None:
        self._alphabet, symbols = np.unique(values, return_inverse=True)
        ends = np.cumsum(lengths + 1) - 1
        n = len(values) + len(lengths)
        text = np.zeros(n, np.int64)  # 0 stands behind each sequence
        inside = np.ones(n, bool)
        inside[ends] = False
        text[inside] = symbols + 1
        order, common = _sorted_suffixes(text, int(lengths.max(initial=0)) + 1)
        to_end = np.repeat(ends, lengths + 1) - np.arange(n)
        self._n = n
        self._common = np.append(np.minimum(common, to_end[order]), -1)
        self._common[0] = -1
        self._first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self._before = WaveletMatrix(text[order - 1], len(self._alphabet) + 1)
        weight = np.repeat(weights, lengths + 1)
        self._weight = np.concatenate([[0], np.cumsum(weight[order])])
        self._smaller_before, self._smaller_behind = self._smaller_neighbours()

    def _smaller_neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """For each suffix, the nearest ones on both sides that have less in common with their neighbour."""
        before, behind = np.zeros(self._n + 1, np.int64), np.full(self._n + 1, self._n)
        for value in range(1, int(self._common.max()) + 1):
            at = np.flatnonzero(self._common == value)
            if len(at):
                smaller = np.flatnonzero(self._common < value)
                place = np.searchsorted(smaller, at)
                before[at], behind[at] = smaller[place - 1], smaller[place]
        return before, behind

    def matching_statistics(self, values: np.ndarray, lengths: np.ndarray, least_weight: int) -> np.ndarray:
        """For each place of each query, the length of the longest stretch from there that is in the index.

        Only stretches whose occurrences weigh ``least_weight`` or more count. All
        queries are read at once, from their ends: a stretch grows to the left by
        backward search, and loses its right end where it cannot.
        """
        found = np.zeros(len(values), np.int64)
        place = np.minimum(np.searchsorted(self._alphabet, values), len(self._alphabet) - 1)
        symbols = np.where(self._alphabet[place] == values, place + 1, 0)
        first = np.cumsum(lengths) - lengths
        at = first + lengths - 1
        low, high, size = np.zeros_like(at), np.full_like(at, self._n), np.zeros_like(at)
        going = at >= first
        while going.any():
            first, at, low, high, size = (x[going] for x in (first, at, low, high, size))
            symbol = symbols[at]
            both = self._before.count(np.tile(symbol, 2), np.concatenate([low, high])) + np.tile(self._first[symbol], 2)
            new_low, new_high = both[: len(at)], both[len(at) :]
            grows = (symbol > 0) & (self._weight[new_high] - self._weight[new_low] >= least_weight)
            # Where it can't grow, the stretch gives up as much of its right end as makes it more frequent.
            left = np.maximum(self._common[low], self._common[high])
            root = left <= 0
            wider_low = np.where(root, 0, np.where(self._common[low] == left, self._smaller_before[low], low))
            wider_high = np.where(root, self._n, np.where(self._common[high] == left, self._smaller_behind[high], high))
            moves = grows | (size == 0)
            found[at[grows]] = size[grows] + 1
            size = np.where(grows, size + 1, np.where(root, 0, left))
            low, high = np.where(grows, new_low, wider_low), np.where(grows, new_high, wider_high)
            at = at - moves
            going = at >= first
        return found
