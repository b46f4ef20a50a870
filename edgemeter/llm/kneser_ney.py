"""Interpolated modified Kneser-Ney estimates over packed n-grams.

An n-gram is one unsigned 64-bit key: its tokens' numbers side by side, the
last token lowest. So the context of a key is the key shifted right by one
token, its shorter form (without the first token) is the key masked, and a
sorted key array holds the n-grams of one context next to each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """What is taken from n-grams seen once, twice, and three or more times.

    ``count_of_counts`` holds how many n-grams were seen 1, 2, 3 and 4 times.
    Where one of these is zero, as in tiny corpora, the usual formula has no
    value and fixed discounts (0.5, 1, 1.5) stand in.
    """
    n1, n2, n3, n4 = (float(x) for x in count_of_counts)
    if min(n1, n2, n3, n4) <= 0:
        return np.array([0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    found = np.array([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0.05, 0.1, 0.15], [0.95, 1.9, 2.85])


def count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


def merge_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


@dataclass
class Level:
    """One n-gram length: own share of each n-gram, and what each context leaves to shorter ones."""

    keys: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray

    def look_up(self, keys: np.ndarray, token_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """(own share, rest) of each key: (0, 1) where the context is unknown."""
        return (
            find(self.keys, self.share, keys, 0.0),
            find(self.contexts, self.rest, keys >> np.uint64(token_bits), 1.0),
        )


def find(known: np.ndarray, values: np.ndarray, keys: np.ndarray, missing: float) -> np.ndarray:
    """``values`` at ``keys`` in the sorted array ``known``; ``missing`` where a key is absent."""
    if not len(known):
        return np.full(len(keys), missing)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], missing).astype(np.float64)


def level(keys: np.ndarray, counts: np.ndarray, taken: np.ndarray, token_bits: int) -> Level:
    """Estimates of one length from sorted keys, their counts and the discounts.

    All n-grams of a context must be present.
    """
    if not len(keys):
        none = np.zeros(0, np.float32)
        return Level(keys, none, keys, none)
    context = keys >> np.uint64(token_bits)
    first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
    total = np.add.reduceat(counts.astype(np.float64), first)
    off = taken[np.minimum(counts, 3).astype(np.int64) - 1]
    sizes = np.diff(np.append(first, len(keys)))
    return Level(
        keys=keys,
        share=((counts - off) / np.repeat(total, sizes)).astype(np.float32),
        contexts=context[first],
        rest=(np.add.reduceat(off, first) / total).astype(np.float32),
    )


def fit_levels(keys: np.ndarray, counts: np.ndarray, order: int, token_bits: int) -> list[Level]:
    """All lengths from ``order`` down to 1, from the counts of the longest n-grams.

    A shorter n-gram counts once for each different token found before it.
    """
    levels = []
    for n in range(order, 0, -1):
        levels.append(level(keys, counts, discounts(count_of_counts(counts)), token_bits))
        mask = np.uint64((1 << (token_bits * (n - 1))) - 1)
        keys, counts = np.unique(keys & mask, return_counts=True)
    return levels


def probabilities(levels: list[Level], keys: np.ndarray, token_bits: int, floor: float) -> np.ndarray:
    """Probability of each longest n-gram's last token; ``floor`` is the share of any token at all."""
    order = len(levels)
    p = np.full(len(keys), floor)
    for n in range(1, order + 1):
        part = keys & np.uint64((1 << (token_bits * n)) - 1)
        share, rest = levels[order - n].look_up(part, token_bits)
        p = share + rest * p
    return p
