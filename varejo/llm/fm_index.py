"""A full-text index over a sequence of symbols: suffix order, its Burrows-Wheeler
transform in a wavelet matrix, and sampled suffix positions.

Searches take all patterns of one length together, so each step is a few numpy
operations whatever the number of patterns.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:n - length] = rank[length:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        ranks = np.cumsum(np.append(0, np.diff(key[order]) > 0))
        rank = np.empty(n, np.int64)
        rank[order] = ranks
        length *= 2
        if ranks[-1] == n - 1:
            return order


class FMIndex:
    """Counts and locates patterns in ``symbols`` (1 or more; 0 is put at the end)."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_order(text)
        last = text[order - 1]
        self.size = len(text)
        self.bits = max(1, int(text.max()).bit_length())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.bits))])
        self.last = last
        self.levels: list[np.ndarray] = []
        for bit in range(self.bits - 1, -1, -1):
            ones = (last >> bit) & 1
            self.levels.append(np.concatenate([[0], np.cumsum(ones)]))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.sampled = order % SAMPLE_EVERY == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before its end."""
        starts = np.zeros_like(ends)
        for level, ones in enumerate(self.levels):
            up = (symbols >> (self.bits - 1 - level)) & 1 == 1
            zeros = self.size - ones[-1]
            starts = np.where(up, zeros + ones[starts], starts - ones[starts])
            ends = np.where(up, zeros + ones[ends], ends - ones[ends])
        return ends - starts

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the range of suffixes that begin with each pattern (row)."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size, np.int64)
        alive = patterns.max(axis=1) < len(self.before) - 1
        high[~alive] = 0
        alive = np.flatnonzero(alive)
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbols = patterns[alive, column]
            low[alive] = self.before[symbols] + self.rank(symbols, low[alive])
            high[alive] = self.before[symbols] + self.rank(symbols, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back through the text to a sampled one."""
        rows, found, steps = rows.copy(), np.zeros(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            hit = self.sampled[rows[left]]
            found[left[hit]] = self.samples[self.sample_rank[rows[left[hit]]]] + steps
            left = left[~hit]
            symbols = self.last[rows[left]]
            rows[left] = self.before[symbols] + self.rank(symbols, rows[left])
            steps += 1
        return found
