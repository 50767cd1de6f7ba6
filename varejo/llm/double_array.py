"""A trie in two arrays.

A node is a slot. Its child by code c is slot BASE[node] + c, if CHECK of that slot is the
node; CHECK thereby also names every node's parent. Nodes are packed one level at a time.
"""

from __future__ import annotations

import numpy as np

ROOT = 0
FREE = -1
#: Places tried for a node's children before they go behind all others.
TRIES = 32


class DoubleArray:
    def __init__(self) -> None:
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, FREE, np.int64)
        self.check[ROOT] = ROOT
        self.first_free = self.end = 1

    def grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, FREE, np.int64))

    def free_slots(self, n: int) -> np.ndarray:
        """The first n free slots."""
        window = 2 * n + 1024
        while True:
            self.grow(self.first_free + window)
            found = np.flatnonzero(self.check[self.first_free:self.first_free + window] == FREE)[:n]
            if len(found) == n:
                return found + self.first_free
            window *= 2

    def take(self, slots: np.ndarray, parents: np.ndarray | int) -> None:
        self.check[slots] = parents
        self.end = max(self.end, int(slots[-1]) + 1)

    def add_level(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Give every (parent, code) a slot. Pairs are distinct, those of a parent stand
        together, and no parent has children yet."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(starts, len(parents)))
        for start, count in zip(starts[counts > 1].tolist(), counts[counts > 1].tolist(), strict=True):
            self.place_siblings(int(parents[start]), np.sort(codes[start:start + count]))
        single = starts[counts == 1]
        if len(single):
            slots = self.free_slots(len(single))
            self.base[parents[single]] = slots - codes[single]
            self.take(slots, parents[single])
            self.first_free = int(slots[-1]) + 1
        return self.base[parents] + codes

    def place_siblings(self, parent: int, codes: np.ndarray) -> None:
        offsets = codes - codes[0]
        for start in (*self.free_slots(TRIES).tolist(), None):
            slots = offsets + (self.end if start is None else start)
            self.grow(int(slots[-1]) + 1)
            if (self.check[slots] == FREE).all():
                break
        self.base[parent] = slots[0] - codes[0]
        self.take(slots, parent)
