"""A trie packed into two arrays of integers."""

from __future__ import annotations

import numpy as np

#: Free slots tried for the children of a node before the search leaves them to single children.
TRIES = 64


class DoubleArrayTrie:
    """Trie over sequences of dense symbols (0, 1, ...), packed as BASE and CHECK.

    A node is a slot.  Its child by symbol ``c`` is slot ``base[node] + c``,
    if ``check`` there names the node.  The root is slot 0.  ``levels`` holds
    the slots of each depth.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Pack sequences ``symbols[start : start + length]``; those with a common prefix stand side by side."""
        self.base = np.zeros(1, np.int64)
        self.check = np.full(1, -2, np.int64)  # -1: free, -2: the root
        self._free = 1  # no slot before it is free
        self._sparse = 1  # where the search for several children begins
        self.levels = [np.zeros(1, np.int64)]
        node = np.zeros(len(starts), np.int64)
        alive = np.flatnonzero(lengths > 0)
        depth = 0
        while len(alive):
            parent, symbol = node[alive], symbols[starts[alive] + depth]
            new = np.ones(len(alive), bool)
            new[1:] = (parent[1:] != parent[:-1]) | (symbol[1:] != symbol[:-1])
            slots = self._place(parent[new], symbol[new])
            self.levels.append(slots)
            node[alive] = slots[np.cumsum(new) - 1]
            depth += 1
            alive = alive[lengths[alive] > depth]

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _free_slots(self, count: int, start: int) -> np.ndarray:
        """The first free slots from ``start`` on, in order."""
        width = 2 * count + 256
        while True:
            self._grow(start + width)
            free = start + np.flatnonzero(self.check[start : start + width] == -1)
            if len(free) >= count:
                return free[:count]
            width *= 2

    def _fit(self, symbol: np.ndarray) -> np.ndarray:
        """Free slots for all children of one node."""
        low, high = int(symbol.min()), int(symbol.max())
        while True:
            tried = self._free_slots(TRIES, self._sparse)
            self._grow(int(tried[-1]) + high - low + 1)
            for slot in tried:
                if (self.check[slot - low + symbol] == -1).all():
                    return slot - low + symbol
            self._sparse = int(tried[-1]) + 1

    def _place(self, parent: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Slots for new children; those of one parent stand side by side in the arguments."""
        first = np.flatnonzero(np.r_[True, parent[1:] != parent[:-1]])
        size = np.diff(np.r_[first, len(parent)])
        slots = np.empty(len(parent), np.int64)
        for start, end in zip(first[size > 1], (first + size)[size > 1], strict=True):
            slots[start:end] = self._fit(symbol[start:end])
            self._take(parent[start:end], symbol[start:end], slots[start:end])
        single = first[size == 1]
        if len(single):
            slots[single] = self._free_slots(len(single), self._free)
            self._free = int(slots[single][-1]) + 1
            self._take(parent[single], symbol[single], slots[single])
        return slots

    def _take(self, parent: np.ndarray, symbol: np.ndarray, slots: np.ndarray) -> None:
        self.check[slots] = parent
        self.base[parent] = slots - symbol

    def step(self, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Children of nodes by a symbol each; -1 where there is none."""
        slot = self.base[node] + symbol
        inside = (slot >= 0) & (slot < len(self.check))
        slot = np.where(inside, slot, 0)
        return np.where(inside & (self.check[slot] == node), slot, -1)
