"""Space cut into boxes that hold about equally many points, as a small sample of them tells."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Regions:
    """Halvings of space: ``side`` and ``value`` by node, and the box of every region."""

    halvings: int
    side: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def of(self, x: np.ndarray) -> np.ndarray:
        """The region that holds each point."""
        node = np.ones(len(x), np.int64)
        for _ in range(self.halvings):
            node = 2 * node + (x[np.arange(len(x)), self.side[node]] > self.value[node])
        return node - (1 << self.halvings)


def whole_space(halvings: int, dim: int) -> Regions:
    """Space before it is cut."""
    count = 1 << halvings
    return Regions(halvings, np.zeros(count, np.int64), np.full(count, np.inf), np.full((count, dim), -np.inf), np.full((count, dim), np.inf))


def cut_space(sample: np.ndarray, halvings: int) -> Regions:
    """Space halved again and again at the median of the widest side of the sampled points."""
    regions = whole_space(halvings, sample.shape[1])
    count = 1 << halvings
    parts = {1: sample}
    for node in range(1, count):
        x = parts.pop(node)
        span = count >> node.bit_length() - 1
        first = node * span - count
        side, value = 0, np.inf
        if len(x) > 1:
            side = int(np.argmax(x.max(axis=0) - x.min(axis=0)))
            own = x[:, side]
            value = np.partition(own, (len(own) - 1) // 2)[(len(own) - 1) // 2]
            if value == own.max():
                value = own[own < value].max(initial=-np.inf)
                value = value if value > -np.inf else np.inf
        regions.side[node], regions.value[node] = side, value
        regions.high[first : first + span // 2, side] = value
        regions.low[first + span // 2 : first + span, side] = value
        left = x[:, side] <= value
        parts[2 * node], parts[2 * node + 1] = x[left], x[~left]
    return regions
