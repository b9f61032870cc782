"""Mergeable summaries of the items that are frequent in a stream."""

from __future__ import annotations

import numpy as np


class MisraGries:
    """Counts weighted integers with at most `capacity` counters.

    A counter falls short of its item's true weight by `lost` at most, which is less than the whole weight divided by
    the capacity. An item heavier than that always has a counter.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.items, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.lost = 0

    def merge(self, items: np.ndarray, counts: np.ndarray) -> None:
        """Adds items with their weights, or the counters of another summary."""
        items, counts = np.concatenate([self.items, items]), np.concatenate([self.counts, counts])
        if not len(items):
            return
        order = np.argsort(items)
        items, counts = items[order], counts[order]
        first = np.flatnonzero(np.append(True, items[1:] != items[:-1]))
        items, counts = items[first], np.add.reduceat(counts, first)
        if len(items) > self.capacity:
            place = len(items) - self.capacity - 1
            cut = int(np.partition(counts, place)[place])
            self.lost += cut
            items, counts = items[counts > cut], counts[counts > cut] - cut
        self.items, self.counts = items, counts

    def at_least(self, weight: int) -> np.ndarray:
        """All items that may have this weight; none that has it is missing if it exceeds `lost`."""
        return self.items[self.counts + self.lost >= weight]
