"""A balanced search tree of distinct keys."""

from __future__ import annotations

import random
from typing import Any


class Treap:
    """Keeps keys in order; random priorities keep its depth near the logarithm of their number."""

    def __init__(self) -> None:
        self.root: list | None = None  # [key, priority, left, right]
        self.priority = random.Random(1).random

    def add(self, key: Any) -> None:
        low, high = self._split(self.root, key)
        self.root = self._join(self._join(low, [key, self.priority(), None, None]), high)

    def remove(self, key: Any) -> None:
        """Removes a key that is in the tree."""
        parent, side, node = None, 0, self.root
        while node[0] != key:
            parent, side = node, 2 if key < node[0] else 3
            node = node[side]
        below = self._join(node[2], node[3])
        if parent is None:
            self.root = below
        else:
            parent[side] = below

    def at_least(self, key: Any) -> Any:
        """The smallest key that is not below the given one, or None."""
        found, node = None, self.root
        while node:
            if node[0] >= key:
                found, node = node[0], node[2]
            else:
                node = node[3]
        return found

    def _split(self, node: list | None, key: Any) -> tuple[list | None, list | None]:
        if not node:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _join(self, low: list | None, high: list | None) -> list | None:
        if not low or not high:
            return low or high
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high
