"""Trees over sets of tokens that rule out groups of sets which cannot overlap enough.

A set is known by its size and a bitmap of its hashed tokens. A node of the tree covers sets that lie side by side and
holds their combined bitmap and their range of sizes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Bits of a set's bitmap, and sets under one leaf.
BITS, LEAF = 2048, 16


def bitmaps(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bitmap of each row's tokens, as 64-bit words."""
    bits = np.zeros((len(bounds) - 1, BITS), bool)
    bits[np.repeat(np.arange(len(bits)), np.diff(bounds)), (tokens % np.uint64(BITS)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _ones(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x).sum(axis=-1, dtype=np.int64)


class SignatureTree:
    """Finds the pairs among `sizes` and `maps` whose Jaccard similarity may be percent / 100 or more."""

    def __init__(self, sizes: np.ndarray, maps: np.ndarray, percent: int) -> None:
        # Sets of like sizes and like bitmaps lie together.
        self.order = np.lexsort((*maps[:, :4].T, sizes))
        self.sizes, self.maps, self.percent = sizes[self.order], maps[self.order], percent
        leaves = -(-len(sizes) // LEAF)
        starts = np.arange(leaves) * LEAF
        # How many tokens more than bits a set of the node has at most: these may be shared without a bit of their own.
        spare = np.maximum.reduceat(self.sizes - _ones(self.maps), starts)
        level = (np.bitwise_or.reduceat(self.maps, starts), np.minimum.reduceat(self.sizes, starts),
                 np.maximum.reduceat(self.sizes, starts), spare)
        self.levels = [level]
        while len(level[0]) > 1:
            starts = np.arange(0, len(level[0]), 2)
            level = tuple(f.reduceat(x, starts) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), level, strict=True))
            self.levels.append(level)

    def _enough(self, overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Whether an overlap gives the similarity where two sizes add up to `total`."""
        return overlap * (100 + self.percent) >= self.percent * total

    def leaf_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of leaves, the first at or before the second, that may hold a similar pair."""
        a = b = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            maps, low, high, spare = self.levels[depth]
            kept = np.zeros(len(a), bool)
            for first in range(0, len(a), 1 << 14):
                x, y = a[first:first + (1 << 14)], b[first:first + (1 << 14)]
                shared = _ones(maps[x] & maps[y]) + np.minimum(spare[x], spare[y])
                most = np.minimum(shared, np.minimum(high[x], high[y]))
                kept[first:first + (1 << 14)] = self._enough(most, low[x] + low[y])
            a, b = a[kept], b[kept]
            if depth:
                n = len(self.levels[depth - 1][0])
                a, b = (np.concatenate(x) for x in zip(*[(2 * a + i, 2 * b + j) for i in (0, 1) for j in (0, 1)], strict=True))
                inside = (a <= b) & (b < n)
                a, b = a[inside], b[inside]
        order = np.lexsort((b, a))
        return a[order], b[order]

    def links(self, accept: Callable[[int, np.ndarray], np.ndarray] | None = None) -> list[tuple[int, int]]:
        """Links that connect whatever similar pairs connect, at most one fewer than there are sets.

        accept(i, others) tells which of the others are truly similar to set i; without it, the bitmaps decide. Sets that
        are connected already are not compared.
        """
        n = len(self.sizes)
        label, found, left = np.arange(n), [], n
        a, b = self.leaf_pairs()
        bounds = np.searchsorted(a, np.arange(-(-n // LEAF) + 1))
        for i in range(n):
            leaves = b[bounds[i // LEAF]:bounds[i // LEAF + 1]]
            near = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
            near = near[(near > i) & (near < n)]
            near = near[label[near] != label[i]]
            if not len(near):
                continue
            both = _ones(self.maps[near] & self.maps[i])
            own, other = self.sizes[i] - _ones(self.maps[i]), self.sizes[near] - _ones(self.maps[near])
            near = near[self._enough(both + np.minimum(own, other), self.sizes[i] + self.sizes[near])]
            if accept and len(near):
                near = near[accept(int(self.order[i]), self.order[near])]
            if len(near):
                labels, first = np.unique(label[near], return_index=True)
                found += [(int(self.order[i]), int(self.order[near[k]])) for k in first]
                label[np.isin(label, labels)] = label[i]
                left -= len(labels)
                if left == 1:
                    break
        return found
