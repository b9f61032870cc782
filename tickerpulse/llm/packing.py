"""Best-fit-decreasing bin packing with the open bins in a balanced tree."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

from tickerpulse.llm.trees import Treap


def best_fit(sizes: Sequence[tuple[Hashable, int]], capacity: int) -> list[list[Hashable]]:
    """Packs items into as few bins of `capacity` as best-fit-decreasing finds; each item stays whole.

    Items go in by falling size, ties by name. Each enters the bin with the least room that still fits it. An item
    larger than the capacity gets a bin of its own.
    """
    bins: list[list[Hashable]] = []
    room = Treap()
    for name, size in sorted(sizes, key=lambda x: (-x[1], repr(x[0]))):
        found = room.at_least((size, -1))
        if found is None:
            bins.append([])
            left, k = capacity - size, len(bins) - 1
        else:
            room.remove(found)
            left, k = found[0] - size, found[1]
        bins[k].append(name)
        if left > 0:
            room.add((left, k))
    return bins


def even_bins(sizes: Sequence[tuple[Hashable, int]], count: int, tries: int = 14) -> list[list[Hashable]]:
    """Packs items into `count` bins of nearly equal size: looks for the smallest capacity that needs no more bins.

    An item above the mean of what is left gets a bin of its own first, so that it does not widen the others.
    """
    left = sorted(sizes, key=lambda x: (-x[1], repr(x[0])))
    alone = []
    total = sum(size for _, size in left)
    while left and len(alone) < count - 1 and left[0][1] * (count - len(alone)) > total:
        total -= left[0][1]
        alone.append([left.pop(0)[0]])
    rest = count - len(alone)
    low = max(-(-total // rest), left[0][1] if left else 0, 1)
    high = low + (left[0][1] if left else 0)
    best = best_fit(left, high)
    while len(best) > rest:
        high *= 2
        best = best_fit(left, high)
    for _ in range(tries):
        if low >= high:
            break
        middle = (low + high) // 2
        packed = best_fit(left, middle)
        if len(packed) <= rest:
            best, high = packed, middle
        else:
            low = middle + 1
    bins = alone + best
    return bins + [[] for _ in range(count - len(bins))]
