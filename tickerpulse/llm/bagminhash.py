"""Signatures of multisets whose share of equal positions estimates the weighted Jaccard similarity.

Every element spreads random points over time, over the signature's positions and over a weight axis. The axis is cut
into ranges that double in length (0 to 1, 1 to 2, 2 to 4, ...), each with a Poisson process of its own. An element
that occurs w times owns the points below w. A position keeps the earliest point of all elements, so two multisets
agree there with a probability of exactly their weighted Jaccard similarity. Points come in order of time, and an
element stops at the first one that is later than all positions hold.
"""

from __future__ import annotations

import numpy as np

from tickerpulse.llm.arrays import mix


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers above 0 and below 1 from the upper 53 bits."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def multisets(elements: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct elements of each row in order, how often they occur there, and the row's bounds in them."""
    n = len(bounds) - 1
    row = np.repeat(np.arange(n), np.diff(bounds))
    order = np.lexsort((elements, row))
    elements, row = elements[order], row[order]
    new = np.flatnonzero(np.append(True, (elements[1:] != elements[:-1]) | (row[1:] != row[:-1]))[:len(elements)])
    counts = np.diff(np.append(new, len(elements)))
    return elements[new], counts, np.searchsorted(row[new], np.arange(n + 1))


def signatures(elements: np.ndarray, counts: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One row of `size` 64-bit values for each multiset; an empty multiset has zeros."""
    n = len(bounds) - 1
    row = np.repeat(np.arange(n), np.diff(bounds))
    # One process for each element and each range of the weight axis that it reaches.
    levels = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1
    at = np.repeat(np.arange(len(elements)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    length = np.where(level > 0, low, 1.0)
    weight = counts[at].astype(np.float64)
    seed = mix(elements[at] + mix(level.astype(np.uint64) + np.uint64(1)))
    row = row[at]
    time = np.zeros(len(at))
    earliest = np.full(n * size, np.inf)
    winner = np.zeros(n * size, np.uint64)
    step, chunk = 0, 1
    while len(seed):
        steps = np.arange(step + 1, step + chunk + 1, dtype=np.uint64)
        bits = mix(seed[:, None] + steps * np.uint64(0xD1342543DE82EF95))
        times = time[:, None] + np.cumsum(-np.log(_uniform(bits)), axis=1) / length[:, None]
        more = mix(bits + np.uint64(1))
        place = (more % np.uint64(size)).astype(np.int64) + row[:, None] * size
        height = low[:, None] + _uniform(mix(more)) * length[:, None]
        own = (height < weight[:, None]) & (times < earliest[place])
        t, p, b = times[own], place[own], bits[own]
        np.minimum.at(earliest, p, t)
        won = earliest[p] == t
        winner[p[won]] = b[won]
        time = times[:, -1]
        going = time < earliest.reshape(n, size).max(axis=1)[row]
        seed, row, time, low, length, weight = (x[going] for x in (seed, row, time, low, length, weight))
        step, chunk = step + chunk, min(2 * chunk, 64)
    return winner.reshape(n, size)
