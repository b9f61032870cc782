"""Word hashes of Arrow text columns, computed on whole byte buffers instead of word by word.

A word is a run of bytes other than space and the control characters 9 to 13. Folded words hold letters, digits
and non-ASCII characters only, with A to Z in lower case. A word's 64-bit hash depends on its bytes alone, so it is
the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multiplier of the rolling hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes of text hashed at a time; a longer text is hashed alone.
SLICE_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, *range(9, 14)]] = True
#: Bytes of folded words: all but ASCII letters, digits and bytes of longer characters separate them.
_FOLDED_SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FOLD = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (the finaliser of splitmix64); equal inputs give equal outputs."""
    x = np.asarray(x, np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
        with np.errstate(over="ignore"):
            np.multiply.accumulate(out, out=out)
    return out


_cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse; one pair of tables per process serves every usual slice."""
    if n > 2 * SLICE_BYTES:
        return _powers(_BASE, n), _powers(_INVERSE, n)
    if 0 not in _cache or len(_cache[0][0]) < n:
        _cache[0] = _powers(_BASE, 2 * SLICE_BYTES), _powers(_INVERSE, 2 * SLICE_BYTES)
    return _cache[0]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the bounds of its rows in them; a null text is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts have SLICE_BYTES together at most, or hold one longer text."""
    _, bounds = text_buffer(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A to Z in lower case and all others as they are."""
    return _FOLD[data]


def run_hashes(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all runs of bytes that are `inside`, with the first and last place of each; no run leaves its row."""
    first = np.empty(len(data) + 1, bool)
    first[0], first[-1] = True, True
    np.logical_not(inside[:-1], out=first[1:-1])
    first[bounds] = True
    starts = np.flatnonzero(first[:-1] & inside)
    ends = np.flatnonzero(inside & np.append(first[1:-1] | ~inside[1:], True))
    power, inverse = _power_tables(len(data))
    with np.errstate(over="ignore"):
        total = _BYTE_VALUE[data]
        total *= power[:len(data)]
        np.add.accumulate(total, out=total)
        before = np.where(starts > 0, total[starts - 1], np.uint64(0))
        return mix((total[ends] - before) * inverse[starts]), starts, ends


def word_hashes(texts: pa.Array, folded: bool = False, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in reading order, and each row's bounds in them; with `lower`, A to Z count as a to z."""
    data, bounds = text_buffer(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~(_FOLDED_SEPARATOR if folded else _SEPARATOR)[data]
    hashes, starts, _ = run_hashes(lower_bytes(data) if folded or lower else data, bounds, inside)
    return hashes, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of `size` words, and each row's bounds in them.

    A row of fewer words has one shingle, of all its words; a row without words has none.
    """
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n)]).astype(np.int64)
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], n)
    end = np.repeat(bounds[1:], n)
    total = np.zeros(len(at), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            here = at + k
            word = words[np.minimum(here, len(words) - 1)] if len(words) else total
            total = total * np.uint64(_BASE) + np.where(here < end, word, np.uint64(k + 1))
    return mix(total), out_bounds
