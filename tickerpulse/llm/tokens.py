"""Byte-level BPE encoding and decoding with a given table of merge ranks.

A text is cut into pre-tokens. A minimal perfect hash finds those that are vocabulary entries as a whole. The others
are merged pair by pair, lowest rank first, with a heap over a linked list of byte runs, so that even one very long
pre-token takes n log n steps.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.arrays import mix

#: Contractions, words, numbers and other runs with a leading space, then white space.
SPLIT_PATTERN = (r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
DIGEST = "n_tokens long, ids_sha256 string, decoded_sha256 string"
#: Pre-tokens whose ids a task remembers; the memory is emptied when full.
REMEMBERED = 200_000


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The vocabulary entries of a rank file, by rank. Each line holds an entry in base64 and its rank.

    The file is read on the driver; its size is that of a vocabulary, not of the corpus.
    """
    if os.path.exists(path):
        with open(path) as file:
            lines = file.read().splitlines()
    else:
        lines = [r.value for r in spark.read.text(path).collect()]
    ranked = sorted((int(rank), base64.b64decode(entry)) for entry, rank in (x.split() for x in lines if x.strip()))
    if [r for r, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [entry for _, entry in ranked]


def _hashes(entries: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries))


@dataclass
class PerfectHash:
    """A minimal perfect hash of distinct byte strings: n strings fill n slots, found by one displacement per bucket."""

    entries: list[bytes]
    displacement: np.ndarray = field(init=False)
    slots: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        n = len(self.entries)
        hashes = _hashes(self.entries)
        if len(np.unique(hashes)) < n:
            raise ValueError("entries must be distinct")
        bucket = (hashes % np.uint64(max(1, n // 4 + 1))).astype(np.int64)
        self.displacement = np.zeros(max(1, n // 4 + 1), np.uint64)
        self.slots = np.full(n, -1, np.int64)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(len(self.displacement) + 1))
        sizes = np.diff(bounds)
        for b in np.argsort(-sizes, kind="stable"):
            members = order[bounds[b]:bounds[b + 1]]
            if not len(members):
                break
            first = 0
            while True:  # tries displacements in blocks until all members fall into distinct free slots
                tries = np.arange(first, first + 256, dtype=np.uint64)
                places = (mix(hashes[members][None] + mix(tries + np.uint64(1))[:, None]) % np.uint64(n)).astype(np.int64)
                fits = (self.slots[places] < 0).all(axis=1)
                if len(members) > 1:
                    ordered = np.sort(places, axis=1)
                    fits &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    k = int(np.argmax(fits))
                    self.displacement[b] = tries[k]
                    self.slots[places[k]] = members
                    break
                first += 256

    def find(self, keys: list[bytes]) -> list[int]:
        """The position of each key among the entries, or -1."""
        if not keys or not self.entries:
            return [-1] * len(keys)
        hashes = _hashes(keys)
        shift = mix(self.displacement[(hashes % np.uint64(len(self.displacement))).astype(np.int64)] + np.uint64(1))
        found = self.slots[(mix(hashes + shift) % np.uint64(len(self.entries))).astype(np.int64)].tolist()
        entries = self.entries
        return [at if entries[at] == key else -1 for at, key in zip(found, keys, strict=True)]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class BytePairEncoder:
    """Encodes and decodes with the vocabulary entries given by rank."""

    def __init__(self, entries: list[bytes], table: PerfectHash | None = None) -> None:
        self.entries = entries
        self.table = table or PerfectHash(entries)
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.pairs = {entry: rank for rank, entry in enumerate(entries)}
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The ids of a pre-token: merges the adjacent pair of lowest rank, leftmost first, until none is left."""
        rank_of, n = self.pairs.get, len(piece)
        following, previous = list(range(1, n + 2)), list(range(-1, n))
        rank_at = [rank_of(piece[i:i + 2], -1) for i in range(n - 1)]  # of the run that starts here with the next one
        rank_at.append(-1)
        heap = [rank << 32 | i for i, rank in enumerate(rank_at) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            top = heapq.heappop(heap)
            i = top & 0xFFFFFFFF
            if rank_at[i] != top >> 32:
                continue  # one of the two runs has changed since
            j = following[i]
            stop = following[i] = following[j]
            previous[stop] = i
            rank_at[i] = rank_at[j] = -1
            if stop < n and (rank := rank_of(piece[i:following[stop]], -1)) >= 0:
                rank_at[i] = rank
                heapq.heappush(heap, rank << 32 | i)
            if i:
                h = previous[i]
                rank = rank_at[h] = rank_of(piece[h:stop], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank << 32 | h)
        ids, i = [], 0
        while i < n:
            ids.append(rank_of(piece[i:following[i]]))
            i = following[i]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.pieces.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = list({piece for pieces in cut for piece in pieces if piece not in known})
        raw = [piece.encode() for piece in new]
        for piece, data, at in zip(new, raw, self.table.find(raw), strict=True):
            known[piece] = at.to_bytes(4, "little") if at >= 0 else _packed(self.merge(data))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.entries.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _encoder(entries: list[bytes], table: PerfectHash) -> BytePairEncoder:
    return BytePairEncoder(entries, table)


def _in_groups(texts: pa.Array, chars: int = 1 << 20) -> Iterator[list[str]]:
    """The texts of a batch, a megabyte or one text at a time; null texts are empty."""
    group, size = [], 0
    for value in texts:
        group.append(value.as_py() or "")
        size += len(group[-1])
        if size > chars:
            yield group
            group, size = [], 0
    yield group


def token_ids(text: Column, entries: list[bytes]) -> Column:
    """Encodes every text as a column of arrays of ids; null and empty texts have none."""
    table = PerfectHash(entries)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(entries, table)
        for texts in batches:
            rows = [np.frombuffer(x, "<u4").astype(np.int32) for group in _in_groups(texts) for x in encoder.encode(group)]
            bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))

    return F.arrow_udf(encode, "array<int>")(text)


def decoded_text(ids: Column, entries: list[bytes]) -> Column:
    """Turns arrays of ids back into bytes; null arrays give empty ones."""
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in batches:
            yield pa.array([b"".join(map(entries.__getitem__, x.as_py() or ())) for x in arrays], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def token_digest(text: Column, entries: list[bytes]) -> Column:
    """Encodes every text and decodes the ids, keeping only the count and a digest of the ids and of the decoded bytes."""
    table = PerfectHash(entries)

    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(entries, table)
        for texts in batches:
            counts, ids, decoded = [], [], []
            for group in _in_groups(texts):
                for packed in encoder.encode(group):
                    counts.append(len(packed) // 4)
                    ids.append(hashlib.sha256(packed).hexdigest())
                    decoded.append(hashlib.sha256(encoder.decode(packed)).hexdigest())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                                              pa.array(decoded, pa.string())],
                                             ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(digest, DIGEST)(text)
