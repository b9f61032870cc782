"""Word sequences that occur together more often than their parts do on their own.

Most sequences of words occur once or twice, too many to count them all. Sequences are therefore dealt out by their
hash, and each part of the hashes is reduced to a Misra-Gries summary with more counters than frequent sequences could
fill. What survives is marked in a bitmap of fixed size, which keeps longer sequences with a rare beginning or end out of
the next summary. One more pass counts the marked sequences exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.arrays import lower_bytes, mix, run_hashes, slices, text_buffer
from tickerpulse.llm.components import checkpoint_folder
from tickerpulse.llm.frequent_items import MisraGries

LONGEST = 4
#: Bits of the bitmap of frequent sequences of each length: 8 MB. More bits let fewer rare sequences pass by chance.
FILTER_BITS = 26
#: Counters in a summary for each sequence that could be frequent in it.
SPARE = 4
#: Sequences whose hashes a task gathers before it counts them.
HELD_SEQUENCES = 1 << 23
#: Characters of text for each part of the hashes.
PART_CHARS = 1 << 25
#: Phrases a task holds while it counts them exactly.
HELD_PHRASES = 1 << 20

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAP = np.isin(np.arange(256), list(b" \t"))


class Sequences:
    """The words of a block of texts and the hashes of their sequences, which depend on the language too."""

    def __init__(self, texts: pa.Array, languages: np.ndarray) -> None:
        data, bounds = text_buffer(texts)
        self.data = lower_bytes(data)
        breaks = _BREAK[data]
        words, self.starts, self.ends = (run_hashes(self.data, bounds, ~(breaks | _GAP[data])) if len(data)
                                         else (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)))
        self.row = np.searchsorted(bounds, self.starts, side="right") - 1
        # Grows at every break and at every new row, so that equal numbers mean one piece of text.
        piece = np.cumsum(breaks, dtype=np.int64)[self.starts] + self.row if len(data) else self.row
        self.words = words
        self.seed = mix(languages.astype(np.uint64))[self.row] if len(words) else words
        self.piece = piece

    def of_lengths(self, filters: list[np.ndarray], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, first word, hash) of all sequences whose beginning and end pass the filter of their length."""
        at, hashes = np.arange(len(self.words)), mix(self.words + self.seed)
        for length in range(1, longest + 1):
            if length > 1:
                known = np.zeros(len(self.words) + 1, bool)
                known[at[_passes(filters, length - 1, hashes)]] = True
                both = known[at] & known[at + 1]
                at, hashes = at[both], hashes[both]
                last = at + length - 1
                inside = last < len(self.words)
                at, hashes, last = at[inside], hashes[inside], last[inside]
                inside = self.piece[at] == self.piece[last]
                at, hashes = at[inside], hashes[inside]
                with np.errstate(over="ignore"):
                    hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + self.words[at + length - 1])
            yield length, at, hashes

    def phrase(self, first: int, length: int) -> str:
        return b" ".join(self.data[self.starts[first]:self.ends[first + length - 1] + 1].tobytes().split()).decode()


def _passes(filters: list[np.ndarray], length: int, hashes: np.ndarray) -> np.ndarray:
    if length > len(filters):
        return np.ones(len(hashes), bool)
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (filters[length - 1][place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1


def _hash_counts(part_bits: int, lengths: range, filters: Broadcast):
    """For each part of the hashes the sequences of these lengths and their numbers, packed into one row a block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for a, b in slices(batch["text"]):
                own = batch.slice(a, b - a)
                for length, _, hashes in Sequences(own["text"], own["language"].to_numpy()).of_lengths(filters.value, lengths[-1]):
                    if length in lengths:
                        held.append(hashes)
                        size += len(hashes)
                if size > HELD_SEQUENCES:
                    yield pack(held)
                    held, size = [], 0
        yield pack(held)

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        items, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
        part = (items >> np.uint64(64 - part_bits)).astype(np.int64)
        # The next 32 bits of a hash are enough here: where they are equal, a rare sequence passes at worst.
        items = ((items << np.uint64(part_bits)) >> np.uint64(32)).astype(np.uint32)
        bounds = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)]), len(part))
        rows = [(int(part[a]), int(counts[a:b].sum()), items[a:b].tobytes(), _packed(counts[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return _batch(rows, part=pa.int64(), mass=pa.int64(), items=pa.binary(), counts=pa.binary())
    return count


def _batch(rows: list[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))


def _packed(counts: np.ndarray) -> bytes:
    """Counts in one byte each if they are all small, else in eight."""
    return counts.astype(np.uint8 if counts.max(initial=0) < 256 else np.int64).tobytes()


def _unpacked(counts: bytes, n: int) -> np.ndarray:
    return np.frombuffer(counts, np.uint8 if len(counts) == n else np.int64).astype(np.int64)


def _survivors(part_bits: int, least: int):
    """Each part's share of the bitmap of sequences that may occur `least` times."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary, held, size = None, None, [], 0

        def merge() -> None:
            items = [np.frombuffer(x, np.uint32) for x, _ in held]
            counts = [_unpacked(n, len(x) // 4) for x, n in held]
            summary.merge(np.concatenate([np.empty(0, np.uint32), *items]), np.concatenate([np.empty(0, np.int64), *counts]))

        def bitmap() -> pa.RecordBatch:
            merge()
            bits = np.zeros(1 << (FILTER_BITS - part_bits), bool)
            bits[summary.at_least(least) >> np.uint32(32 - FILTER_BITS + part_bits)] = True
            return _batch([(current, np.packbits(bits).tobytes())], part=pa.int64(), bits=pa.binary())

        for batch in batches:
            for part, mass, items, counts in zip(*[batch[c] for c in ("part", "mass", "items", "counts")], strict=True):
                if part.as_py() != current:
                    if current is not None:
                        yield bitmap()
                    current, held, size = part.as_py(), [], 0
                    summary = MisraGries(SPARE * (mass.as_py() // least + 1))
                held.append((items.as_py(), counts.as_py()))
                size += len(held[-1][0]) // 4
                if size > summary.capacity:
                    merge()
                    held, size = [], 0
        if current is not None:
            yield bitmap()
    return summarise


def frequent_filter(texts: DataFrame, lengths: range, filters: list[np.ndarray], least: int, part_bits: int) -> np.ndarray:
    """A bitmap by hash with every sequence of these lengths that occurs at least `least` times in its language."""
    known = texts.sparkSession.sparkContext.broadcast(filters)
    counts = texts.mapInArrow(_hash_counts(part_bits, lengths, known), "part long, mass long, items binary, counts binary")
    # The whole weight of a part decides how many counters its summary needs. Its rows stay together and in order.
    whole = counts.withColumn("mass", F.sum("mass").over(Window.partitionBy("part")))
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    size = len(out) >> part_bits
    for row in whole.mapInArrow(_survivors(part_bits, least), "part long, bits binary").collect():
        out[row.part * size:(row.part + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return out


def _exact_counts(part_bits: int, filters: Broadcast):
    """The marked sequences of a task and their numbers, in sorted lists by language and part of the hashes.

    An empty phrase stands for all words of the language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        words: dict[str, int] = {}

        def counted() -> pa.RecordBatch:
            lists: dict[tuple[int, str], list] = {(0, name): [("", n)] for name, n in words.items()}
            for item, (name, phrase, n) in found.items():
                lists.setdefault((item >> (64 - part_bits), name), []).append((phrase, n))
            found.clear(), words.clear()
            rows = [(*key, "\n".join(p for p, _ in sorted(own)), _packed(np.array([n for _, n in sorted(own)]))) for key, own in lists.items()]
            return _batch(rows, part=pa.int64(), name=pa.string(), phrases=pa.string(), counts=pa.binary())

        for batch in batches:
            for a, b in slices(batch["text"]):
                own = batch.slice(a, b - a)
                names, block = own["name"].to_pylist(), Sequences(own["text"], own["language"].to_numpy())
                for row, n in enumerate(np.bincount(block.row, minlength=len(names)).tolist()):
                    words[names[row]] = words.get(names[row], 0) + n
                for length, at, hashes in block.of_lengths(filters.value, LONGEST):
                    marked = _passes(filters.value, length, hashes)
                    items, first, counts = np.unique(hashes[marked], return_index=True, return_counts=True)
                    for item, place, n in zip(items.tolist(), at[marked][first].tolist(), counts.tolist(), strict=True):
                        if item in found:
                            found[item][2] += n
                        else:
                            found[item] = [names[block.row[place]], block.phrase(place, length), n]
                if len(found) > HELD_PHRASES:
                    yield counted()
        yield counted()
    return count


def _merged_counts(least: int):
    """Adds up the lists of one part after another."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, {}

        def frequent() -> pa.RecordBatch:
            rows = [(name, phrase, n) for name, own in total.items() for phrase, n in own.items() if n >= least or not phrase]
            return _batch(rows, name=pa.string(), phrase=pa.string(), n=pa.int64())

        for batch in batches:
            for part, name, phrases, counts in zip(*[batch[c].to_pylist() for c in ("part", "name", "phrases", "counts")], strict=True):
                if part != current:
                    yield frequent()
                    current, total = part, {}
                own, phrases = total.setdefault(name, Counter()), phrases.split("\n")
                for phrase, n in zip(phrases, _unpacked(counts, len(phrases)).tolist(), strict=True):
                    own[phrase] += n
        yield frequent()
    return merge


def phrase_counts(documents: DataFrame, least: int, text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """(name, phrase, n) for every sequence of one to four words that occurs at least `least` times in its language.

    The row with an empty phrase has the number of all words of the language.
    """
    name = F.coalesce(F.col(language_col), F.lit("und"))
    texts = documents.select(name.alias("name"), F.xxhash64(name).alias("language"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = min(FILTER_BITS - 3, max(5, (size // PART_CHARS).bit_length()))
    filters: list[np.ndarray] = []
    for lengths in (range(1, 2), range(2, 3), range(3, LONGEST + 1)):
        marked = frequent_filter(texts, lengths, filters, least, part_bits)
        filters += [marked] * len(lengths)
    known = texts.sparkSession.sparkContext.broadcast(filters)
    return (texts.mapInArrow(_exact_counts(part_bits, known), "part long, name string, phrases string, counts binary")
            .repartition("part").sortWithinPartitions("part").mapInArrow(_merged_counts(least), "name string, phrase string, n long"))


def _words(phrase: Column, first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def collocations(documents: DataFrame, text_col: str = "text", language_col: str = "lang", least: int = 30, most: int = 2000,
                 absorbed_percent: int = 80) -> DataFrame:
    """The `most` best phrases of two to four words in each language: (lang, rank, phrase, a, l, r, n, score).

    Words are cut at spaces and tabs, phrases end at punctuation and line breaks, and A to Z count as a to z. a, l and r
    count the phrase and the two parts it falls into at its weakest cut; score is 2,000,000 * a / (l + r), rounded down.
    Phrases that mostly occur inside one longer phrase are left out. Null texts are empty and a null language is `und`.
    Languages without a frequent phrase have no row.
    """
    checkpoint_folder(documents)
    counts = phrase_counts(documents, least, text_col, language_col).checkpoint()
    phrases = counts.where("phrase <> ''").withColumn("size", F.size(F.split("phrase", " ")))
    longer = phrases.where("size > 1")
    cuts = longer.select("name", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    halves = F.array(F.struct(F.lit(0).alias("side"), _words(F.col("phrase"), 1, F.col("k")).alias("part")),
                     F.struct(F.lit(1).alias("side"), _words(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k")).alias("part")))
    parts = cuts.select("name", "phrase", "a", "k", F.inline(halves))
    known = phrases.select("name", F.col("phrase").alias("part"), F.col("n").alias("own"))
    sides = [F.max(F.when(F.col("side") == k, F.col("own"))).alias(c) for k, c in enumerate("lr")]
    # The product may exceed 64 bits; the quotient is at most a million.
    scored = (parts.join(known, ["name", "part"]).groupBy("name", "phrase", "a", "k").agg(*sides)
              .withColumn("score", F.expr("(cast(a as decimal(38, 0)) * 2000000) div (cast(l as decimal(38, 0)) + r)")))
    weakest = (scored.groupBy("name", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
               .select("name", "phrase", "a", "cut.score", "cut.l", "cut.r"))
    within = longer.where("size > 2").select("name", "phrase", "size", "n", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    within = (within.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
              .select("name", _words(F.col("phrase"), F.col("first"), F.col("length")).alias("phrase"), "n")
              .groupBy("name", "phrase").agg(F.max("n").alias("inside")))
    kept = weakest.join(within, ["name", "phrase"], "left").where(
        F.col("inside").isNull() | (100 * F.col("inside") < absorbed_percent * F.col("a")))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # Each share of a language is cut to its best first, so that no task sorts a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = (kept.withColumn("rank", F.row_number().over(Window.partitionBy("name", share).orderBy(*order))).where(F.col("rank") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("name").orderBy(*order))).where(F.col("rank") <= most))
    total = counts.where("phrase = ''").select("name", F.col("n").alias("total"))
    return best.join(total, "name").select(F.col("name").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                           F.col("total").alias("n"), F.col("score").cast("long").alias("score"))
