"""How text filters interact: what each one removes alone, after the others, and in every order.

Four filters look at one text at a time. The fifth drops texts that an earlier document has as well. For it, texts
are cut into ranges by their beginnings, and the texts of a range meet in a compressed trie whose terminals hold the
least id of each text. Each document is then a mask of the filters it fails, and all reports come from mask counts.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.arrays import mix, slices, text_buffer, word_hashes
from tickerpulse.llm.text_trie import TextTrie, shared_length
from tickerpulse.operators.windows import with_sorted_position

#: A: few words. B: few distinct words. C: many capitals. D: symbols. E: the text of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT, SYMBOLS = 200, 50, 2, b"#$%&*|"
REPEATED = 1 << FILTERS.index("E")
#: Bytes of text in one range, and in one trie before the texts are dealt out.
RANGE_BYTES, HELD_BYTES = 8 << 20, 32 << 20
#: Texts looked at for each bound between ranges.
TEXTS_PER_BOUND = 8

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_MARKED = "key long, part string, failed int, copies long"


def text_failures(texts: pa.Array) -> np.ndarray:
    """For each text the mask of the filters A to D that it fails; a null text is empty."""
    data, bounds = text_buffer(texts)
    words, at = word_hashes(texts)
    n_words, row = np.diff(at), np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(at))
    _, first = np.unique(mix(words + mix(row)), return_index=True)
    distinct = np.bincount(row[first].astype(np.int64), minlength=len(texts))

    def count(which: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(which, dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    capitals, characters = count((data >= 65) & (data <= 90)), count((data & 0xC0) != 0x80)
    failed = [n_words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * n_words,
              100 * capitals > MOST_CAPITALS_PERCENT * characters, count(_SYMBOL[data]) > 0]
    return sum(f.astype(np.int32) << k for k, f in enumerate(failed))


def range_bounds(texts: DataFrame) -> list[bytes]:
    """Beginnings that cut the texts into ranges of about RANGE_BYTES, each just long enough to differ from the text before.

    Chosen among distinct texts, picked by a hash, so that copies of one text do not narrow the ranges. Takes one
    column `text`. The bounds only divide the work.
    """
    size, distinct = texts.agg(F.sum(F.octet_length("text")), F.approx_count_distinct(F.xxhash64("text"))).first()
    ranges = -(-(size or 0) // RANGE_BYTES)
    if ranges < 2:
        return []
    share = max(1, distinct // (ranges * TEXTS_PER_BOUND))
    picked = texts.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).distinct()
    placed = with_sorted_position(picked, [F.col("text")], "at").where(F.col("at") % TEXTS_PER_BOUND < 2)

    def shortest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pairs in batches:
            both = [(a.encode(), b.encode()) for a, b in zip(pairs.field(0).to_pylist(), pairs.field(1).to_pylist(), strict=True)]
            yield pa.array([b[:shared_length(a, b) + 1] for a, b in both], pa.binary())

    pairs = (placed.groupBy(F.floor(F.col("at") / TEXTS_PER_BOUND)).agg(F.min("text").alias("a"), F.max("text").alias("b"))
             .where("a < b").select(F.arrow_udf(shortest, "binary")(F.struct("a", "b")).alias("bound")))
    return sorted(bytes(r.bound) for r in pairs.collect())


def _judge(bounds: list[bytes]):
    """Judges texts one by one and sends on each text once a trie, under its range; later copies are settled here."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, rows, size = TextTrie(), [], 0
        for batch in batches:
            texts = batch["text"].fill_null("")
            failed = np.concatenate([text_failures(texts.slice(a, b - a)) for a, b in slices(texts)] or [[]]).tolist()
            for key, part, mask, text in zip(batch["key"].to_pylist(), batch["part"].to_pylist(), failed,
                                             texts.cast(pa.binary()).to_pylist(), strict=True):
                rows.append((key, part, int(mask), text, trie.insert(text, key) if key is not None else None))
                size += len(text)
            if size > HELD_BYTES:
                yield _send(rows, bounds)
                trie, rows, size = TextTrie(), [], 0
        yield _send(rows, bounds)
    return judge


def _send(rows: list[tuple], bounds: list[bytes]) -> pa.RecordBatch:
    settled: Counter = Counter()
    open_texts: Counter = Counter()
    for key, part, mask, text, terminal in rows:
        if terminal is None:
            settled[key, part, mask] += 1
        elif terminal[0] < key:
            settled[key, part, mask | REPEATED] += 1
        else:
            open_texts[key, part, mask, text] += 1
    out = [(*row, n, None, -1 - k % 4096) for k, (row, n) in enumerate(settled.items())]
    out += [(key, part, mask, n, text, bisect_right(bounds, text)) for (key, part, mask, text), n in open_texts.items()]
    kinds = {"key": pa.int64(), "part": pa.string(), "failed": pa.int32(), "copies": pa.int64(), "text": pa.binary(), "place": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds.values())], list(kinds))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the texts of one range after another into a trie and marks those that have an earlier document's text."""
    trie, rows, current = TextTrie(), [], None

    def marked() -> pa.RecordBatch:
        found = [(key, part, mask | REPEATED if terminal and terminal[0] < key else mask, n) for key, part, mask, n, terminal in rows]
        columns = [[r[k] for r in found] for k in range(4)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.string(), pa.int32(), pa.int64()], strict=True)],
                                          ["key", "part", "failed", "copies"])

    for batch in batches:
        for key, part, mask, n, text, place in zip(*[batch[c].to_pylist() for c in ("key", "part", "failed", "copies", "text", "place")],
                                                   strict=True):
            if place != current and (place >= 0 or len(rows) > 10_000):
                yield marked()
                trie, rows = TextTrie(), []
            current = place
            rows.append((key, part, mask, n, trie.insert(text, key) if text is not None else None))
    yield marked()


def failed_filters(documents: DataFrame, key_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Returns (key, part, failed, copies): for every document the mask of the filters it fails, bit k for FILTERS[k].

    Rows alike in all of these are counted in `copies`. Null texts and parts count as empty. A document fails the last
    filter if a smaller id has the same text. A null id is no smaller than any other and fails it never.
    """
    chosen = documents.select(F.col(key_col).cast("long").alias("key"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                              F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    bounds = range_bounds(chosen.select("text"))
    judged = chosen.mapInArrow(_judge(bounds), "key long, part string, failed int, copies long, text binary, place int")
    tasks = max(len(bounds) + 1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return judged.repartition(tasks, "place").sortWithinPartitions("place").mapInArrow(_meet, _MARKED)


def interaction_report(failures: DataFrame, labels: DataFrame, key_col: str = "doc_id", good_col: str = "quality",
                       toxic_col: str = "toxic", filters: str = FILTERS) -> DataFrame:
    """One row for every part, order of the filters and step, with what the step's filter removes and misses there.

    failures: as `failed_filters` gives them. labels: 0/1 marks by key; a key with several rows counts as marked if one
    of them is. An empty table has no parts and gives no rows.
    """
    everything = (1 << len(filters)) - 1
    steps = [{"filter_order": "".join(order), "step": k + 1, "own": 1 << filters.index(name),
              "before": sum(1 << filters.index(x) for x in order[:k])}
             for order in permutations(filters) for k, name in enumerate(order)]
    marks = labels.groupBy(F.col(key_col).alias("key")).agg(
        F.max((F.col(good_col) == 1).cast("int")).alias("good"), F.max((F.col(toxic_col) == 1).cast("int")).alias("toxic"))
    n = F.col("copies")
    masks = (failures.join(marks, "key", "left").groupBy("part", "failed")
             .agg(F.sum(n).alias("all"), F.sum(n * F.coalesce("good", F.lit(0))).alias("good"),
                  F.sum(n * F.coalesce("toxic", F.lit(0))).alias("toxic")))
    # left[s][kind]: how many documents fail none of the filters in the set s.
    def sum_of(kind: str, s: Column) -> Column:
        passing = F.filter("masks", lambda m: m["failed"].bitwiseAND(s) == 0)
        return F.aggregate(passing, F.lit(0).cast("long"), lambda total, m: total + m[kind]).alias(kind)

    left = F.transform(F.sequence(F.lit(0), F.lit(everything)), lambda s: F.struct(*[sum_of(k, s) for k in ("all", "good", "toxic")]))
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("failed", "all", "good", "toxic")).alias("masks")).select("part", left.alias("left"))
    every_step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, before: int>>")
    rows = parts.select("part", "left", F.inline(every_step))
    after = F.col("before").bitwiseOR(F.col("own"))

    def gone(kind: str, earlier: Column, later: Column) -> Column:
        return F.get("left", earlier)[kind] - F.get("left", later)[kind]

    removed = rows.select(
        "part", "filter_order", "step", F.get("left", after)["all"].alias("kept"), gone("all", F.col("before"), after).alias("removed"),
        (gone("all", F.lit(0), F.col("own")) - gone("all", F.col("before"), after)).alias("redundant"),
        gone("all", F.lit(everything) - F.col("own"), F.lit(everything)).alias("unique_fails"),
        gone("good", F.col("before"), after).alias("good_lost"), gone("toxic", F.col("before"), after).alias("toxic_lost"), "own")
    return removed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
