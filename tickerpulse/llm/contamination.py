"""Benchmark passages that occur in documents, word for word or paraphrased.

An index of each item's rarer words leads to all windows of a document that can hold enough of the item. There, the
longest common subsequence of words is counted. Texts that share less than nearly all of an item must also give its
answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.arrays import slices, word_hashes

#: Hash values in which an item's words are looked up before they are compared.
WORD_BITS = 1024
#: Words of a text that are searched at a time.
PART_WORDS = 1 << 18
#: Finds of indexed words, and pairs of a window and an item, that are held at a time.
PART_HITS, PART_PAIRS = 1 << 20, 20_000
MATCHES = "array<struct<item: long, share: double, first_word: long>>"


@dataclass(frozen=True)
class Thresholds:
    """copied: share of an item's words, in order, that proves a copy. paraphrased: share that is enough when the answer
    is given too, which means `answered` of its words in order."""

    copied: float = 0.8
    paraphrased: float = 0.65
    answered: float = 0.75


def common_subsequence(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence. masks: for each word of the other text, the bits of its places."""
    row = everything = (1 << length) - 1
    for word in words:
        if mask := masks.get(word):
            hit = row & mask
            row = ((row + hit) | (row - hit)) & everything
    return length - row.bit_count()


def _masks(words: list[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for k, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << k
    return masks


class Benchmark:
    """The items with an index of their rarer words.

    A match lacks at most `length - needed` of an item's words, so it has `hits` or more of any `length - needed + hits`
    of them. Only the rarest words of that number are indexed.
    """

    def __init__(self, items: list[tuple[int, str, str | None]], limits: Thresholds) -> None:
        words, bounds = word_hashes(pa.array([text for _, text, _ in items], pa.string()), folded=True)
        answers, answer_bounds = word_hashes(pa.array([answer for *_, answer in items], pa.string()), folded=True)
        self.ids = [i for i, *_ in items]
        self.words = [words[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.masks = [_masks(w) for w in self.words]
        given = [answers[a:b].tolist() for a, b in zip(answer_bounds[:-1], answer_bounds[1:], strict=True)]
        # Without an answer of its own, an item's last quarter has to be there.
        self.answers = [a or w[-max(1, len(w) // 4):] for a, w in zip(given, self.words, strict=True)]
        self.answer_masks = [_masks(a) for a in self.answers]
        self.sorted_words = [np.unique(np.array(w, np.uint64)) for w in self.words]
        self.lengths = lengths = np.diff(bounds)
        item = np.repeat(np.arange(len(items)), lengths)
        self.has_word = np.zeros((len(items), WORD_BITS), bool)
        self.has_word[item, _bits(words)] = True
        self.sizes = np.ceil(8 * 2 ** (np.ceil(2 * np.log2(np.maximum(lengths, 1) / 8)) / 2)).astype(np.int64)
        needed = np.ceil(min(limits.copied, limits.paraphrased) * lengths - 1e-9).astype(np.int64)
        self.hits = np.maximum(1, needed // 4)
        _, which, uses = np.unique(words, return_inverse=True, return_counts=True)
        order = np.lexsort((words, uses[which], item))
        rare = order[np.arange(len(words)) - bounds[:-1][item] < (lengths - needed + self.hits)[item]]
        pairs = np.unique(np.rec.fromarrays([words[rare], item[rare]], names="word,item"))
        self.index_items = pairs["item"]
        self.index_words, self.index_first, self.index_sizes = np.unique(pairs["word"], return_index=True, return_counts=True)


def _bits(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(WORD_BITS)).astype(np.int64)


def _search_texts(benchmark: Benchmark, limits: Thresholds, texts: pa.Array) -> list[dict[int, tuple]]:
    """For each text the items found in it, with the share of their words and minus the place of the window."""
    words, bounds = word_hashes(texts, folded=True)
    if len(texts) != 1 or len(words) <= PART_WORDS:
        return _search(benchmark, limits, words, bounds)
    # A very long text is searched in parts that overlap by two windows.
    overlap, found = 2 * int(benchmark.sizes.max(initial=0)), {}
    for first in range(0, len(words), PART_WORDS):
        part = words[first:first + PART_WORDS + overlap]
        for item, (share, at) in _search(benchmark, limits, part, np.array([0, len(part)]))[0].items():
            found[item] = max(found.get(item, (0.0, 0)), (share, at - first))
    return [found]


def _search(benchmark: Benchmark, limits: Thresholds, words: np.ndarray, bounds: np.ndarray) -> list[dict[int, tuple]]:
    found: list[dict[int, tuple]] = [{} for _ in range(len(bounds) - 1)]
    if not len(words) or not len(benchmark.index_words):
        return found
    bit, text = _bits(words), np.repeat(np.arange(len(found)), np.diff(bounds))
    for items, row, low, high in _candidates(benchmark, words, bounds, text):
        for first in range(0, len(items), PART_PAIRS):
            item, at, a, b = (x[first:first + PART_PAIRS] for x in (items, row, low, high))
            likely = _shared_words(benchmark, item, bit, a, b) >= limits.paraphrased * benchmark.lengths[item]
            for k, n, start, stop in zip(*(x[likely].tolist() for x in (item, at, a, b)), strict=True):
                if share := _matched(benchmark, k, words[start:stop], limits):
                    found[n][k] = max(found[n].get(k, (0.0, 0)), (share, int(bounds[n]) - start))
    return found


def _candidates(benchmark: Benchmark, words: np.ndarray, bounds: np.ndarray,
                text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Items, texts and bounds of all windows that hold enough indexed words of an item."""
    known = np.minimum(np.searchsorted(benchmark.index_words, words), len(benchmark.index_words) - 1)
    place = np.flatnonzero(benchmark.index_words[known] == words)
    known = known[place]
    total = np.cumsum(benchmark.index_sizes[known])
    reach = 2 * int(benchmark.sizes.max())
    first = 0
    while first < len(place):
        last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + PART_HITS)))
        # What begins in this part may end behind it.
        stop = last if last >= len(place) else int(np.searchsorted(place, place[last] + reach))
        yield _windows(benchmark, place[first:stop], known[first:stop], bounds, text)
        first = last


def _windows(benchmark: Benchmark, place: np.ndarray, known: np.ndarray, bounds: np.ndarray,
             text: np.ndarray) -> tuple[np.ndarray, ...]:
    sizes = benchmark.index_sizes[known]
    entry = np.arange(sizes.sum()) + np.repeat(benchmark.index_first[known] - np.cumsum(sizes) + sizes, sizes)
    pairs = np.sort(benchmark.index_items[entry] * len(text) + np.repeat(place, sizes))
    item, begin = np.divmod(pairs, len(text))
    # Runs of as many indexed words as a match has at least, in one text and no longer than a window with its margins.
    end = np.arange(len(pairs)) + benchmark.hits[item] - 1
    inside = end < len(pairs)
    item, begin, end = item[inside], begin[inside], pairs[end[inside]] - item[inside] * len(text)
    size = benchmark.sizes[item]
    step = np.maximum(1, size // 4)
    margin = step // 2 + 1
    near = (end < len(text)) & (end - begin < size + 2 * margin)  # a larger end lies in another item's places
    near[near] = text[begin[near]] == text[end[near]]
    item, begin, end, size, step, margin = (x[near] for x in (item, begin, end, size, step, margin))
    row = text[begin]
    start, length = bounds[row], bounds[row + 1] - bounds[row]
    final = -(-np.maximum(length - size, 0) // step)
    lowest = np.clip((end - start - size - margin) // step + 1, 0, final)
    highest = np.minimum((begin - start + margin) // step, final)
    # Runs are in order, so that a window that the run before has given as well is left out by its number.
    again = np.zeros(len(item), bool)
    again[1:] = (item[1:] == item[:-1]) & (row[1:] == row[:-1])
    lowest[1:] = np.where(again[1:], np.maximum(lowest[1:], highest[:-1] + 1), lowest[1:])
    n = np.maximum(highest - lowest + 1, 0)
    window = np.arange(n.sum()) + np.repeat(lowest - np.cumsum(n) + n, n)
    item, row, start, length, size, step, margin = (np.repeat(x, n) for x in (item, row, start, length, size, step, margin))
    low = np.maximum(window * step - margin, 0)
    high = np.minimum(window * step + size + margin, length)
    return item, row, start + low, start + high


def _shared_words(benchmark: Benchmark, item: np.ndarray, bit: np.ndarray, low: np.ndarray,
                  high: np.ndarray) -> np.ndarray:
    """For each item and window at least the number of the window's words that the item has, for all pairs at once."""
    sizes = high - low
    if not len(sizes):
        return sizes
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first - low, sizes)
    known = benchmark.has_word.ravel().take(np.repeat(item * WORD_BITS, sizes) + bit[place])
    return np.add.reduceat(known, first, dtype=np.int64)


def _matched(benchmark: Benchmark, item: int, words: np.ndarray, limits: Thresholds) -> float:
    """The share of the item's words that proves a match, or 0."""
    own = benchmark.sorted_words[item]
    place = np.minimum(np.searchsorted(own, words), len(own) - 1)
    shared = words[own[place] == words]  # all that a common subsequence can consist of
    masks, length = benchmark.masks[item], len(benchmark.words[item])
    if len(shared) < limits.paraphrased * length:
        return 0.0
    share = common_subsequence(masks, length, shared.tolist()) / length
    if share >= limits.copied or share < limits.paraphrased:
        return share if share >= limits.copied else 0.0
    # Common words alone add up to a paraphrase in a long passage, so it has to fit into one of about the item's length.
    answer, answer_masks, size = benchmark.answers[item], benchmark.answer_masks[item], int(length * 2 ** 0.5)
    words = words.tolist()
    passages = [words[i:i + size] for i in range(max(1, len(words) - size + 1))]
    shares = [common_subsequence(masks, length, p) / length for p in passages
              if common_subsequence(answer_masks, len(answer), p) >= limits.answered * len(answer)]
    return max((x for x in shares if x >= limits.paraphrased), default=0.0)


def leaked_items(benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", answer_col: str | None = None, max_items: int = 100_000,
                 limits: Thresholds = Thresholds()) -> Column:
    """A column for documents: an array of the benchmark items in each text, as (item, share, first_word).

    share is the part of the item's words found in order, first_word the place of the window in the document. Words
    are compared without case and punctuation. Items without a word match nothing, and null and empty texts hold none. A
    benchmark of more than `max_items` rows is searched in parts, each of which a task holds in memory on its own.
    """
    columns = [F.col(item_col).alias("item"), F.col(item_text_col).alias("text"),
               (F.col(answer_col) if answer_col else F.lit(None).cast("string")).alias("answer")]
    rows = benchmark.select(*columns).where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull()).distinct()
    parts = max(1, -(-rows.count() // max_items))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    found = [_search_column(Benchmark(sorted((tuple(r) for r in rows.where(part == k).collect()), key=repr), limits), limits)(F.col(text_col))
             for k in range(parts)]
    return F.concat(*found) if parts > 1 else found[0]


def _search_column(known: Benchmark, limits: Thresholds) -> Callable[[Column], Column]:
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [x for a, b in slices(texts) for x in _search_texts(known, limits, texts.slice(a, b - a))]
            yield pa.array([[{"item": known.ids[k], "share": s, "first_word": -at} for k, (s, at) in sorted(x.items())]
                            for x in found], pa.list_(pa.struct([("item", pa.int64()), ("share", pa.float64()),
                                                                 ("first_word", pa.int64())])))

    return F.arrow_udf(search, MATCHES)


def contaminated_passages(documents: DataFrame, benchmark: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                          item_col: str = "item_id", **settings) -> DataFrame:
    """(key, item, share, first_word) for every benchmark item in a document; clean documents have no row.

    Takes the settings of `leaked_items`.
    """
    matches = leaked_items(benchmark, text_col, item_col, **settings)
    return (documents.select(F.col(key_col), F.explode(matches).alias("m"))
            .select(key_col, F.col("m.item").alias(item_col), "m.share", "m.first_word"))
