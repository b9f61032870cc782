"""Frequent phrases and their scores against plain counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tickerpulse.llm import collocations
from tickerpulse.llm.frequent_items import MisraGries


def test_summary_keeps_every_frequent_item():
    rng = np.random.default_rng(1)
    for capacity in (5, 40):
        stream = [rng.zipf(1.3, 500).astype(np.uint64) % np.uint64(1000) for _ in range(20)]
        summary, truth = MisraGries(capacity), Counter(np.concatenate(stream).tolist())
        for part in stream:
            other = MisraGries(capacity)
            other.merge(*np.unique(part, return_counts=True))
            summary.merge(other.items, other.counts)
            summary.lost += other.lost
        assert summary.lost <= 10_000 / capacity and len(summary.items) <= capacity
        least = 10_000 // capacity + 1
        assert {x for x, n in truth.items() if n >= least} <= set(summary.at_least(least).tolist())


def plain(rows, least, most):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(100 * n >= 80 * a and len(x) > len(phrase) and any(x[i:i + len(phrase)] == phrase for i in range(len(x)))
                   for x, n in f.items() if n >= least):
                continue
            score, _, l, r = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out |= {(lang, k + 1, p.decode(), -a, l, r, words[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:most])}
    return out


def test_phrases_equal_plain_counts(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_SEQUENCES", 500)
    monkeypatch.setattr(collocations, "HELD_PHRASES", 20)
    rng = random.Random(4)
    parts = ["a", "B", "b", "New York", "new\tyork  city", "é", "ø", "x.", "y,", "z\n", "\x85", "of the", *map(str, range(60))]
    rows = [(" ".join(rng.choices(parts, k=rng.randint(0, 60))), rng.choice(["en", "de", None])) for _ in range(400)]
    rows += [(r.text, r.lang) for r in odd_documents.collect()]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    for most in (2000, 7):
        found = collocations.collocations(docs, least=6, most=most)
        assert {tuple(r) for r in found.collect()} == plain(rows, 6, most)
    assert collocations.collocations(docs.limit(0)).count() == 0
