"""The filter report against a plain count over all orders."""

import random
import re
from itertools import permutations

from tickerpulse.llm import filter_audit
from tickerpulse.llm.text_trie import TextTrie


def test_trie_holds_the_least_id_of_each_text():
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 7))) for _ in range(500)]
    trie, least = TextTrie(), {}
    found = [trie.insert(t, k) for k, t in sorted(enumerate(texts), key=lambda x: rng.random())]
    for k, text in enumerate(texts):
        least.setdefault(text, k)
    assert sorted(x[0] for x in found) == sorted(least[t] for t in texts)


def failures(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier}.items() if failed}


def plain_report(rows, good, toxic):
    """rows: (id, text, source)."""
    failed = [(i, s or "", failures(t or "", i is not None and any(j is not None and j < i and (u or "") == (t or "") for j, u, _ in rows)))
              for i, t, s in rows]
    report = {}
    for part in {s for _, s, _ in failed}:
        own, removals = [(i, f) for i, s, f in failed if s == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                removals[name] += len(gone)
                report[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                    sum(i in good for i in gone), sum(i in toxic for i in gone)]
        for (p, order, step), row in report.items():
            if p == part:
                row.append(removals[order[step - 1]])
    return report


def test_report_equals_plain_count(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", 20_000)
    monkeypatch.setattr(filter_audit, "HELD_BYTES", 20_000)
    monkeypatch.setattr(filter_audit, "TEXTS_PER_BOUND", 2)
    rng = random.Random(2)
    make = lambda: " ".join(rng.choice(["a", "B", "#", *map(str, range(400))]) for _ in range(rng.choice([3, 150, 250, 260])))
    texts = [make() for _ in range(40)] + ["a " * 300, "1 2 3"]
    rows = [(i, rng.choice(texts), rng.choice(["x", "y", None])) for i in rng.sample(range(1000), 250)]
    rows += [(r.doc_id, r.text, r.source) for r in odd_documents.collect()]
    labels = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(1000)] + [(1, 1, None), (None, 1, 1)]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    assert len(filter_audit.range_bounds(docs.na.fill("").select("text"))) > 5
    found = filter_audit.interaction_report(filter_audit.failed_filters(docs), marks)
    want = plain_report(rows, {i for i, q, _ in labels if q and i is not None}, {i for i, _, t in labels if t and i is not None})
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found.collect()} == want
    assert filter_audit.interaction_report(filter_audit.failed_filters(docs.limit(0)), marks).count() == 0
