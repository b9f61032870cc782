"""Near duplicates, decontamination, shards, URL rules, chats and the pipeline on small made-up rows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickerpulse.llm import chat, contamination, shards, url_rules
from tickerpulse.llm.bagminhash import multisets, signatures
from tickerpulse.llm.components import connected_components
from tickerpulse.llm.near_duplicates import near_duplicate_classes, overlap_links
from tickerpulse.llm.packing import best_fit, even_bins


def classes(links, nodes):
    """Union-find, for comparison."""
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return {n: root(n) for n in nodes}


def runs(text):
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    a, b = runs(a), runs(b)
    return (a & b).total() / max(1, (a | b).total())


@pytest.fixture(scope="module")
def copies(words):
    """Made-up texts with copies of which up to six words were changed."""
    rng = random.Random(8)
    texts = []
    for _ in range(25):
        base = rng.choices(words["aa"], k=rng.randint(3, 150))
        for _ in range(6):
            text = list(base)
            for k in rng.sample(range(len(text)), rng.randint(0, min(6, len(text)))):
                text[k] = rng.choice(words["bb"])
            texts.append(" ".join(text))
    return texts


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 9, 300)
    b = np.where(rng.random(300) < 0.8, a, rng.integers(0, 9, 300))
    elements = np.concatenate([np.repeat(np.arange(300, dtype=np.uint64), x) for x in (a, b)])
    signs = signatures(*multisets(elements, np.array([0, a.sum(), a.sum() + b.sum()])), 8192)
    assert abs((signs[0] == signs[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_overlap_links_equal_brute_force(copies):
    links = [(a, b) for a in range(len(copies)) for b in range(a) if similarity(copies[a], copies[b]) >= 0.8]
    found = overlap_links(pa.array(copies), 0.8)
    assert classes(found, range(len(copies))) == classes(links, range(len(copies)))


def test_near_duplicate_classes(spark, copies, odd_documents):
    rows = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(rows).collect()}
    links = [(a, b) for a in range(len(copies)) for b in range(a) if similarity(copies[a], copies[b]) >= 0.8]
    assert all(found[a] == found[b] for a, b in links)
    want = classes(links, range(len(copies)))
    assert len(set(found.values())) == len({copies[c] for c in want.values()})
    odd = near_duplicate_classes(odd_documents).collect()
    assert len(odd) == odd_documents.count()
    assert near_duplicate_classes(odd_documents.limit(0)).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(40)] + [(5, None), (7, 7), (3, 2)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{1000 + i: 1000 for i in range(40)}}


def test_components_of_a_graph_with_hubs_equal_brute_force(spark):
    rng = random.Random(4)
    # The largest number, one in the middle and the smallest hold a third of all links each, or nearly.
    links = [(hub, i) for hub in (9000, 5000, 0) for i in range(hub % 7, 3000, 7)]
    links += [(i, i + rng.choice((1, 2, 300))) for i in range(9001, 9900, 3)]
    nodes = sorted({n for pair in links for n in pair})
    place = {n: k for k, n in enumerate(nodes)}
    want = classes([(place[a], place[b]) for a, b in links], range(len(nodes)))
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found.keys() == place.keys()
    assert len(set(found.values())) == len({want[k] for k in want})
    assert all(found[a] == found[b] for a, b in links)
    assert all(component <= node and found[component] == component for node, component in found.items())
    empty = spark.createDataFrame([], "a long, b long")
    assert connected_components(empty).count() == 0


def test_leaks_are_found_and_clean_texts_left_alone(spark, words, odd_documents):
    rng = random.Random(9)
    # A common word now and then, so that texts resemble each other as real ones do.
    make = lambda n: [rng.choice(["the", *rng.choices(words["aa"], k=2)]) for _ in range(n)]
    items = [make(n) for n in (12, 20, 35, 60, 90)] + [[]]
    texts = [make(rng.randint(1, 400)) for _ in range(200)]
    for k in range(0, 50):
        item = list(items[k % 5])
        if k % 2:  # paraphrased: one word in four was replaced, but for the end
            for w in range(0, len(item) - len(item) // 4 - 1, 4):
                item[w] = rng.choice(words["bb"])
        texts[k][rng.randint(0, len(texts[k])):0] = item
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(None, "x"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated_passages(docs, benchmark).collect()}
    assert found == {(k, k % 5) for k in range(50)}
    in_parts = contamination.contaminated_passages(docs, benchmark, max_items=2)
    assert sorted((r.doc_id, r.item_id) for r in in_parts.collect()) == sorted(found)
    assert contamination.contaminated_passages(odd_documents, benchmark).count() == 0
    assert contamination.contaminated_passages(docs, benchmark.limit(0)).count() == 0
    assert contamination.contaminated_passages(docs.limit(0), benchmark).count() == 0


def test_paraphrases_equal_brute_force(spark, words):
    # Made-up items; of each, 65 to 80 % of the words are kept, and the end is.
    rng = random.Random(10)
    items = [rng.choices(words["aa"], k=rng.randint(5, 70)) for _ in range(40)]
    texts = []
    for k in range(200):
        text = list(items[k % 40])
        for w in rng.sample(range(len(text) * 3 // 4), int(rng.uniform(0.2, 0.35) * len(text))):
            text[w] = rng.choice(words["aa"])
        texts.append(rng.choices(words["aa"], k=rng.randint(0, 60)) + text + rng.choices(words["aa"], k=rng.randint(0, 60)))

    def holds(text, item):
        share = lambda part, passage: contamination.common_subsequence(contamination._masks(part), len(part), passage) / len(part)
        passages = [text[i:i + len(item)] for i in range(len(text) - len(item) + 1)] if len(set(text) & set(item)) > 2 else []
        return any(share(item, p) >= 0.65 and share(item[-max(1, len(item) // 4):], p) >= 0.75 for p in passages)

    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if holds(text, item)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated_passages(docs, benchmark).collect()}
    assert len(want) >= 200 and want <= found


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(50):
        a, b = (rng.choices(range(5), k=rng.randint(1, 30)) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = row
            row = [0]
            for j, y in enumerate(b):
                row.append(last[j] + 1 if x == y else max(row[-1], last[j + 1]))
        assert contamination.common_subsequence(contamination._masks(a), len(a), b) == row[-1]


def test_best_fit_packing():
    sizes = [("a", 6), ("b", 5), ("c", 5), ("d", 4), ("e", 3), ("f", 1), ("g", 30)]
    assert sorted(map(sorted, best_fit(sizes, 12))) == [["a", "b", "f"], ["c", "d", "e"], ["g"]]
    bins = even_bins([(i, 1 + i % 50) for i in range(2000)] + [("large", 40_000)], 10)
    totals = sorted(sum(40_000 if i == "large" else 1 + i % 50 for i in b) for b in bins)
    assert totals[-1] == 40_000 and totals[-2] - totals[0] <= 10
    assert even_bins([], 3) == [[], [], []]


def test_shards_keep_texts_together(spark, copies, odd_documents):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(copies * 3)] + [(-1, None), (-1, None)], "doc_id long, text string")
    rows = shards.assign_shards(docs.repartition(5), 4).join(docs.distinct(), "doc_id").collect()
    for shard in range(4):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert all(r.size == len((r.text or "").encode()) + 16 for r in rows)
    assert len({(r.text or "", r.shard) for r in rows}) == len({r.text or "" for r in rows})
    totals = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert max(totals) < 1.05 * min(totals)
    assert shards.assign_shards(odd_documents, 3).count() == odd_documents.count()
    assert shards.assign_shards(odd_documents.limit(0), 3).count() == 0


def test_block_spreads_to_aliases(spark):
    rules = [url_rules.Rule("block", "bad.com"), url_rules.Rule("allow", "bad.com", "/ok/"), url_rules.Rule("allow", "fine.org")]
    # Made-up pages; b.net names a blocked page as its canonical address, c.net redirects to b.net.
    pages = [(1, "http://www.bad.com/x", ""), (2, "http://b.net/p?q=1", '<link rel="canonical" href="https://www.bad.com/x">'),
             (3, "http://c.net/", '<meta http-equiv="refresh" content="0; url=http://b.net/p?q=1&amp;utm_source=c">'), (4, "https://BAD.com/ok/1", None),
             (5, "http://d.net/a", '<link href="//fine.org/a" rel=canonical>'), (6, "http://e.net/b", '<link rel=canonical href="http://d.net/a">'),
             (7, "http://bad.com/y", '<link rel=canonical href="http://d.net/a">'), (8, None, None), (9, "no address", ""), (10, "http://notbad.com/", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in url_rules.judged_urls(df, rules, url_rules.page_links(df)).collect()}
    assert {k: r.verdict for k, r in found.items()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow",
                                                        7: "block", 8: "allow", 9: "allow", 10: "allow"}
    assert (found[4].host, found[4].path, found[4].rule) == ("bad.com", "/ok/1", "bad.com/ok/")
    assert (found[8].host, found[9].path, found[9].rule) == ("", "", None)


def test_pages_told_apart_by_query_are_judged_apart(spark):
    # Made-up pages: one of three views redirects to a blocked address.
    pages = [(k, f"http://a.net/view?id={k}", '<meta http-equiv="refresh" content="0; url=http://bad.com/">' if k == 1 else "") for k in (1, 2, 3)]
    df = spark.createDataFrame(pages + [(4, "http://a.net/view/?utm_source=x&id=1#top", "")], "page_id long, url string, html string")
    found = url_rules.judged_urls(df, [url_rules.Rule("block", "bad.com")], url_rules.page_links(df)).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow", 3: "allow", 4: "block"}
    assert url_rules.judged_urls(df.limit(0), [], url_rules.page_links(df.limit(0))).count() == 0


def test_block_passes_through_relative_links(spark):
    # Made-up pages: each redirects to the next, the last one to a blocked address.
    to = '<meta http-equiv="refresh" content="0; url={}">'.format
    pages = [(1, "http://a.net/en/start", to("next.html")), (2, "http://a.net/en/next.html", to("../de/./x")),
             (3, "http://a.net/de/x", to("http://bad.com/")), (4, "http://a.net", to("de/x")), (5, "http://a.net/y", to("mailto:x"))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = url_rules.judged_urls(df, [url_rules.Rule("block", "bad.com")], url_rules.page_links(df)).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow"}


def test_events_are_folded(spark):
    # Made-up chat: a streamed answer, regenerated once, then edited; the control strings try the escaping.
    events = [(1, 0, 0, "message", "user", "hi <|end|> \\"), (1, 1, 0, "message", "assistant", "be"), (1, 1, 1, "delta", "assistant", "gin"),
              (1, 1, 2, "regenerate", "assistant", None), (1, 1, 3, "delta", "assistant", "o"), (1, 1, 4, "delta", "assistant", "k"),
              (2, 0, 0, "message", "assistant", "x"), (2, 0, 1, "edit", "assistant", "y<\\|"), (None, 0, 0, None, None, None)]
    df = spark.createDataFrame(events, "c long, t long, s long, e string, role string, text string").repartition(4)
    out = chat.format_conversations(df, "c", "t", "s", "e").collect()
    texts = {(r.conversation, r.position): chat.read_back(r.formatted) for r in out}
    assert texts == {(1, 0): ("user", "hi <|end|> \\"), (1, 1): ("assistant", "ok"), (2, 0): ("assistant", "y<\\|"), (None, 0): ("", "")}
    assert {chat.unescaped(r.formatted[r.learn_from:r.learn_to]) for r in out if r.learn_from} == {"ok", "y<\\|"}


def test_escaping_is_reversible():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices("\\<|>a", k=12))
        assert chat.unescaped(chat.escaped(text)) == text and "<|" not in chat.escaped(text)


def test_pipeline_keeps_one_document_of_each_class(spark, copies, odd_documents):
    import corpus_pipeline
    docs = odd_documents.unionAll(odd_documents)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert kept.count() == near_duplicate_classes(docs).select("class_id").distinct().count()
    masked = corpus_pipeline.mask_personal_data(spark, docs, "")
    assert masked.columns == docs.columns and masked.count() == docs.count()
