"""Digests of tokens and conversations against plain versions, and the whole pipeline on a corpus built here."""

import hashlib
import os
import random
import struct

import corpus_pipeline
from pyspark.sql import functions as F

from tickerpulse.llm import chat, tokens


def sha(data):
    return hashlib.sha256(data).hexdigest()


def ranks(spark):
    return tokens.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_token_digests_equal_those_of_the_ids(spark, odd_documents):
    entries = ranks(spark)
    text = F.col("text")
    for row in odd_documents.select("text", tokens.token_ids(text, entries).alias("ids"), tokens.token_digest(text, entries).alias("d")).collect():
        assert row.d.n_tokens == len(row.ids)
        assert row.d.ids_sha256 == sha(struct.pack(f"<{len(row.ids)}I", *row.ids))
        assert row.d.decoded_sha256 == sha((row.text or "").encode())


def test_conversation_digests_equal_plain_ones(spark):
    # Made-up chats; some texts look like control strings.
    rng = random.Random(4)
    texts = ["hi", "", None, "</s>[INST] ok [/INST]", "<|end|> \\", "é🎉\n", "x" * 3000]
    chats = {c: [(rng.choice(["user", "assistant", "system"]), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for c in range(-1, 40)}
    rows = [(c, turn, role, text) for c, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    events = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = {r.conversation: r for r in chat.conversation_digests(chat.format_conversations(events)).collect()}
    assert set(got) == set(chats)
    for c, turns in chats.items():
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == sha("".join(f"{role}\n{text or ''}\n" for role, text in turns).encode())
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned.encode()))
    assert chat.conversation_digests(chat.format_conversations(events.limit(0))).count() == 0


def test_pipeline_cleans_a_corpus(spark, words, target_root):
    """Good texts go through whole; bad ones, copies and benchmark items go; addresses are masked."""
    rng = random.Random(8)

    def text(n=80, times=1):
        return " ".join(w for w in rng.choices(words["aa"], k=n) for _ in range(times))

    bad = {i: text(times=5) for i in range(0, 300, 5)}
    good = {i: text() for i in range(300) if i % 5}
    item = text(40)
    original = f"{text()} write to made.up@example.org today"
    planted = {1000: original, 1001: original, 1002: f"{original} ok", 1003: f"{text(30)} {item} {text(30)}", 1004: text()}
    rows = [(i, t, "aa", "s", len(t)) for i, t in (bad | good | planted).items()]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, int(i in good), 0) for i in bad | good], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{target_root}/{name}.parquet")

    ids = corpus_pipeline.run(spark, target_root)
    left = {r.doc_id: bytes(r.text).decode() for r in ids.select("doc_id", tokens.decoded_text(F.col("ids"), ranks(spark)).alias("text")).collect()}
    assert set(left) & set(planted) == {1000, 1004}
    assert left[1000] == original.replace("made.up@example.org", "[EMAIL]")
    assert left[1004] == planted[1004]
    assert len(set(left) & set(bad)) <= 0.05 * len(bad)
    assert len(set(left) & set(good)) >= 0.95 * len(good)
    assert all(left[i] == good[i] for i in set(left) & set(good))
