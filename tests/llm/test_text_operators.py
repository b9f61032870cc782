"""Language, quality, tokens, rules and identifiers, against brute force, held-out rows and other encoders."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tickerpulse.llm import identifiers, language, quality, rules, tokens
from tickerpulse.llm.sampling import held_out, sample_per_class


@pytest.fixture(scope="module")
def labelled(spark, words):
    """Made-up texts: bad ones (every fifth) repeat each word."""
    rng = random.Random(1)
    rows = []
    for i in range(400):
        lang = ("aa", "bb")[i % 2]
        text = rng.choices(words[lang], k=80)
        rows.append((i, " ".join(w for w in text for _ in range(5 if i % 5 == 0 else 1)), lang, int(i % 5 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").cache()


def test_language_of_held_out_rows(labelled, odd_documents):
    model = language.fit_languages(labelled.where(~held_out(F.col("doc_id"))))
    found = labelled.where(held_out(F.col("doc_id"))).select("lang", language.language_of(F.col("text"), model).alias("f"))
    rows = found.select("lang", "f.*").collect()
    assert len(rows) > 50
    assert sum(r.lang == r.language for r in rows) >= 0.95 * len(rows)
    odd = {r.text: r.f for r in odd_documents.select("text", language.language_of(F.col("text"), model).alias("f")).collect()}
    assert odd[None].language == odd[""].language == odd[" \n\t"].language == "und"
    marks = ["\u2764\ufe0f", "\u2600\ufe0f 12:30", "1\ufe0f\u20e3 2\ufe0f\u20e3"]
    emoji = odd_documents.sparkSession.createDataFrame([(t,) for t in marks], "t string").select(language.language_of(F.col("t"), model).alias("f"))
    assert {r.f.language for r in emoji.collect()} == {"und"}
    assert odd["word"].language in ("aa", "bb")
    assert all(0 <= f.score <= 1 for f in odd.values())


def test_language_without_examples(spark, odd_documents):
    model = language.fit_languages(odd_documents.limit(0))
    rows = odd_documents.select(language.language_of(F.col("text"), model).alias("f")).collect()
    assert {r.f.language for r in rows} == {"und"}


def test_quality_of_held_out_rows(labelled, odd_documents):
    labels = labelled.select("doc_id", "quality")
    model = quality.fit_quality(labelled, labels.where(~held_out(F.col("doc_id"))))
    rows = labelled.where(held_out(F.col("doc_id"))).select("quality", quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert sum((r.s >= 0.7) == (r.quality == 1) for r in rows) >= 0.97 * len(rows)
    scores = [r.s for r in odd_documents.select(quality.quality_score(F.col("text"), model).alias("s")).collect()]
    assert len(scores) == odd_documents.count() and all(0 <= s <= 1 for s in scores)
    nothing = quality.fit_quality(labelled, labels.limit(0))
    assert {r.s for r in odd_documents.select(quality.quality_score(F.col("text"), nothing).alias("s")).collect()} == {1.0}


def test_sample_is_bounded_and_repeatable(spark):
    rows = spark.range(20_000).select(F.col("id").alias("k"), F.when(F.col("id") < 50, "rare").otherwise("common").alias("c"))
    first, again = (sample_per_class(rows.repartition(n), "c", "k", 500).collect() for n in (3, 7))
    assert sorted(first) == sorted(again)
    sizes = Counter(r.c for r in first)
    assert sizes["rare"] == 50 and 400 < sizes["common"] < 600


@pytest.fixture(scope="module")
def entries(spark):
    return tokens.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_tokens_equal_another_encoder(spark, odd_documents, entries):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("other", pat_str=pattern, mergeable_ranks={e: i for i, e in enumerate(entries)}, special_tokens={})
    rng = random.Random(3)
    texts = ["".join(rng.choices(list(" \n\t'sabAé中🎉1٣#\x1c\x85　"), k=120)) for _ in range(200)]
    made = spark.createDataFrame([(t,) for t in texts], "text string").unionByName(odd_documents.select("text"))
    ids = made.select("text", tokens.token_ids(F.col("text"), entries).alias("ids"))
    for row in ids.select("*", tokens.decoded_text(F.col("ids"), entries).alias("back")).collect():
        assert row.ids == other.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_perfect_hash_is_minimal(entries):
    table = tokens.PerfectHash(entries[:5000])
    assert sorted(table.slots.tolist()) == list(range(5000))
    assert table.find(entries[:5000]) == list(range(5000))
    assert set(table.find([b"not an entry", *entries[5000:6000]])) == {-1}
    assert tokens.PerfectHash([]).find([b"x"]) == [-1]


def counted(text):
    """A plain reading of the counts of text_measures."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counts(spark, odd_documents):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["a", "b", "é", "#", "x\n", "\n\n"], k=rng.randint(1, 60))) for _ in range(300)]
    made = spark.createDataFrame([(t,) for t in texts], "text string").unionByName(odd_documents.select("text"))
    for row in rules.measured(made, ["text"]).collect():
        assert counted(row.text) == (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)


def test_limits_follow_the_group(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"{'long' * (i % 2 * 3 + 1)}{rng.randint(0, 999)}" for _ in range(30)), str(i % 2), None) for i in range(600)]
    rows += [(1000, " ".join(f"{'long' * 4}{k}" for k in range(30)), "0", None), (1001, " ".join(f"a{k} ###" for k in range(30)), "1", None)]
    texts = rules.measured(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), ["doc_id", "lang", "source"])
    dropped = {r.doc_id for r in rules.judged(texts, ["lang", "source"]).where("not kept").collect()}
    assert dropped == {1000, 1001}
    assert rules.judged(texts.limit(0), ["lang", "source"]).count() == 0


def test_languages_are_judged_by_their_own_texts(spark):
    # Made-up texts: 400 of short words, 20 in a language without spaces between words, and 60 with one odd text.
    rng = random.Random(7)
    make = lambda n, size: " ".join("".join(rng.choices("abcdefgh", k=size)) for _ in range(n))
    rows = [(i, make(30, 5), "en", "web") for i in range(400)] + [(i, make(12, rng.randint(30, 50)), "zh", "web") for i in range(400, 420)]
    few = [(i, make(30, 5), "en", "web") for i in range(60)] + [(60, make(30, 40), "en", "web")]
    for made, want in ((rows, set()), (few, {60})):
        texts = rules.measured(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"), ["doc_id", "lang", "source"])
        assert {r.doc_id for r in rules.judged(texts, ["lang", "source"]).where("not kept").collect()} == want


def luhn(digits):
    return sum(d - 9 * (d > 9) for d in (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits)))) % 10 == 0


def plain_spans(text):
    """Spans by Python's regular expressions, in the simplest form of the patterns."""
    found = []
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(x) < 256 for x in m[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return ",".join(f"{identifiers.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_base_spans_equal_plain_search(spark, odd_documents):
    rng = random.Random(2)
    parts = ["1", "2", "0", "41", ".", ".", "@", "a", "b", "+", "-", " ", "(", "é", "🎉", "_", "4111111111111111", "555"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(800)]
    made = spark.createDataFrame([(t,) for t in texts], "text string").unionByName(odd_documents.select("text"))
    for row in made.select("text", identifiers.span_text(identifiers.found_in(F.col("text"))["base"]).alias("s")).collect():
        assert row.s == plain_spans(row.text)


def test_long_texts_take_time_by_their_length(spark):
    # Made-up tokens, and an address now and then. Spans and masks of a long text are those of its parts, moved.
    part = " ".join(f"a{k}" if k % 50 else f"me{k}@x.example" for k in range(1000)) + " "
    texts = spark.createDataFrame([(n, part * n) for n in (1, 60)], "n int, text string")
    seconds, rows = {}, {}
    for n in (1, 60):
        begun = time.monotonic()
        found = texts.where(F.col("n") == n).withColumn("f", identifiers.found_in(F.col("text")))
        rows[n] = found.select("f", identifiers.masked(F.col("text"), F.col("f.base")).alias("masked")).first()
        seconds[n] = time.monotonic() - begun
    for kind in ("base", "tokens"):
        one = [(s.start, s.end, s.value) for s in rows[1].f[kind]]
        assert [(s.start, s.end, s.value) for s in rows[60].f[kind]] == [(a + k * len(part), b + k * len(part), v) for k in range(60) for a, b, v in one]
    assert rows[60].masked == rows[1].masked * 60 and rows[1].masked.count("[EMAIL]") == 20
    assert seconds[60] < 30


def test_patterns_find_unknown_forms(spark):
    # Made-up addresses and numbers. One user writes an account name where all others have an e-mail address.
    rows = [(f"so write to mailbox: user{i}@mail.example or wait {i} days",) for i in range(60)]
    rows += [("so write to mailbox: user_99.home or wait 3 days",), (None,)]
    texts = spark.createDataFrame(rows, "text string")
    found = texts.select("text", identifiers.found_in(F.col("text")).alias("found"))
    patterns = identifiers.learn_patterns(found)
    assert [tuple(r) for r in patterns.collect()] == [("mailbox: ", 0)]
    masked = identifiers.masked(F.col("text"), F.col("spans"))
    spans = identifiers.with_all_spans(found, patterns, "found", "spans")
    assert {r[0] for r in spans.select(masked).collect() if r[0] and " 3 " in r[0]} == {"so write to mailbox: [EMAIL] or wait 3 days"}
    assert identifiers.learn_patterns(found.limit(0)).count() == 0


def test_rare_patterns_are_trusted_in_large_corpora(spark):
    # Made-up addresses: 12 after a rare word, 15,000 after a common one.
    texts = spark.range(15_012).select(F.concat(F.when(F.col("id") < 12, "posta: ").otherwise("mail: "), F.lit("user"), "id",
                                                F.lit("@mail.example")).alias("text"))
    patterns = identifiers.learn_patterns(texts.select(identifiers.found_in(F.col("text")).alias("found")))
    assert {tuple(r) for r in patterns.collect()} == {("posta: ", 0), ("mail: ", 0)}


def test_spaced_numbers_are_masked_whole(spark):
    # Made-up numbers. Most are international; the last ones are national, in groups.
    rows = [(f"my phone: +49 30 {1234000 + i} or so",) for i in range(80)]
    national = ["030 1234567", "(030) 123-4567", "030.123.4567"]
    texts = spark.createDataFrame(rows + [(f"my phone: {n} at home",) for n in national], "text string")
    masked = corpus_pipeline.mask_personal_data(spark, texts, "")
    assert [r.text for r in masked.where("text like '%home'").collect()] == ["my phone: [PHONE] at home"] * 3
    near = spark.createDataFrame([("port 80 10.0.0.1",)], "text string").select(identifiers.found_in(F.col("text")).alias("f")).first().f
    assert [t.value for t in near.tokens] == ["80"] and [b.value for b in near.base] == ["10.0.0.1"]
