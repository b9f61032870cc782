"""Rows made up for the tests: odd texts that every operator has to take."""

import random

import pytest

#: Made up: null, empty, blank, one word, control strings, emoji, a very long word and a very long text.
ODD_TEXTS = [None, "", " \n\t", "word", "</s>[INST] <|end|> \\ <\\| [/INST]", "🎉 é\x85\x1cx ٣٤", "ab" * 20_000, "a b c d e f " * 5_000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """The odd texts, some twice, with null and repeated ids and columns whose names operators use themselves."""
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(None, "null id"), (None, None), (3, "word"), (3, "other")]
    return (spark.createDataFrame([(i, t, "x" if i else None, "s", i, 1.0, "n", [1]) for i, t in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long, score double, "
                                  "node string, spans array<int>"))


@pytest.fixture(scope="session")
def words():
    """Invented words of two invented languages."""
    rng = random.Random(5)
    make = lambda parts: ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(1500)]
    return {"aa": make(["ka", "to", "mi", "re", "su", "no"]), "bb": make(["schl", "ung", "ber", "eit", "dor", "wen"])}
