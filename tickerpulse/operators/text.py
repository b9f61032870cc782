"""Lexicon sentiment of post text, and backfilling missing message sentiment from it."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickerpulse.operators.activity import distinct_messages

# Tokens are maximal runs of Unicode letters; digits, apostrophes, punctuation, emoji and spaces separate them.
TOKEN_PATTERN = r"\p{L}+"
# Characters that NFC can change: marks, conjoining Hangul letters, and what Unicode replaces by another character.
# They all lie outside ASCII and the letters of Latin-1 and Latin Extended-A; only text with others is normalised.
MAY_CHANGE = r"[^\x00-\x{17F}]"


@F.pandas_udf(StringType())
def _nfc(text: pd.Series) -> pd.Series:
    return text.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def nfc_texts(texts: DataFrame) -> DataFrame:
    """`text` in Unicode NFC, so a decomposed accent still forms one letter run with its base letter."""
    marked = F.col("text").rlike(MAY_CHANGE)
    decomposed = texts.where(marked).withColumn("text", _nfc(F.col("text")))
    return texts.where(~marked | F.col("text").isNull()).unionByName(decomposed)


def letter_tokens(text: Column) -> Column:
    """The lower-cased runs of letters of a text in NFC, in order; null for a null text."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def score_sentiment(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per distinct message_id: mean polarity and subjectivity over lexicon words found in the text, each
    occurrence counted; 0 when nothing matches or the text is empty or null. Text is taken in NFC and
    tokens are lower-cased.

    Rows sharing an id are copies, which leave a mean as it is, so texts are never shuffled to drop them.
    Tokens are exploded in place (a text without tokens keeps one null token) and left-joined to the lexicon, a
    word list that Spark broadcasts by its size; only partial sums per message move.
    """
    tokens = nfc_texts(texts.select("message_id", "text")).select(
        "message_id",
        F.explode_outer(letter_tokens(F.col("text"))).alias("word"))
    words = lexicon.select("word", "polarity", "subjectivity")
    return (tokens.join(words, "word", "left")
            .groupBy("message_id")
            .agg(F.coalesce(F.avg("polarity"), F.lit(0.0)).alias("polarity"),
                 F.coalesce(F.avg("subjectivity"), F.lit(0.0)).alias("subjectivity")))


def backfill_sentiment(messages: DataFrame, texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Active messages with post text get a null polarity or subjectivity filled from the text's score;
    a supplied score is never replaced, and every other row and column is copied."""
    msgs = distinct_messages(messages, by_id=True)
    scores = score_sentiment(texts, lexicon)
    joined = msgs.join(scores, "message_id", "left")
    active = (F.col("status") == F.lit("Active")) & F.col("polarity").isNotNull()
    fill = {
        "sentiment_polarity": F.when(active & F.col("sentiment_polarity").isNull(), F.col("polarity"))
        .otherwise(F.col("sentiment_polarity")),
        "sentiment_subjectivity": F.when(active & F.col("sentiment_subjectivity").isNull(), F.col("subjectivity"))
        .otherwise(F.col("sentiment_subjectivity")),
    }
    return joined.select(*[fill[c].alias(c) if c in fill else F.col(c) for c in messages.columns])
