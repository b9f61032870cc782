"""Jobs scoring post text with the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.operators import text
from tickerpulse.sources import TableStore


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, root)
    return text.score_sentiment(store.read("message_texts"), store.read("lexicon"))


def backfill_sentiment(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Fill missing sentiment of active messages from their text; writes messages."""
    store = TableStore(spark, root, target_root)
    new = text.backfill_sentiment(store.read("messages"), store.read("message_texts"), store.read("lexicon"))
    return store.publish("messages", new)
