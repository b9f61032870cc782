"""Chains of jobs: the nightly model refresh and the whole chain from probing to training table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.plans import audit, features, intake, prices, tickers, training
from tickerpulse.session import checkpoint_dir
from tickerpulse.sources import TableStore
from tickerpulse.sources.feeds import clean_price_feed

MODEL_COLUMNS = ["ticker", "date", "ohlc", "dollar_volume", "posts", "sentiment_polarity", "sentiment_subjectivity",
                 "daily_ranking", "target", "working_train", "working_validation", "model_development_train",
                 "model_development_test"]


def _prices_then_model(store: TableStore) -> DataFrame:
    feed, _ = clean_price_feed(store.read("price_feed"))
    history, symbols = prices.update_price_history(
        store.read("price_history"), feed, store.read("symbols"), store.read("price_failures"),
        store.read("parameters"))
    history = store.replace("price_history", history)
    symbols = store.replace("symbols", symbols)
    board_date = store.replace("board_date", features.build_board_date(store.read("messages"), symbols, history))
    return store.publish("model_data", training.build_model_data(board_date))


def daily_model_refresh(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Load landed prices and refresh metrics, rebuild board_date on them, then model_data."""
    store = TableStore(spark, root, target_root)
    return _prices_then_model(store).select(*MODEL_COLUMNS)


def audit_tables(spark: SparkSession, root: str) -> DataFrame:
    """Nightly audit of the stored tables: one row per fault and item."""
    store = TableStore(spark, root)
    return audit.audit_tables(store.read("messages"), store.read("symbols"), store.read("price_history"))


def end_to_end_refresh(spark: SparkSession, root: str, target_root: str | None = None,
                       as_of: dt.datetime = intake.AS_OF) -> DataFrame:
    """Extend the log, ingest payloads, resolve tickers, load prices, rebuild features, labels and splits."""
    store = TableStore(spark, root, target_root)
    checkpoint_dir(spark)
    parameters, added, _ = intake.extend_message_log(store.read("messages"), store.read("parameters"),
                                                     store.read("probes"))
    store.replace("parameters", parameters)
    extended = store.read("messages").unionByName(added.checkpoint(eager=True))
    new_messages, symbols = intake.ingest_messages(extended, store.read("payloads"), store.read("symbols"), as_of)
    store.replace("messages", new_messages)
    store.replace("symbols", tickers.resolve_tickers(symbols, store.read("board_pages"), as_of))
    return _prices_then_model(store)
