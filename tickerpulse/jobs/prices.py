"""Jobs for the daily price load and the forward metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import bars, boards, metrics, windows
from tickerpulse.operators.messages import parameter_value
from tickerpulse.plans import features, prices
from tickerpulse.sources import TableStore
from tickerpulse.sources.feeds import clean_price_feed


def update_price_history(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Daily load: append new landed bars of the universe, refresh per-ticker metrics, flag failed tickers.
    Writes price_history and symbols; replaying the same feed changes nothing."""
    store = TableStore(spark, root, target_root)
    feed, _ = clean_price_feed(store.read("price_feed"))
    history, symbols = prices.update_price_history(
        store.read("price_history"), feed, store.read("symbols"), store.read("price_failures"),
        store.read("parameters"))
    store.replace("symbols", symbols)
    return store.publish("price_history", history)


def rebuild_price_metrics(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    store = TableStore(spark, root, target_root)
    return store.publish("price_history", prices.rebuild_price_metrics(store.read("price_history")))


def restate_price_history(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Correct stored bars from copies landed later and refresh their metrics; writes price_history."""
    store = TableStore(spark, root, target_root)
    return store.publish("price_history", prices.restate_price_history(store.read("price_history"), store.read("price_feed")))


def forward_price_metrics(spark: SparkSession, root: str) -> DataFrame:
    history = TableStore(spark, root).read("price_history")
    rebuilt = prices.rebuild_price_metrics(history)
    return rebuilt.select("ticker", "date", "one_wk_avg", "two_wk_avg", "two_wk_vol")


def forward_metrics_global(spark: SparkSession, root: str) -> DataFrame:
    stored = features.stored_bars(TableStore(spark, root).read("price_history")).select(
        "ticker", "date", "ohlc", "dollar_volume")
    return windows.with_global_forward_metrics(stored).select(
        "ticker", "date", "one_wk_avg", "two_wk_avg", "two_wk_vol")


def backfilled_tickers(spark: SparkSession, root: str) -> DataFrame:
    return metrics.backfilled_tickers(TableStore(spark, root).read("price_history"))


def backfilled_history(spark: SparkSession, root: str) -> DataFrame:
    return metrics.backfilled_history(TableStore(spark, root).read("price_history"))


def recompute_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return metrics.recompute_cutoff(TableStore(spark, root).read("price_history"))


def metric_scope(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metric_scope(TableStore(spark, root).read("price_history"))


def apply_metrics(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    store = TableStore(spark, root, target_root)
    return store.publish("price_history", metrics.apply_metrics(store.read("price_history")))


def set_parameter(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Store the recompute cutoff as `ticker_recent_date`; writes parameters."""
    store = TableStore(spark, root, target_root)
    new = metrics.set_cutoff_parameter(store.read("parameters"), store.read("price_history"))
    return store.publish("parameters", new)


def load_price_feed(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Landed bars read with the fixed schema; rows without date or ticker go to price_feed_quarantine."""
    store = TableStore(spark, root, target_root)
    rows, quarantine = clean_price_feed(store.read("price_feed"))
    store.publish("price_feed_quarantine", quarantine)
    return rows


def derive_bar_metrics(spark: SparkSession, root: str) -> DataFrame:
    return bars.derive_bar_metrics(TableStore(spark, root).read("price_feed"))


def fresh_bars(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, root)
    as_of = parameter_value(store.read("parameters"), prices.AS_OF_PARAMETER, "value_date")
    return bars.fresh_bars(store.read("price_feed"), store.read("price_history"), as_of)


def distinct_bars(spark: SparkSession, root: str) -> DataFrame:
    return bars.distinct_bars(TableStore(spark, root).read("price_feed"))


def resolve_bar_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return bars.resolve_bar_conflicts(TableStore(spark, root).read("price_feed"))


def unseen_bars(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, root)
    return bars.unseen_bars(store.read("price_feed"), store.read("price_history"))


def ticker_universe(spark: SparkSession, root: str) -> DataFrame:
    return boards.ticker_universe(TableStore(spark, root).read("symbols"))


def shard_universe(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """The load universe with its shard; written partitioned by shard as price_universe."""
    store = TableStore(spark, root, target_root)
    written = store.publish("price_universe", boards.shard_universe(store.read("symbols")), partition_by=["shard"])
    return written.select("ticker", "symbol_id", F.col("shard").cast("int").alias("shard"))


def last_loaded_date(spark: SparkSession, root: str) -> DataFrame:
    return bars.last_loaded_date(TableStore(spark, root).read("price_history"))


def flag_price_failures(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    store = TableStore(spark, root, target_root)
    return store.publish("symbols", boards.flag_price_failures(store.read("symbols"), store.read("price_failures")))
