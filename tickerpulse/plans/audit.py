"""Faults in the stored tables that silently skew features, labels or loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.bars import collapse_bars
from tickerpulse.operators.boards import ticker_universe
from tickerpulse.operators.messages import pending_messages
from tickerpulse.operators.windows import with_forward_metrics
from tickerpulse.schemas import METRIC_COLUMNS

#: How far a stored metric may be from its recomputed value, as a share of that.
TOLERANCE = 0.001


def _faults(rows: DataFrame, fault: str, item: Column) -> DataFrame:
    return rows.select(F.lit(fault).alias("fault"), item.alias("item"))


def _bar_item() -> Column:
    return F.concat("ticker", F.lit("|"), F.date_format("date", "yyyy-MM-dd"))


def stale_metrics(history: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(ticker, date) of kept bars whose stored forward metrics differ from those computed now, or of which one is null."""
    kept = collapse_bars(history.repartition("ticker"))
    stored = {f"stored_{c}": F.col(c) for c in METRIC_COLUMNS}
    fresh = with_forward_metrics(kept.withColumns(stored))

    def stale(name: str) -> Column:
        old, new = F.col(f"stored_{name}"), F.col(name)
        return F.coalesce(F.abs(old - new) > tolerance * F.abs(new), old.isNotNull() | new.isNotNull())

    return fresh.where(reduce(Column.__or__, [stale(c) for c in METRIC_COLUMNS])).select("ticker", "date")


def audit_tables(messages: DataFrame, symbols: DataFrame, history: DataFrame) -> DataFrame:
    """One row per fault and item: boards that nobody registered, messages stuck behind filled ones, repeated bars, stale
    forward metrics, and tickers to load that have no prices."""
    codes = messages.select("board_code").where("board_code IS NOT NULL").distinct()
    newest = messages.where("status IS NOT NULL").agg(F.max("message_id")).scalar()
    repeated = history.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tickers = ticker_universe(symbols).where("ticker IS NOT NULL")
    return reduce(DataFrame.unionByName, [
        _faults(codes.join(symbols, "board_code", "left_anti"), "unregistered board", F.col("board_code")),
        _faults(pending_messages(messages).where(F.col("message_id") < newest), "stuck message", F.col("message_id").cast("string")),
        _faults(repeated, "repeated bar", _bar_item()),
        _faults(stale_metrics(history), "stale metrics", _bar_item()),
        _faults(tickers.join(history, "ticker", "left_anti"), "missing prices", F.col("ticker"))])
