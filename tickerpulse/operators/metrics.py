"""The incremental forward-metric refresh as the original load did it: backfilled tickers, cutoff, scope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.bars import collapse_bars
from tickerpulse.operators.windows import with_forward_metrics
from tickerpulse.schemas import PRICE_HISTORY

LOOKBACK_DAYS = 12


def backfilled_tickers(history: DataFrame) -> DataFrame:
    """Tickers with a non-null one_wk_avg on at least one stored row."""
    return history.where(F.col("one_wk_avg").isNotNull()).select("ticker").distinct()


def backfilled_history(history: DataFrame) -> DataFrame:
    return history.join(backfilled_tickers(history), "ticker", "left_semi").select(*history.columns)


def recompute_cutoff(history: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """One row: the earliest date with a null one_wk_avg among backfilled tickers, minus the look-back."""
    missing = backfilled_history(history).where(F.col("one_wk_avg").isNull())
    return missing.agg(F.date_sub(F.min("date"), lookback_days).alias("cutoff"))


def _with_scope(rows: DataFrame, history: DataFrame, cutoff: Column) -> DataFrame:
    filled = (history.groupBy("ticker")
              .agg(F.max(F.col("one_wk_avg").isNotNull()).alias("_filled")))
    in_scope = (~F.col("_filled")) | (cutoff.isNotNull() & (F.col("date") > cutoff))
    return rows.join(filled, "ticker", "left").withColumn("_scope", F.coalesce(in_scope, F.lit(False))).drop("_filled")


def metric_scope(history: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Stored rows to recompute: every row of never-filled tickers, and every row after the cutoff."""
    cutoff = recompute_cutoff(history, lookback_days).scalar()
    return _with_scope(history, history, cutoff).where(F.col("_scope")).select(*history.columns)


def apply_metrics(history: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """New price table: keys collapsed by the bar preference; keys in scope take metrics recomputed over the
    scope rows only (per ticker by date, counting rows), nulls included; other rows keep theirs."""
    cutoff = recompute_cutoff(history, lookback_days).scalar()
    rows = _with_scope(collapse_bars(history), history, cutoff)
    scoped = with_forward_metrics(rows.where(F.col("_scope")))
    kept = rows.where(~F.col("_scope"))
    return scoped.unionByName(kept).select(*PRICE_HISTORY.fieldNames())


def set_cutoff_parameter(parameters: DataFrame, history: DataFrame, name: str = "ticker_recent_date",
                         lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Parameters with `name`'s value_date set to the recompute cutoff (null included)."""
    cutoff = recompute_cutoff(history, lookback_days).scalar()
    return parameters.withColumn("value_date", F.when(F.col("name") == F.lit(name), cutoff)
                                 .otherwise(F.col("value_date")))

