"""The price-jump label: which ticker-days may carry one, and its capped score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.dates import calendar_day
from tickerpulse.functions.scores import ramp, target_score

MIN_AGE_DAYS = 60
MIN_PRICE = 0.00015
MIN_VOLUME = 500


def eligible(first_date: Column, min_age_days: int = MIN_AGE_DAYS, min_price: float = MIN_PRICE,
             min_volume: float = MIN_VOLUME) -> Column:
    """More than `min_age_days` after first trade, positive ohlc, two_wk_avg above `min_price` and
    two_wk_vol above `min_volume`; all strict, and a null fails (the price floor is tested on two_wk_avg)."""
    cond = ((F.col("date") > calendar_day(first_date, min_age_days))
            & (F.col("ohlc") > F.lit(0.0))
            & (F.col("two_wk_avg") > F.lit(float(min_price)))
            & (F.col("two_wk_vol") > F.lit(float(min_volume))))
    return F.coalesce(cond, F.lit(False))


def with_first_date(board: DataFrame, history: DataFrame) -> DataFrame:
    """Attach each ticker's earliest stored date (over all its rows). One row per ticker on the right."""
    firsts = history.groupBy("ticker").agg(F.min("date").alias("first_date"))
    return board.join(firsts, "ticker", "left")


def eligible_days(board: DataFrame, history: DataFrame, **thresholds) -> DataFrame:
    rows = with_first_date(board, history)
    return (rows.where(eligible(F.col("first_date"), **thresholds))
            .select("ticker", "date", "first_date", "ohlc", "two_wk_avg", "two_wk_vol"))


def target_column() -> Column:
    return target_score(F.col("one_wk_avg"), F.col("two_wk_avg"), F.col("ohlc"))


def target_view(board: DataFrame, history: DataFrame, **thresholds) -> DataFrame:
    """(ticker, date, target) for every eligible ticker-day."""
    rows = with_first_date(board, history)
    return rows.where(eligible(F.col("first_date"), **thresholds)).select(
        "ticker", "date", target_column().alias("target"))


def target_scores(bars: DataFrame) -> DataFrame:
    """Both ramps and the label for every bar, eligible or not."""
    one = ramp(F.col("one_wk_avg"), F.col("ohlc"), 5.0)
    two = ramp(F.col("two_wk_avg"), F.col("ohlc"), 3.0)
    return bars.select("ticker", "date", one.alias("one_wk_ramp"), two.alias("two_wk_ramp"),
                       (one + two / F.lit(2.0)).alias("target"))
