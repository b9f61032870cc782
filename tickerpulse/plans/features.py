"""The ticker-day feature table and its label.

board_view joins each stored bar to that day's activity; target_view labels eligible days; the
board_date table is both plus a surrogate row id, computed in one plan (the label is a column of the
feature rows, so the feature view is never expanded twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators.activity import daily_sentiment
from tickerpulse.operators.bars import collapse_bars
from tickerpulse.operators.labels import eligible, target_column, target_view, with_first_date
from tickerpulse.operators.windows import with_global_position
from tickerpulse.schemas import BOARD_DATE

BOARD_VIEW_COLUMNS = ["date", "ticker", "sentiment_polarity", "sentiment_subjectivity", "posts", "daily_ranking",
                      "ohlc", "dollar_volume", "one_wk_avg", "two_wk_avg", "two_wk_vol"]


def stored_bars(history: DataFrame) -> DataFrame:
    """One stored bar per (ticker, date), by the bar preference, with the columns the features use."""
    return collapse_bars(history.select("ticker", "date", "volume", "open", "high", "low", "close", "ohlc",
                                        "dollar_volume", "one_wk_avg", "two_wk_avg", "two_wk_vol"))


def join_prices_sentiment(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Every bar with that day's activity; activity on days without a bar is dropped."""
    return bars.join(daily, ["ticker", "date"], "left")


def fill_quiet_days(board: DataFrame) -> DataFrame:
    """Null posts and sentiments become 0 on days without activity; the rank stays null."""
    return board.withColumns({
        "sentiment_polarity": F.coalesce("sentiment_polarity", F.lit(0.0)),
        "sentiment_subjectivity": F.coalesce("sentiment_subjectivity", F.lit(0.0)),
        "posts": F.coalesce("posts", F.lit(0)).cast("bigint"),
    })


def board_view(messages: DataFrame, symbols: DataFrame, history: DataFrame) -> DataFrame:
    """Every stored bar with that day's posts, mean sentiment and activity rank of its ticker's boards.

    The daily activity table is one row per active ticker-day, far smaller than the log.
    """
    joined = join_prices_sentiment(stored_bars(history), daily_sentiment(messages, symbols))
    return fill_quiet_days(joined).select(*BOARD_VIEW_COLUMNS)


def attach_target(board: DataFrame, targets: DataFrame) -> DataFrame:
    """Every feature row with its label from a (ticker, date, target) table; null where it has none."""
    return board.join(targets.select("ticker", "date", "target"), ["ticker", "date"], "left")


def label_view(history: DataFrame) -> DataFrame:
    """(ticker, date, target) for every eligible day. Labels depend on prices alone, so messages are not read."""
    return target_view(stored_bars(history), history)


def labelled_keys(history: DataFrame) -> DataFrame:
    """(ticker, date) of the days that carry a label."""
    return label_view(history).where("target IS NOT NULL").select("ticker", "date")


def labelled_features(messages: DataFrame, symbols: DataFrame, history: DataFrame) -> DataFrame:
    """Features plus label, null on ineligible days, for every stored bar."""
    board = with_first_date(board_view(messages, symbols, history), history)
    return board.withColumn("target", F.when(eligible(F.col("first_date")), target_column())).drop("first_date")


def build_board_date(messages: DataFrame, symbols: DataFrame, history: DataFrame) -> DataFrame:
    """Features plus label (null on ineligible days) plus idx, the 1-based position by date then ticker."""
    return with_global_position(labelled_features(messages, symbols, history), "idx").select(*BOARD_DATE.fieldNames())


def register_feature_views(spark: SparkSession, messages: DataFrame, symbols: DataFrame,
                           history: DataFrame) -> DataFrame:
    """Expose `board_view` and `target_view` to SQL; return the labels joined to their post counts."""
    board = board_view(messages, symbols, history)
    board.createOrReplaceTempView("board_view")
    label_view(history).createOrReplaceTempView("target_view")
    return spark.sql(
        "SELECT t.ticker, t.date, t.target, b.posts "
        "FROM target_view t JOIN board_view b ON t.ticker = b.ticker AND t.date = b.date")
