"""Jobs for the ticker-day features, the label and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import activity, bars, events, labels, splits, windows
from tickerpulse.plans import features, training
from tickerpulse.sources import TableStore


def _inputs(store: TableStore):
    return store.read("messages"), store.read("symbols"), store.read("price_history")


def build_board_date(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Rebuild the board_date table (features, label, idx), replacing its earlier contents."""
    store = TableStore(spark, root, target_root)
    return store.publish("board_date", features.build_board_date(*_inputs(store)))


def board_view(spark: SparkSession, root: str) -> DataFrame:
    return features.board_view(*_inputs(TableStore(spark, root)))


def target_view(spark: SparkSession, root: str) -> DataFrame:
    return features.label_view(TableStore(spark, root).read("price_history"))


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, root)
    return activity.daily_sentiment(store.read("messages"), store.read("symbols")).select(
        "ticker", "date", "sentiment_polarity", "sentiment_subjectivity", "posts", "daily_ranking")


def messages_on_exchange(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, root)
    return activity.messages_on_exchange(store.read("messages"), store.read("symbols"))


def first_trade_date(spark: SparkSession, root: str) -> DataFrame:
    return bars.first_trade_date(TableStore(spark, root).read("price_history"))


def eligible_days(spark: SparkSession, root: str) -> DataFrame:
    history = TableStore(spark, root).read("price_history")
    return labels.eligible_days(features.stored_bars(history), history)


def target_score(spark: SparkSession, root: str) -> DataFrame:
    history = TableStore(spark, root).read("price_history")
    return labels.target_scores(features.stored_bars(history))


def assign_row_ids(spark: SparkSession, root: str) -> DataFrame:
    keys = TableStore(spark, root).read("price_history").select("ticker", "date").distinct()
    return windows.with_global_position(keys, "idx").select("ticker", "date", "idx")


def register_feature_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the SQL views `board_view` and `target_view`; return labels with their post counts."""
    return features.register_feature_views(spark, *_inputs(TableStore(spark, root)))


def build_model_data(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Rebuild board_date, then the flagged model_data table from it; both replace earlier contents."""
    store = TableStore(spark, root, target_root)
    board_date = store.replace("board_date", features.build_board_date(*_inputs(store)))
    return store.publish("model_data", training.build_model_data(board_date))


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    return training.labelled_rows(features.labelled_features(*_inputs(TableStore(spark, root))))


def _labelled_keys(spark: SparkSession, root: str) -> DataFrame:
    return features.labelled_keys(TableStore(spark, root).read("price_history"))


def nested_sample(spark: SparkSession, root: str) -> DataFrame:
    return splits.with_nested_sample(_labelled_keys(spark, root))


def strict_test_flags(spark: SparkSession, root: str) -> DataFrame:
    return splits.with_split_flags(_labelled_keys(spark, root), strict_test=True)


def block_sample_split(spark: SparkSession, root: str) -> DataFrame:
    return splits.with_block_sample(_labelled_keys(spark, root))


def build_forecast_data(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Rebuild the forecast_data table: labelled days with trailing features, split by date."""
    store = TableStore(spark, root, target_root)
    return store.publish("forecast_data", training.forecast_data(features.labelled_features(*_inputs(store))))


def activity_event_study(spark: SparkSession, root: str) -> DataFrame:
    """The mean price path from five trading days before a burst of posts to ten after it."""
    return events.burst_paths(features.board_view(*_inputs(TableStore(spark, root))))


def learn_jump_words(spark: SparkSession, root: str) -> DataFrame:
    """For each word in posts, the mean jump label of the ticker-days on which it was posted."""
    store = TableStore(spark, root)
    messages, symbols, history = _inputs(store)
    return events.jump_words(store.read("message_texts"), activity.messages_on_exchange(messages, symbols), features.label_view(history))


def feature_jump_profile(spark: SparkSession, root: str) -> DataFrame:
    """The mean jump label at each level of every model feature."""
    rows = labelled_rows(spark, root)
    # Rounded, so that the order in which sentiments were summed cannot part equal means.
    rounded = {c: F.round(c, 12) for c in ("sentiment_polarity", "sentiment_subjectivity")}
    return events.jump_profile(rows.withColumns(rounded), [c for c in training.FEATURES if c not in ("ticker", "date", "target")])


def promotion_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Promotions pasted into many posts, and whether prices jumped afterwards."""
    store = TableStore(spark, root)
    messages, symbols, history = _inputs(store)
    return events.promotion_campaigns(store.read("message_texts"), activity.messages_on_exchange(messages, symbols),
                                      features.label_view(history))


def board_activity_share(spark: SparkSession, root: str) -> DataFrame:
    """Each board's share of its ticker's daily posts."""
    store = TableStore(spark, root)
    return activity.board_activity_share(store.read("messages"), store.read("symbols"))


def message_activity_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Posts, sentiment and the price move that followed, by ticker and hour of day."""
    store = TableStore(spark, root)
    return activity.activity_by_hour(store.read("messages"), store.read("symbols"),
                                     features.stored_bars(store.read("price_history")))
