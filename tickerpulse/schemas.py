"""Explicit schemas for every table the jobs read or write.

Timestamps are `timestamp_ntz` (wall time, no zone); ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DataType, DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "string": StringType(), "double": DoubleType(), "boolean": BooleanType(),
    "date": DateType(), "timestamp_ntz": TimestampNTZType(),
}


def _schema(ddl: str) -> StructType:
    """`"name type, name type"` -> StructType; every field nullable."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

SYMBOLS = _schema(
    "symbol_id bigint, symbol string, name string, board_code string, board_id string, status string, "
    "exchange string, ticker string, price_data_available boolean, created_date timestamp_ntz, "
    "modified_date timestamp_ntz")

MESSAGES = _schema(
    "message_id bigint, status string, board_code string, message_date timestamp_ntz, "
    "sentiment_polarity double, sentiment_subjectivity double, updated_date timestamp_ntz")

BAR_COLUMNS = ["date", "open", "high", "low", "close", "volume", "ticker"]
METRIC_COLUMNS = ["one_wk_avg", "two_wk_avg", "two_wk_vol"]

PRICE_HISTORY = _schema(
    "date date, open double, high double, low double, close double, volume bigint, ticker string, "
    "ohlc double, dollar_volume double, one_wk_avg double, two_wk_avg double, two_wk_vol double")

PRICE_FEED = _schema(
    "date date, open double, high double, low double, close double, volume bigint, ticker string, "
    "landed_at timestamp_ntz")

PRICE_FAILURES = _schema("ticker string, failed_at timestamp_ntz")

PAYLOADS = _schema("message_id bigint, fetched_at timestamp_ntz, payload string")

PROBES = _schema("message_id bigint, status string, probed_at timestamp_ntz")

PARAMETERS = _schema("name string, value_int bigint, value_date date")

BOARD_PAGES = _schema(
    "page_id bigint, board_code string, url string, fetched_at timestamp_ntz, html string")

REDIRECTS = _schema("redirect_id bigint, url string, target string, seen_at timestamp_ntz")

MESSAGE_TEXTS = _schema("message_id bigint, text string")

LEXICON = _schema("word string, polarity double, subjectivity double")

BOARD_DATE = _schema(
    "idx bigint, date date, ticker string, sentiment_polarity double, sentiment_subjectivity double, "
    "posts bigint, daily_ranking bigint, ohlc double, dollar_volume double, one_wk_avg double, "
    "two_wk_avg double, two_wk_vol double, target double")

MODEL_DATA = _schema(
    "idx bigint, ticker string, date date, ohlc double, dollar_volume double, posts bigint, "
    "sentiment_polarity double, sentiment_subjectivity double, daily_ranking bigint, target double, "
    "working_train boolean, working_validation boolean, model_development_train boolean, "
    "model_development_test boolean")

TABLES: dict[str, StructType] = {
    "symbols": SYMBOLS,
    "messages": MESSAGES,
    "price_history": PRICE_HISTORY,
    "price_feed": PRICE_FEED,
    "price_failures": PRICE_FAILURES,
    "payloads": PAYLOADS,
    "probes": PROBES,
    "parameters": PARAMETERS,
    "board_pages": BOARD_PAGES,
    "redirects": REDIRECTS,
    "message_texts": MESSAGE_TEXTS,
    "lexicon": LEXICON,
    "board_date": BOARD_DATE,
    "model_data": MODEL_DATA,
}
