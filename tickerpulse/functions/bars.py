"""Bar arithmetic and the fixed preference among conflicting bars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_COLUMNS = ["open", "high", "low", "close"]

# Among bars sharing (ticker, date) the kept one has the highest volume, then open, high, low, close;
# nulls rank below every value.
PREFERENCE = ["volume", "open", "high", "low", "close"]


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def ohlc(open_: Column, high: Column, low: Column, close: Column) -> Column:
    """Mean of the four prices; null when any is null."""
    return (open_ + high + low + close) / F.lit(4.0)


def dollar_volume(open_: Column, high: Column, low: Column, close: Column, volume: Column) -> Column:
    """The four-price mean times volume; null when any input is null."""
    return (open_ + high + low + close) * volume.cast("double") / F.lit(4.0)
