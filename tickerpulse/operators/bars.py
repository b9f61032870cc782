"""Operators on daily bars: conflict resolution, staging filters, derived bar metrics, first and last dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.bars import PREFERENCE, PRICE_COLUMNS, dollar_volume, nan_to_null, ohlc
from tickerpulse.schemas import BAR_COLUMNS

KEY = ["ticker", "date"]


def collapse_bars(bars: DataFrame, tie_break: list[str] | None = None) -> DataFrame:
    """One row per (ticker, date): the bar with the highest volume, then open, high, low, close.

    Written as a hash aggregate of `max(struct(...))` (struct order puts nulls below every value), so
    duplicates are combined map-side before the shuffle and no sort is needed. Columns after the
    preference (`tie_break` first, then the rest) only separate rows that agree on all five.
    """
    rest = [c for c in bars.columns if c not in KEY and c not in PREFERENCE]
    tie_break = [c for c in (tie_break or []) if c in rest]
    order = [c for c in PREFERENCE if c in bars.columns] + tie_break + [c for c in rest if c not in tie_break]
    best = bars.groupBy(*KEY).agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(*[F.col(c) if c in KEY else F.col(f"_best.{c}").alias(c) for c in bars.columns])


def without_nan_prices(bars: DataFrame) -> DataFrame:
    return bars.withColumns({c: nan_to_null(F.col(c)) for c in PRICE_COLUMNS})


def resolve_bar_conflicts(feed: DataFrame) -> DataFrame:
    """One landed bar per key by the fixed preference; landed_at is the earliest among identical copies."""
    clean = without_nan_prices(feed)
    copies = clean.groupBy(*BAR_COLUMNS).agg(F.min("landed_at").alias("landed_at"))
    return collapse_bars(copies).select(*feed.columns)


def distinct_bars(feed: DataFrame) -> DataFrame:
    """Whole-row repeats removed over the seven bar columns; different bars sharing a key both stay."""
    return feed.select(*BAR_COLUMNS).distinct()


def with_bar_metrics(bars: DataFrame) -> DataFrame:
    """Adds ohlc (mean of the four prices) and dollar_volume (that mean times volume); NaN counts as null."""
    p = {c: nan_to_null(F.col(c)) for c in PRICE_COLUMNS}
    return bars.withColumns({
        "ohlc": ohlc(p["open"], p["high"], p["low"], p["close"]),
        "dollar_volume": dollar_volume(p["open"], p["high"], p["low"], p["close"], F.col("volume")),
    })


def derive_bar_metrics(feed: DataFrame) -> DataFrame:
    return with_bar_metrics(feed).select("date", "ticker", "volume", "landed_at", "ohlc", "dollar_volume")


def first_trade_date(history: DataFrame) -> DataFrame:
    return history.groupBy("ticker").agg(F.min("date").alias("first_date"))


def last_loaded_date(history: DataFrame) -> DataFrame:
    return history.groupBy("ticker").agg(F.max("date").alias("last_date"))


def fresh_bars(feed: DataFrame, history: DataFrame, as_of: Column) -> DataFrame:
    """Landed bars of tickers without history, or dated after the ticker's last stored date and before `as_of`.

    The per-ticker last dates are one row per ticker; Spark broadcasts them when their measured size allows,
    and sort-merges otherwise.
    """
    last = last_loaded_date(history)
    joined = feed.join(last, "ticker", "left")
    keep = F.col("last_date").isNull() | ((F.col("date") > F.col("last_date")) & (F.col("date") < as_of))
    return joined.where(keep).select(*feed.columns)


def unseen_bars(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Landed bars whose (ticker, date) is not stored yet, whatever their values."""
    return feed.join(history.select(*KEY), KEY, "left_anti").select(*feed.columns)
