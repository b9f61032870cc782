"""The daily price load: new landed bars of the listed tickers, bar metrics, and per-ticker forward metrics.

One plan: the new rows are picked with a small per-ticker last-date table, appended to the stored rows,
and the whole table is shuffled once by ticker; the key collapse and the three frames reuse that
partitioning. Every ticker's metrics are recomputed in full, which equals a rebuild and never leaves
stale frames at the end of a series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.bars import PREFERENCE
from tickerpulse.operators.bars import collapse_bars, fresh_bars, with_bar_metrics, without_nan_prices
from tickerpulse.operators.boards import flag_price_failures, ticker_universe
from tickerpulse.operators.messages import parameter_value
from tickerpulse.operators.windows import with_forward_metrics
from tickerpulse.schemas import BAR_COLUMNS, PRICE_HISTORY

AS_OF_PARAMETER = "price_as_of"


def universe_bars(feed: DataFrame, symbols: DataFrame) -> DataFrame:
    """Landed bars of tickers in the load universe (semi join to one row per ticker)."""
    tickers = ticker_universe(symbols).where(F.col("ticker").isNotNull()).select("ticker")
    return without_nan_prices(feed).join(tickers, "ticker", "left_semi")


def new_bars(history: DataFrame, feed: DataFrame, symbols: DataFrame, as_of: Column) -> DataFrame:
    """Universe bars newer than the ticker's last stored date and older than `as_of`, or of tickers without
    history; one per key by the bar preference; with ohlc and dollar_volume. A key that is stored always
    has a date at or before its ticker's last date, so these never repeat a stored key."""
    fresh = fresh_bars(universe_bars(feed, symbols), history, as_of).select(*BAR_COLUMNS)
    return with_bar_metrics(collapse_bars(fresh))


def refresh_metrics(rows: DataFrame) -> DataFrame:
    """Collapse keys and recompute the three frames per ticker, on one shuffle by ticker."""
    stored = rows.select(*[c for c in PRICE_HISTORY.fieldNames() if c not in ("one_wk_avg", "two_wk_avg", "two_wk_vol")])
    collapsed = collapse_bars(stored.repartition("ticker"))
    return with_forward_metrics(collapsed).select(*PRICE_HISTORY.fieldNames())


def update_price_history(history: DataFrame, feed: DataFrame, symbols: DataFrame, failures: DataFrame,
                         parameters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns (new price_history, new symbols). as_of is the `price_as_of` parameter's date."""
    as_of = parameter_value(parameters, AS_OF_PARAMETER, "value_date")
    added = new_bars(history, feed, symbols, as_of)
    rows = history.select(*PRICE_HISTORY.fieldNames()).unionByName(added, allowMissingColumns=True)
    return refresh_metrics(rows), flag_price_failures(symbols, failures)


def corrected_bars(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored bars, one for each key, with prices and volume of the latest complete copy that landed after their day.

    A copy that landed on the bar's own day may be unfinished. Both tables are shuffled once, by ticker, which the
    forward metrics reuse. Among copies landed at one time the bar preference decides.
    """
    landed = with_bar_metrics(without_nan_prices(feed).dropna(subset=PREFERENCE).where(F.to_date("landed_at") > F.col("date")))
    values = [*PREFERENCE, "ohlc", "dollar_volume"]
    sides = history.select("ticker", "date", F.struct(*values).alias("bar")).unionByName(
        landed.select("ticker", "date", F.struct("landed_at", *values).alias("fix")), allowMissingColumns=True)
    best = (sides.repartition("ticker").groupBy("ticker", "date").agg(F.max("bar").alias("bar"), F.max("fix").alias("fix"))
            .where("bar IS NOT NULL"))
    return best.select("ticker", "date", *[
        F.when(F.col("fix").isNotNull(), F.col(f"fix.{c}")).otherwise(F.col(f"bar.{c}")).alias(c) for c in values])


def restate_price_history(history: DataFrame, feed: DataFrame) -> DataFrame:
    """The price table after late corrections, with all forward metrics recomputed. Repeating it changes nothing."""
    return with_forward_metrics(corrected_bars(history, feed)).select(*PRICE_HISTORY.fieldNames())


def rebuild_price_metrics(history: DataFrame) -> DataFrame:
    return refresh_metrics(history)


def arrival_bars(batch: DataFrame, last_dates: DataFrame, symbols: DataFrame, as_of: Column) -> DataFrame:
    """Bars kept from a sequence of landings (grouped by landed_at), each judged against the table as it
    stands after the earlier landings: a universe bar is kept when its ticker has no stored row, or its
    date lies after the ticker's latest stored date and before `as_of`. Within one landing, conflicting
    bars keep the preferred one. `last_dates` holds (ticker, last_date) before the first landing.
    """
    rows = universe_bars(batch, symbols).join(last_dates, "ticker", "left")
    first_landing = F.min("landed_at").over(Window.partitionBy("ticker"))
    is_new_ticker = F.col("last_date").isNull()
    opening = is_new_ticker & (F.col("landed_at") == F.col("_first"))
    # Dates a landing leaves behind as the ticker's latest: all of a new ticker's first landing, and any
    # bar before as_of (bars that were not kept are never later than the latest already there).
    leaves = F.when(F.col("_opening") | (F.col("date") < as_of), F.col("date"))
    earlier = Window.partitionBy("ticker").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    staged = (rows.withColumn("_first", first_landing)
              .withColumn("_opening", opening)
              .withColumn("_t", F.dense_rank().over(Window.partitionBy("ticker").orderBy("landed_at")))
              .withColumn("_prior", F.max(leaves).over(earlier)))
    after_prior = F.col("_prior").isNull() | (F.col("date") > F.col("_prior"))
    after_last = F.col("last_date").isNull() | (F.col("date") > F.col("last_date"))
    keep = F.col("_opening") | ((F.col("date") < as_of) & after_last & after_prior)
    kept = staged.where(keep).select(*BAR_COLUMNS, "landed_at")
    per_landing = collapse_bars(kept.select(*BAR_COLUMNS, "landed_at"), tie_break=["landed_at"])
    # A key kept in one landing blocks the same key in a later one (its date is not after the prior).
    return with_bar_metrics(per_landing.drop("landed_at"))

