"""Landed bars appended as they arrive; replays and restarts add nothing.

State: `kept/batch=<id>` holds the bars each batch kept, and `last_dates/batch=<id>` the per-ticker latest
stored date after it (one row per ticker). Batch n reads the last dates of batch n - 1, so its work grows
with the batch and the number of tickers, never with the stored history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators.bars import collapse_bars, last_loaded_date
from tickerpulse.operators.messages import parameter_value
from tickerpulse.plans.prices import AS_OF_PARAMETER, arrival_bars
from tickerpulse.schemas import PRICE_FEED, PRICE_HISTORY, _schema
from tickerpulse.streaming.common import batch_path, file_stream, read_batches, run_to_end

BAR_RESULT_COLUMNS = ["date", "open", "high", "low", "close", "volume", "ticker", "ohlc", "dollar_volume"]
KEPT = _schema("date date, open double, high double, low double, close double, volume bigint, ticker string, "
               "ohlc double, dollar_volume double")
LAST_DATES = _schema("ticker string, last_date date")


def stored_bars(history: DataFrame) -> DataFrame:
    return collapse_bars(history.select(*PRICE_HISTORY.fieldNames())).select(*BAR_RESULT_COLUMNS)


def bar_stream_result(spark: SparkSession, history: DataFrame, state_dir: str) -> DataFrame:
    """Stored bars (keys collapsed) plus every bar the stream kept so far."""
    kept = read_batches(spark, state_dir, "kept", KEPT)
    return stored_bars(history).unionByName(kept.select(*BAR_RESULT_COLUMNS))


def run_bar_stream(spark: SparkSession, landing_dir: str, history: DataFrame, symbols: DataFrame,
                   parameters: DataFrame, state_dir: str, checkpoint_location: str,
                   max_files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """Process every landed bar file, oldest first, then return the resulting bars."""
    as_of = parameter_value(parameters, AS_OF_PARAMETER, "value_date")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            last = last_loaded_date(history)
        else:
            last = spark.read.schema(LAST_DATES).parquet(batch_path(state_dir, "last_dates", batch_id - 1))
        kept = arrival_bars(batch, last, symbols, as_of).select(*BAR_RESULT_COLUMNS)
        kept.write.mode("overwrite").parquet(batch_path(state_dir, "kept", batch_id))
        written = spark.read.schema(KEPT).parquet(batch_path(state_dir, "kept", batch_id))
        new_last = (last.unionByName(written.select("ticker", F.col("date").alias("last_date")))
                    .groupBy("ticker").agg(F.max("last_date").alias("last_date")))
        new_last.write.mode("overwrite").parquet(batch_path(state_dir, "last_dates", batch_id))

    stream = file_stream(spark, landing_dir, PRICE_FEED, fmt, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(apply), checkpoint_location)
    return bar_stream_result(spark, history, state_dir)
