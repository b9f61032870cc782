"""The board registry: codes parsed into parts, new boards registered, listings and price flags maintained."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.codes import parse_board_code
from tickerpulse.functions.dates import wall_time
from tickerpulse.functions.payloads import parse_payload
from tickerpulse.operators.activity import OTC_EXCHANGE
from tickerpulse.operators.windows import with_sorted_position
from tickerpulse.schemas import SYMBOLS

PRICE_SHARDS = 4


def with_code_parts(codes: DataFrame) -> DataFrame:
    parts = parse_board_code(F.col("board_code"))
    return codes.withColumns(parts)


def payload_board_codes(payloads: DataFrame) -> DataFrame:
    """The board_code string value of every payload that is a JSON object holding one (may be empty)."""
    p = parse_payload(F.col("payload"))
    return (payloads.select(F.when(p.is_object, p.values["board_code"]).alias("board_code"))
            .where(F.col("board_code").isNotNull()))


def parse_board_codes(messages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Distinct codes of the log and of the payloads, each split into symbol, name and board id."""
    codes = (messages.select("board_code").where(F.col("board_code").isNotNull())
             .unionByName(payload_board_codes(payloads)).distinct())
    return with_code_parts(codes).select("board_code", "symbol", "name", "board_id")


def unknown_codes(codes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Non-empty codes that equal no registry board_code exactly (anti join; nothing trimmed or escaped)."""
    return (codes.where(F.length("board_code") > 0)
            .join(symbols.select("board_code"), "board_code", "left_anti"))


def unknown_boards(payloads: DataFrame, symbols: DataFrame) -> DataFrame:
    """Codes carried by payloads and missing from the registry, with the number of payload rows carrying each."""
    counted = payload_board_codes(payloads).groupBy("board_code").agg(F.count(F.lit(1)).alias("payload_count"))
    return unknown_codes(counted, symbols)


def register_boards(symbols: DataFrame, new_codes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Registry plus one row per new code: symbol_id = the registry's largest id + the code's 1-based
    position among new codes in binary order; parts parsed from the code; status 'active'; price data
    available; created_date = as_of.

    `new_codes` holds codes absent from the registry (see `unknown_codes`); positions are numbered
    across partitions (`with_sorted_position`).
    """
    top = symbols.agg(F.coalesce(F.max("symbol_id"), F.lit(0))).scalar()
    numbered = with_sorted_position(new_codes.select("board_code").distinct(), [F.col("board_code")], "_pos")
    parts = parse_board_code(F.col("board_code"))
    added = numbered.select(
        (top + F.col("_pos")).cast("bigint").alias("symbol_id"),
        parts["symbol"].alias("symbol"), parts["name"].alias("name"),
        F.col("board_code"), parts["board_id"].alias("board_id"),
        F.lit("active").alias("status"),
        F.lit(None).cast("string").alias("exchange"), F.lit(None).cast("string").alias("ticker"),
        F.lit(True).alias("price_data_available"),
        wall_time(as_of).alias("created_date"),
        F.lit(None).cast("timestamp_ntz").alias("modified_date"))
    return symbols.select(*SYMBOLS.fieldNames()).unionByName(added)


def ticker_universe(symbols: DataFrame, exchange: str = OTC_EXCHANGE) -> DataFrame:
    """Tickers to load: boards on `exchange` with price data available, each with its lowest symbol_id."""
    listed = symbols.where((F.col("exchange") == F.lit(exchange)) & (F.col("price_data_available") == F.lit(True)))
    return listed.groupBy("ticker").agg(F.min("symbol_id").alias("symbol_id"))


def shard_universe(symbols: DataFrame, shards: int = PRICE_SHARDS) -> DataFrame:
    return ticker_universe(symbols).withColumn("shard", F.pmod(F.col("symbol_id"), F.lit(shards)).cast("int"))


def flag_price_failures(symbols: DataFrame, failures: DataFrame) -> DataFrame:
    """price_data_available becomes false on every board whose ticker failed to load; nothing sets it back."""
    failed = failures.select("ticker").distinct().withColumn("_failed", F.lit(True))
    joined = symbols.join(failed, "ticker", "left")
    flag = F.when(F.col("_failed"), F.lit(False)).otherwise(F.col("price_data_available"))
    return joined.select(*[flag.alias(c) if c == "price_data_available" else F.col(c) for c in SYMBOLS.fieldNames()])


def unresolved_symbols(symbols: DataFrame) -> DataFrame:
    """Boards without a ticker, newest first (null created_date first), then board_code; with 1-based position.

    Boards registered in one run share a creation time, so the queue is numbered across partitions
    (`with_sorted_position`) rather than per creation day.
    """
    queue = symbols.where(F.col("ticker").isNull()).select("board_code", "created_date")
    order = [F.col("created_date").desc_nulls_first(), F.col("board_code").asc()]
    return with_sorted_position(queue, order, "position").select("board_code", "created_date", "position")


def latest_pages(pages: DataFrame) -> DataFrame:
    """Each board's page: the snapshot with the latest fetched_at, ties to the larger page_id.

    Pages are chosen by their keys alone; page_id then leads to the texts of the chosen ones.
    """
    best = pages.groupBy("board_code").agg(F.max(F.struct("fetched_at", "page_id")).alias("_p")).select(F.col("_p.page_id").alias("page_id"))
    return pages.join(best, "page_id", "left_semi").select("board_code", "fetched_at", "page_id", "url", "html")


def apply_listings(symbols: DataFrame, listings: DataFrame, as_of: dt.datetime,
                   only_unresolved: bool = False) -> DataFrame:
    """Set exchange, ticker and modified_date = as_of on boards with a listing (board_code, exchange, ticker).

    With `only_unresolved`, boards that already have a ticker keep their values.
    """
    joined = symbols.join(listings.select("board_code", F.col("exchange").alias("_ex"),
                                          F.col("ticker").alias("_tk"), F.lit(True).alias("_hit")),
                          "board_code", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    if only_unresolved:
        hit = hit & F.col("ticker").isNull()
    new = {
        "exchange": F.when(hit, F.col("_ex")).otherwise(F.col("exchange")),
        "ticker": F.when(hit, F.col("_tk")).otherwise(F.col("ticker")),
        "modified_date": F.when(hit, wall_time(as_of)).otherwise(F.col("modified_date")),
    }
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in SYMBOLS.fieldNames()])


