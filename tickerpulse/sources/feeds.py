"""Readers for landed feeds: daily bars and fetched message payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.bars import PRICE_COLUMNS, nan_to_null
from tickerpulse.functions.payloads import parse_payload
from tickerpulse.schemas import PAYLOADS, PRICE_FEED


def clean_price_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed bars into keyed rows (NaN prices turned into nulls) and a quarantine of unkeyable rows."""
    keyed = F.col("date").isNotNull() & F.col("ticker").isNotNull()
    rows = feed.where(keyed).withColumns({c: nan_to_null(F.col(c)) for c in PRICE_COLUMNS})
    quarantine = feed.where(~keyed)
    return rows.select(*PRICE_FEED.fieldNames()), quarantine


def read_price_feed(spark: SparkSession, path: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None,
                    ticker_folders: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read landed bars with the fixed feed schema; returns (rows, quarantine).

    CSV feeds are read in PERMISSIVE mode, so an unparseable number becomes null rather than failing the load.
    With `ticker_folders`, files hold no ticker column and sit in `ticker=<t>/` folders; the ticker comes
    from the folder name (partition discovery), as the price fetcher lays them out.
    """
    # With the folder layout, the declared string type of `ticker` keeps folder names such as 0042 intact.
    reader = spark.read.schema(PRICE_FEED).format(fmt).option("basePath", path)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "PERMISSIVE")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load(f"{path.rstrip('/')}/ticker=*" if ticker_folders else path)
    return clean_price_feed(raw.select(*PRICE_FEED.fieldNames()))


def parse_message_feed(payloads: DataFrame) -> DataFrame:
    """Typed view of fetched payloads: one row per payload row, with `parsed`, `keys` and the five fields."""
    p = parse_payload(F.col("payload"))
    return payloads.select(
        "message_id", "fetched_at",
        p.is_object.alias("parsed"),
        p.keys.alias("keys"),
        p.values["status"].alias("status"),
        p.values["board_code"].alias("board_code"),
        p.values["message_date"].alias("message_date"),
        p.values["sentiment_polarity"].alias("sentiment_polarity"),
        p.values["sentiment_subjectivity"].alias("sentiment_subjectivity"),
    )


def read_message_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed payload rows (message_id, fetched_at, payload text) with the fixed schema."""
    return spark.read.schema(PAYLOADS).format(fmt).load(path)
