"""Repeatable per-row sampling: a salted md5 of the row key compared with a threshold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(seed: int, level: str, ticker: Column, date: Column) -> Column:
    """First 8 hex digits of md5('{seed}|{level}|{ticker}|{YYYY-MM-DD}') as an unsigned 32-bit integer."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(level), ticker, F.date_format(date, "yyyy-MM-dd"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def in_sample(seed: int, level: str, fraction: float, ticker: Column, date: Column) -> Column:
    return key_hash(seed, level, ticker, date) < F.lit(float(fraction) * 2.0 ** 32)
