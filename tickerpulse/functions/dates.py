"""Calendar-day arithmetic and wall-time literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_day(ts: Column, offset_days: int = 0) -> Column:
    """The calendar date of a timestamp (or date), shifted by whole days."""
    day = F.to_date(ts)
    return F.date_add(day, offset_days) if offset_days else day


def wall_time(value: dt.datetime) -> Column:
    """A `timestamp_ntz` literal holding `value`'s wall time, whatever the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
