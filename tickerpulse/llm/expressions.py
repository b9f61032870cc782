"""Small helpers for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Elements that are folded one by one. A longer array is folded in chunks, so that the work grows with its length.
CHUNK = 256


def chunks(array: Column) -> Column:
    """The array in pieces of CHUNK elements; no piece for an empty one."""
    return F.when(F.size(array) > 0, F.transform(F.sequence(F.lit(0), F.floor((F.size(array) - 1) / CHUNK).cast("int")),
                                                 lambda k: F.slice(array, k * CHUNK + 1, CHUNK)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once even where the body uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)
