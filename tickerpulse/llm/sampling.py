"""Bounded samples of labelled rows, on which the small models of this package are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column, folds: int = 4, fold: int = 2) -> Column:
    """True for rows kept away from learning: crc32 of the key as text, modulo `folds`, is `fold`. False for null keys."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def sample_per_class(df: DataFrame, class_col: str, key_col: str, rows: int) -> DataFrame:
    """About `rows` rows of each class, chosen by a hash of the key; all rows of a class that has fewer.

    Class sizes are counted over the whole input, so the sample stays the same size however large that is. Rows
    with a null class or key are left out. There is one share for each class, so these go to the rows; no row moves.
    """
    df = df.where(F.col(class_col).isNotNull() & F.col(key_col).isNotNull())
    shares = df.groupBy(class_col).agg((F.lit(float(rows)) / F.count(F.lit(1))).alias("_share"))
    place = F.pmod(F.xxhash64(F.col(key_col).cast("string"), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.join(F.broadcast(shares), class_col).where(place < F.col("_share")).drop("_share")
