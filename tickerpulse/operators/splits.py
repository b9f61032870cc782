"""Train, validation and test flags from a nested sample of the labelled ticker-days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.sampling import in_sample

SEED = 42
FRACTIONS = (0.75, 0.75)


def with_nested_sample(rows: DataFrame, seed: int = SEED, fractions: tuple[float, float] = FRACTIONS) -> DataFrame:
    """in_outer: salted hash of the key at level 'a' below fractions[0] * 2^32; in_inner: in_outer and the
    level-'b' hash below fractions[1] * 2^32. Decided per row, so independent of partitioning."""
    outer = in_sample(seed, "a", fractions[0], F.col("ticker"), F.col("date"))
    inner = outer & in_sample(seed, "b", fractions[1], F.col("ticker"), F.col("date"))
    return rows.withColumns({"in_outer": outer, "in_inner": inner})


def with_split_flags(rows: DataFrame, strict_test: bool = False, seed: int = SEED,
                     fractions: tuple[float, float] = FRACTIONS) -> DataFrame:
    """working_train / working_validation split the outer sample from the rest; model_development_train is
    the inner sample and model_development_test its complement over all rows, which therefore also holds
    the validation rows. `strict_test=True` limits the test flag to the outer sample."""
    sampled = with_nested_sample(rows, seed, fractions)
    test = ~F.col("in_inner")
    if strict_test:
        test = F.col("in_outer") & test
    return sampled.withColumns({
        "working_train": F.col("in_outer"),
        "working_validation": ~F.col("in_outer"),
        "model_development_train": F.col("in_inner"),
        "model_development_test": test,
    }).drop("in_outer", "in_inner")


def with_block_sample(rows: DataFrame, fractions: tuple[float, float] = FRACTIONS) -> DataFrame:
    """The unseeded nested sample: about fractions[0] of rows, then fractions[1] of those, drawn at random.

    Each run draws anew, like a database block sample without a seed.
    """
    outer = F.rand() < F.lit(fractions[0])
    sampled = rows.withColumn("in_outer", outer)
    return sampled.withColumn("in_inner", F.col("in_outer") & (F.rand() < F.lit(fractions[1])))


def split_membership(rows: DataFrame, outer_keys: DataFrame, inner_keys: DataFrame) -> DataFrame:
    """in_outer / in_inner flags from two sets of (ticker, date) keys, such as samples drawn elsewhere."""
    def mark(keys: DataFrame, name: str) -> DataFrame:
        return keys.select("ticker", "date").distinct().withColumn(name, F.lit(True))

    flagged = rows.join(mark(outer_keys, "_o"), ["ticker", "date"], "left").join(mark(inner_keys, "_i"),
                                                                                ["ticker", "date"], "left")
    return (flagged.withColumn("in_outer", F.coalesce("_o", F.lit(False)))
            .withColumn("in_inner", F.coalesce("_i", F.lit(False))).drop("_o", "_i"))
