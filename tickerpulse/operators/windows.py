"""Forward-looking price windows and global row positions.

Per-ticker frames run on `Window.partitionBy('ticker')`: a ticker holds at most one bar per trading day,
so no partition grows with the number of tickers. The literal all-ticker sequence and the global row
numbering avoid a single-partition window: positions come from range partitions and their row counts, and
frames run per bucket of positions, each bucket carrying a copy of the next bucket's head.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.session import checkpoint_dir

ONE_WEEK_ROWS = 5
TWO_WEEK_ROWS = 10


def _metric_columns(w: Window) -> dict:
    return {
        "one_wk_avg": F.avg("ohlc").over(w.rowsBetween(1, ONE_WEEK_ROWS)),
        "two_wk_avg": F.avg("ohlc").over(w.rowsBetween(1, TWO_WEEK_ROWS)),
        "two_wk_vol": F.avg("dollar_volume").over(w.rowsBetween(0, TWO_WEEK_ROWS)),
    }


def with_forward_metrics(bars: DataFrame) -> DataFrame:
    """Per ticker by date, counting rows: mean ohlc of the next 5 and next 10 rows, and mean dollar volume
    of this row and the next 10. Frames shrink at the end of a series; means skip nulls.

    Expects one row per (ticker, date). All three frames share one ordering, so Spark plans a single
    exchange and one Window node.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    return bars.withColumns(_metric_columns(w))


def with_global_position(keys: DataFrame, name: str = "idx") -> DataFrame:
    """Adds the 1-based position of each row when all rows are ordered by date, then ticker (binary order).

    Expects unique (ticker, date).
    """
    return with_sorted_position(keys, [F.col("date"), F.col("ticker")], name)


def with_global_forward_metrics(bars: DataFrame, bucket_rows: int = 262144) -> DataFrame:
    """The three frames over one sequence of all tickers' rows ordered by date, then ticker.

    Rows are cut into buckets of `bucket_rows` consecutive positions; the first 10 rows of each bucket are
    copied into the previous one so every frame is complete inside a bucket; the copies are then dropped.
    """
    if bucket_rows < TWO_WEEK_ROWS:
        raise ValueError("bucket_rows must cover the longest frame")
    pos = with_global_position(bars, "_pos")
    bucket = F.floor((F.col("_pos") - 1) / F.lit(bucket_rows)).cast("bigint")
    own = F.struct(bucket.alias("b"), F.lit(False).alias("copy"))
    copy = F.struct((bucket - 1).alias("b"), F.lit(True).alias("copy"))
    in_head = ((F.col("_pos") - 1) % F.lit(bucket_rows) < TWO_WEEK_ROWS) & (bucket > 0)
    # One pass: every row once in its own bucket, head rows also as a copy at the end of the previous one.
    placed = pos.withColumn("_place", F.explode(F.when(in_head, F.array(own, copy)).otherwise(F.array(own))))
    placed = placed.withColumns({"_bucket": F.col("_place.b"), "_copy": F.col("_place.copy")}).drop("_place")
    w = Window.partitionBy("_bucket").orderBy("_pos")
    framed = placed.withColumns(_metric_columns(w))
    return framed.where(~F.col("_copy")).drop("_pos", "_bucket", "_copy")


_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits, the partition above


def with_sorted_position(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Adds the exact 1-based position of each row in the total order `order`, with no single-task sort.

    Rows are range-partitioned and sorted within partitions, then checkpointed (to the cluster's checkpoint
    folder) so every later read sees the same partitions in the same order. A row's position is the row
    count of the partitions before its own (a table with one row per partition) plus its index within
    the partition. `order` must be total (no ties), so the numbering is repeatable.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = (ranged.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + within + F.lit(1)).cast("bigint"))
            .drop("_mid", "_part", "_offset"))


def with_rows_below(counts: DataFrame, group: str, value: str, bucket_rows: int = 262144) -> DataFrame:
    """Adds `below`, the rows of a group with a smaller value, and `total`, all rows of the group.

    counts: one row per group and value, with the number of its `rows`. Sums run within buckets of `bucket_rows`
    positions over all groups, so no task holds a whole group, however many values it has.
    """
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    placed = with_sorted_position(counts, [F.col(group), F.col(value)], "_pos").withColumn(
        "_bucket", F.floor((F.col("_pos") - 1) / F.lit(bucket_rows)))
    starts = placed.groupBy("_bucket").agg(F.sum("rows").alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(before.orderBy("_bucket")), F.lit(0)).alias("_start"))
    inside = F.coalesce(F.sum("rows").over(before.partitionBy("_bucket").orderBy("_pos")), F.lit(0))
    running = placed.join(starts, "_bucket").withColumn("_before", F.col("_start") + inside)
    groups = running.groupBy(group).agg(F.min("_before").alias("_first"), F.sum("rows").alias("total"))
    return running.join(groups, group).select(*counts.columns, (F.col("_before") - F.col("_first")).alias("below"), "total")
