"""How complete the message log is, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.dates import calendar_day
from tickerpulse.operators.windows import with_rows_below
from tickerpulse.sources.tables import id_range

MICROS_PER_HOUR = 3_600_000_000


def with_log_date(messages: DataFrame) -> DataFrame:
    """Distinct messages with a `date`: their own or, without one, the latest date among all smaller ids.

    Ids are taken in ranges: the latest date before a range comes from a table with one row per range.
    """
    ranged = messages.select("message_id", "status", "message_date", "updated_date", id_range().alias("_range"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = (ranged.groupBy("_range").agg(F.max(calendar_day(F.col("message_date"))).alias("_last"))
               .select("_range", F.max("_last").over(before.orderBy("_range")).alias("_earlier")))
    rows = ranged.repartition("_range").distinct()
    own = calendar_day(F.col("message_date"))
    latest = F.greatest(F.max(own).over(before.partitionBy("_range").orderBy("message_id")), "_earlier")
    return rows.join(earlier, "_range").withColumn("date", F.coalesce(own, latest)).drop("_range", "_earlier")


def intake_coverage(messages: DataFrame) -> DataFrame:
    """Per day: messages, those still pending, the share that arrived, and the median delay of their intake in hours.

    Placeholders have no date and count for the day that the ids before them had reached. Ids before any date are left out.
    """
    dated = with_log_date(messages).where("date IS NOT NULL")
    days = dated.groupBy("date").agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("status").isNull()).alias("pending"))
    seconds = (F.col("updated_date") - F.col("message_date")).cast("interval second").cast("decimal(18,6)")
    delays = (dated.select("date", (seconds * 1_000_000).cast("bigint").alias("delay")).where("delay IS NOT NULL")
              .groupBy("date", "delay").agg(F.count(F.lit(1)).alias("rows")))
    middle = with_rows_below(delays, "date", "delay").where("below <= total div 2 AND below + rows >= (total + 1) div 2")
    medians = middle.groupBy("date").agg(((F.min("delay") + F.max("delay")) / 2 / MICROS_PER_HOUR).alias("median_delay"))
    return days.join(medians, "date", "left").select(
        "date", "messages", "pending", ((F.col("messages") - F.col("pending")) / F.col("messages")).alias("coverage"), "median_delay")
