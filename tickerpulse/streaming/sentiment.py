"""Per-ticker daily activity kept current while messages stream in; late messages are never dropped.

A repeated message counts once, however late its copy arrives, and a message dated months back still updates its day.

State, beside the stream's checkpoint: `counted/batch=<id>` holds the messages that a batch counted first, in ranges of ids,
and `months` the sums of each ticker and day. A batch drops the messages found in the ranges it touches, adds the others to
the months they touch, ranks those days and rewrites just these month partitions of the result table (dynamic partition
overwrite). A trigger therefore costs the ranges and months it touched, not the whole history, and no ids stay in
memory between triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators.activity import OTC_EXCHANGE, SUMS, board_day_sums, listed_boards, ranked_means, ticker_day_sums
from tickerpulse.schemas import MESSAGES, _schema
from tickerpulse.session import checkpoint_dir
from tickerpulse.sources.tables import RANGE, id_range
from tickerpulse.streaming.common import batch_path, file_stream, latest_parts, read_batches, run_to_end, save_parts

RESULT_COLUMNS = ["ticker", "date", "sentiment_polarity", "sentiment_subjectivity", "posts", "daily_ranking"]
STORED = _schema("ticker string, date date, sentiment_polarity double, sentiment_subjectivity double, posts bigint, "
                 "daily_ranking bigint, month string")
COUNTED = _schema("message_id bigint, board_code string, message_date timestamp_ntz, sentiment_polarity double, "
                  f"sentiment_subjectivity double, {RANGE} bigint")
DAY_SUMS = _schema("ticker string, date date, posts bigint, _pol_sum double, _pol_n bigint, _subj_sum double, "
                   "_subj_n bigint, month string")
#: Files, and so writing tasks, for each range of ids or month that a batch touches.
FILES_PER_PART = 4


def _month(date_col):
    return F.date_format(date_col, "yyyy-MM")


def count_new_messages(batch: DataFrame, state_dir: str, batch_id: int) -> DataFrame:
    """The dated messages on a board that neither this batch nor an earlier one has counted, saved as counted."""
    spark = batch.sparkSession
    posts = (batch.where(F.col("board_code").isNotNull() & F.col("message_date").isNotNull())
             .withColumn(RANGE, id_range()).select(*COUNTED.fieldNames()))
    ranges = [r for (r,) in posts.select(RANGE).distinct().collect()]
    counted = read_batches(spark, state_dir, "counted", COUNTED, before=batch_id).where(F.col(RANGE).isin(ranges))
    # An arrival may be one file, which few tasks read; dropping its repeats is work for all.
    new = posts.repartition("message_id").dropDuplicates(["message_id"]).join(counted.select("message_id"), "message_id", "left_anti")
    location = batch_path(state_dir, "counted", batch_id)
    (new.select(*COUNTED.fieldNames()).repartition(RANGE, F.pmod("message_id", F.lit(FILES_PER_PART)))
     .write.mode("overwrite").partitionBy(RANGE).parquet(location))
    return spark.read.schema(COUNTED).parquet(location)


def run_daily_sentiment_stream(spark: SparkSession, landing_dir: str, symbols: DataFrame, output_path: str,
                               checkpoint_location: str, max_files_per_trigger: int = 1,
                               fmt: str = "parquet") -> DataFrame:
    """Process every landed message file; after each trigger the ranked table at `output_path` is current.

    The result table belongs to its checkpoint: a new checkpoint needs a new (empty) `output_path`.
    """

    state_dir = f"{checkpoint_location.rstrip('/')}-state"

    checkpoint_dir(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        posts = board_day_sums(count_new_messages(batch, state_dir, batch_id))
        added = (posts.join(listed_boards(symbols, OTC_EXCHANGE, with_ticker=True), "board_code")
                 .select("ticker", "date", *SUMS).checkpoint())
        months = [m for (m,) in added.select(_month(F.col("date"))).distinct().collect()]
        # Months are built from what earlier batches saved, so a repeated batch restores what a crash left undone.
        saved, _ = latest_parts(spark, state_dir, "months", DAY_SUMS, "month", months, batch_id)
        sums = ticker_day_sums(saved.select(*added.columns).unionByName(added)).withColumn("month", _month(F.col("date")))
        written = save_parts(sums.select(*DAY_SUMS.fieldNames()).repartition("month", F.pmod(F.hash("ticker"), F.lit(FILES_PER_PART))),
                             state_dir, "months", "month", batch_id)
        (ranked_means(written).withColumn("month", _month(F.col("date"))).select(*STORED.fieldNames())
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(output_path))

    stream = file_stream(spark, landing_dir, MESSAGES, fmt, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(publish), checkpoint_location)
    return spark.read.schema(STORED).parquet(output_path).select(*RESULT_COLUMNS)
