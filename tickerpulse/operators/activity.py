"""Message activity per ticker and day: tagging messages with tickers, daily counts, means and ranks.

Messages are by far the largest table and one board may carry a large share of them. The only full
shuffle of messages is the de-duplication by message_id, a key with no hot values. Counts and sums are
then pre-aggregated per (board, day) before the symbols join, so a busy board never meets the join or
the final grouping as more than one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.dates import calendar_day
from tickerpulse.session import checkpoint_dir

OTC_EXCHANGE = "usotc"


#: Rows of the log that one task holds; a larger log gets more tasks.
ROWS_PER_TASK = 250_000
#: Post count, and the sums and counts behind the two means.
SUMS = ["posts", "_pol_sum", "_pol_n", "_subj_sum", "_subj_n"]


def spread_by_id(rows: DataFrame) -> DataFrame:
    """`rows` hash-partitioned by message_id: a part for each core, and more once parts would exceed `ROWS_PER_TASK`.

    The rows are counted first, which a Parquet table answers from its footers.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
    return rows.repartition(parts, "message_id")


def distinct_messages(messages: DataFrame, columns: list[str] | None = None, by_id: bool = False) -> DataFrame:
    """One row per message_id. Rows sharing an id are copies, so a hash `distinct` over the selected
    columns removes them without a sort. With `by_id` the result is also hash-partitioned by message_id,
    ready for joins on that key, in parts of bounded size."""
    cols = columns or messages.columns
    rows = messages.select(*cols)
    if by_id:
        rows = spread_by_id(rows)
    return rows.distinct()


def listed_boards(symbols: DataFrame, exchange: str = OTC_EXCHANGE, with_ticker: bool = False) -> DataFrame:
    """(board_code, ticker) of boards listed on `exchange`; board_code is the registry's key."""
    boards = symbols.where(F.col("exchange") == F.lit(exchange))
    if with_ticker:
        boards = boards.where(F.col("ticker").isNotNull())
    return boards.select("board_code", "ticker")


def messages_on_exchange(messages: DataFrame, symbols: DataFrame, exchange: str = OTC_EXCHANGE) -> DataFrame:
    """Each distinct message whose board is listed on `exchange`, with that board's ticker (maybe null)."""
    msgs = distinct_messages(messages.where(F.col("board_code").isNotNull()),
                             ["message_id", "board_code", "status", "message_date",
                              "sentiment_polarity", "sentiment_subjectivity"])
    tagged = msgs.join(listed_boards(symbols, exchange), "board_code")
    return tagged.select("message_id", "ticker", "status", "message_date",
                         "sentiment_polarity", "sentiment_subjectivity")


def board_day_activity(messages: DataFrame) -> DataFrame:
    """Per (board_code, calendar day): post count and the sums and counts behind the two means."""
    msgs = distinct_messages(
        messages.where(F.col("board_code").isNotNull() & F.col("message_date").isNotNull()),
        ["message_id", "board_code", "message_date", "sentiment_polarity", "sentiment_subjectivity"])
    return board_day_sums(msgs)


def board_day_sums(posts: DataFrame) -> DataFrame:
    """`board_day_activity` of posts that hold no repeats."""
    return (posts.groupBy("board_code", calendar_day(F.col("message_date")).alias("date"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.sum("sentiment_polarity").alias("_pol_sum"),
                 F.count("sentiment_polarity").alias("_pol_n"),
                 F.sum("sentiment_subjectivity").alias("_subj_sum"),
                 F.count("sentiment_subjectivity").alias("_subj_n")))


def with_daily_rank(daily: DataFrame) -> DataFrame:
    """Rank tickers within a day by posts, most first; ties share the best rank and leave gaps.

    A rank is one more than the tickers with more posts, summed over a table of one row per day and number of posts,
    so no task has to hold a whole day's tickers. The input is checkpointed, since it is read twice.
    """
    checkpoint_dir(daily.sparkSession)
    daily = daily.checkpoint()
    more_posts = Window.partitionBy("date").orderBy(F.desc("posts")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (daily.groupBy("date", "posts").agg(F.count(F.lit(1)).alias("_n"))
             .select("date", "posts", (F.coalesce(F.sum("_n").over(more_posts), F.lit(0)) + 1).alias("daily_ranking")))
    return daily.join(ranks, ["date", "posts"]).select(*daily.columns, "daily_ranking")


def ticker_day_sums(sums: DataFrame) -> DataFrame:
    """Sums and counts of boards or of earlier posts, added up per ticker and day."""
    return sums.groupBy("ticker", "date").agg(*[F.sum(c).alias(c) for c in SUMS])


def ranked_means(per_ticker: DataFrame) -> DataFrame:
    """The means and the daily rank behind `ticker_day_sums`."""
    return with_daily_rank(per_ticker.select(
        "ticker", "date",
        F.try_divide(F.col("_pol_sum"), F.col("_pol_n")).alias("sentiment_polarity"),
        F.try_divide(F.col("_subj_sum"), F.col("_subj_n")).alias("sentiment_subjectivity"),
        F.col("posts").cast("bigint").alias("posts")))


def daily_sentiment(messages: DataFrame, symbols: DataFrame, exchange: str = OTC_EXCHANGE) -> DataFrame:
    """Per ticker and calendar day: posts on its boards listed on `exchange`, mean polarity and
    subjectivity (nulls skipped), and the day's activity rank."""
    per_board = board_day_activity(messages)
    return ranked_means(ticker_day_sums(per_board.join(listed_boards(symbols, exchange, with_ticker=True), "board_code")))


def board_activity_share(messages: DataFrame, symbols: DataFrame, exchange: str = OTC_EXCHANGE) -> DataFrame:
    """Each board's share of its ticker's posts on a day, to spot a ticker that one board drives.

    Counts posts as `daily_sentiment` does. ticker_boards is the number of boards listed for the ticker, with or
    without posts; where it is 1, a share of 1 says little.
    """
    listed = listed_boards(symbols, exchange, with_ticker=True)
    boards = listed.groupBy("ticker").agg(F.countDistinct("board_code").alias("ticker_boards"))
    own = board_day_activity(messages).select("board_code", "date", "posts").join(listed, "board_code")
    # A ticker has a handful of boards, so its days are small partitions.
    day = Window.partitionBy("ticker", "date")
    return (own.withColumn("ticker_posts", F.sum("posts").over(day)).join(boards, "ticker")
            .select("ticker", "date", "board_code", "posts", "ticker_posts",
                    (F.col("posts") / F.col("ticker_posts")).alias("share"), "ticker_boards"))


def activity_by_hour(messages: DataFrame, symbols: DataFrame, bars: DataFrame, exchange: str = OTC_EXCHANGE) -> DataFrame:
    """Posts and mean sentiment by ticker and hour of day, with the mean price move from the posts' day to the next bar.

    bars: one row per ticker and date. A post's move compares the first bar after its date with the latest one up to
    it, by mean price; bars without a positive price are skipped. Posts without both have no move.
    """
    msgs = distinct_messages(
        messages.where(F.col("board_code").isNotNull() & F.col("message_date").isNotNull()),
        ["message_id", "board_code", "message_date", "sentiment_polarity", "sentiment_subjectivity"])
    sums = {name: agg(f"{source}").alias(name) for name, agg, source in [
        ("pol", F.sum, "sentiment_polarity"), ("pol_n", F.count, "sentiment_polarity"),
        ("subj", F.sum, "sentiment_subjectivity"), ("subj_n", F.count, "sentiment_subjectivity")]}
    per_board = (msgs.groupBy("board_code", calendar_day(F.col("message_date")).alias("date"),
                              F.hour("message_date").alias("hour")).agg(F.count(F.lit(1)).alias("posts"), *sums.values()))
    posts = (per_board.join(listed_boards(symbols, exchange, with_ticker=True), "board_code")
             .groupBy("ticker", "date", "hour").agg(*[F.sum(c).alias(c) for c in ["posts", *sums]]))
    in_order = Window.partitionBy("ticker").orderBy("date")
    priced = (bars.where("ohlc > 0 and not isnan(ohlc)")
              .select("ticker", "date", (F.lead("ohlc").over(in_order) / F.col("ohlc") - 1).alias("move"))
              .select("ticker", "date", F.struct("move").alias("bar")))
    moves = (posts.select("ticker", "date").distinct().join(priced, ["ticker", "date"], "full")
             .select("ticker", "date", F.last("bar", ignorenulls=True).over(in_order)["move"].alias("move")))
    moved = F.when(F.col("move").isNotNull(), F.col("posts"))
    return (posts.join(moves, ["ticker", "date"]).groupBy("ticker", "hour").agg(
        F.sum("posts").alias("posts"), F.try_divide(F.sum("pol"), F.sum("pol_n")).alias("sentiment_polarity"),
        F.try_divide(F.sum("subj"), F.sum("subj_n")).alias("sentiment_subjectivity"),
        F.coalesce(F.sum(moved), F.lit(0)).cast("bigint").alias("moves"),
        F.try_divide(F.sum(F.col("move") * F.col("posts")), F.sum(moved)).alias("next_move")))
