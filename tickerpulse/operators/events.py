"""What goes with price jumps: bursts of posts, words, levels of activity and pasted promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.dates import calendar_day
from tickerpulse.operators.text import letter_tokens, nfc_texts
from tickerpulse.operators.windows import with_rows_below
from tickerpulse.session import checkpoint_dir

#: Trading days before and after a burst.
BEFORE, AFTER = 5, 10
#: A burst has this many posts at least, and more than this multiple of the mean over the rows before it.
LEAST_POSTS, MULTIPLE, ROWS_BEFORE = 3, 3, 20
#: Bands that the rows are cut into at each feature's quantiles.
BANDS = 10
#: Shorter posts repeat by chance.
LEAST_TOKENS = 10


def burst_paths(board: DataFrame) -> DataFrame:
    """One row for each day offset from a burst of posts: rows found there, mean price ratio, share above, mean posts.

    board: one row per ticker and date. Distances count a ticker's rows. Without any row at an offset, its means are null.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    earlier = by_date.rowsBetween(-ROWS_BEFORE, -1)
    priced = (F.col("ohlc") > 0) & ~F.isnan("ohlc")
    bar = F.when(priced, F.struct(F.col("ohlc").alias("price"), F.col("posts").alias("count")))
    path = [F.struct(F.lit(k).alias("day_offset"), F.lead(bar, k).over(by_date).alias("bar")) for k in range(-BEFORE, AFTER + 1)]
    days = board.select("ohlc", "posts", F.count(F.lit(1)).over(earlier).alias("n"), F.sum("posts").over(earlier).alias("posts_before"),
                        F.array(*path).alias("path"))
    bursts = days.where(priced & (F.col("n") == ROWS_BEFORE) & (F.col("posts") >= LEAST_POSTS)
                        & (F.col("posts") * ROWS_BEFORE > MULTIPLE * F.col("posts_before")))
    taken = bursts.select("ohlc", F.inline("path")).where("bar IS NOT NULL")
    found = taken.groupBy("day_offset").agg(
        F.count(F.lit(1)).alias("bars"), F.avg(F.col("bar.price") / F.col("ohlc")).alias("price_ratio"),
        F.avg((F.col("bar.price") > F.col("ohlc")).cast("int")).alias("up_share"), F.avg("bar.count").alias("mean_posts"))
    offsets = board.sparkSession.range(-BEFORE, AFTER + 1).select(F.col("id").cast("int").alias("day_offset"))
    return offsets.join(found, "day_offset", "left").select("day_offset", F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
                                                            "price_ratio", "up_share", "mean_posts")


def jump_words(texts: DataFrame, messages: DataFrame, labels: DataFrame) -> DataFrame:
    """For each word the posts that hold it, their mean label, and the mean label of all posts.

    messages: (message_id, ticker, message_date); labels: (ticker, date, target). A message of several tickers is a post
    for each. Words are counted within partitions first, so a common word does not gather its posts in one task.
    """
    days = messages.where("ticker IS NOT NULL").select("message_id", "ticker", calendar_day(F.col("message_date")).alias("date")).distinct()
    posts = (days.join(labels.where("target IS NOT NULL"), ["ticker", "date"]).groupBy("message_id")
             .agg(F.count(F.lit(1)).alias("posts"), F.sum("target").alias("total")))
    read = nfc_texts(texts.select("message_id", "text").join(posts, "message_id").dropDuplicates(["message_id"]))
    # The null word that every post has as well counts all posts.
    words = F.array_append(F.coalesce(F.array_distinct(letter_tokens(F.col("text"))), F.array().cast("array<string>")), F.lit(None))
    checkpoint_dir(texts.sparkSession)
    counted = (read.select("posts", "total", F.explode(words).alias("word")).groupBy("word")
               .agg(F.sum("posts").alias("posts"), F.sum("total").alias("total")).checkpoint())
    base = counted.where("word IS NULL").agg(F.max(F.col("total") / F.col("posts"))).scalar()
    return counted.where("word IS NOT NULL").select("word", "posts", (F.col("total") / F.col("posts")).alias("mean_target"),
                                                    base.alias("base_target"))


def jump_profile(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per feature and band of its values: rows, smallest and largest value, and the mean label.

    rows: the features and `target` of each labelled ticker-day. A row's band is 1 plus the tenths of rows with a smaller
    value, so equal values share a band; rows without a value have band 0. Equal values are summed up before they are ranked.
    """
    values = [F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("value"))
              for c in features]
    checkpoint_dir(rows.sparkSession)
    levels = (rows.select("target", F.inline(F.array(*values))).groupBy("feature", "value")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("target").alias("label")).checkpoint())
    ranked = with_rows_below(levels.where("value IS NOT NULL"), "feature", "value")
    banded = ranked.withColumn("band", F.expr(f"{BANDS} * below div total + 1")).select("feature", "band", "value", "rows", "label")
    missing = levels.where("value IS NULL").select("feature", F.lit(0).cast("bigint").alias("band"), "value", "rows", "label")
    return banded.unionAll(missing).groupBy("feature", F.col("band").cast("int").alias("band")).agg(
        F.sum("rows").alias("ticker_days"), F.min("value").alias("low"), F.max("value").alias("high"),
        (F.sum("label") / F.sum("rows")).alias("mean_target"))


def promotion_campaigns(texts: DataFrame, messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Wordings that at least two posts share: posts, tickers, first and last time, and the mean label of their ticker-days.

    messages: (message_id, ticker, message_date); labels: (ticker, date, target). Case and all that is no letter do not
    matter. Wordings are compared by their digests; a text itself is only fetched for one post of each campaign.
    """
    checkpoint_dir(texts.sparkSession)
    worded = (nfc_texts(texts.select("message_id", "text")).select("message_id", letter_tokens(F.col("text")).alias("tokens"))
              .where(F.size("tokens") >= LEAST_TOKENS).select("message_id", F.array_join("tokens", " ").alias("wording")))
    digests = worded.select("message_id", F.sha2("wording", 256).alias("digest"))
    tagged = messages.where("ticker IS NOT NULL AND message_date IS NOT NULL").select("message_id", "ticker", "message_date")
    # A message has as many tickers as the registry has rows for its board.
    posts = (digests.join(tagged, "message_id").groupBy("message_id", "digest", "message_date")
             .agg(F.collect_set("ticker").alias("tickers")).checkpoint())
    campaigns = posts.groupBy("digest").agg(
        F.count(F.lit(1)).alias("posts"), F.min("message_date").alias("first_posted"), F.max("message_date").alias("last_posted"),
        F.min("message_id").alias("message_id")).where("posts > 1")
    days = posts.select("digest", F.explode("tickers").alias("ticker"), calendar_day(F.col("message_date")).alias("date")).distinct()
    outcome = (days.join(labels, ["ticker", "date"], "left").groupBy("digest", "ticker")
               .agg(F.sum("target").alias("total"), F.count("target").alias("days"))
               .groupBy("digest").agg(F.count(F.lit(1)).alias("tickers"), F.try_divide(F.sum("total"), F.sum("days")).alias("mean_target")))
    wordings = worded.join(campaigns.select("message_id"), "message_id", "left_semi").dropDuplicates(["message_id"])
    return campaigns.join(outcome, "digest").join(wordings, "message_id").select(
        "wording", "posts", "tickers", "first_posted", "last_posted", "mean_target")
