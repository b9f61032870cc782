"""Chains of redirected web addresses, followed to their ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.session import checkpoint_dir


def redirect_chains(redirects: DataFrame) -> DataFrame:
    """(url, final_url, hops) for every address that redirects; both are null where the chain never ends.

    An address leads to the target seen last, of equally late ones to that of the largest redirect_id. Every round
    doubles the steps taken, so long chains need few rounds. After n steps, an open chain that does end has an address
    between n and 2n steps from its end, so once a round closes none, all that are left run in loops.
    """
    checkpoint_dir(redirects.sparkSession)
    latest = redirects.groupBy("url").agg(F.max(F.struct("seen_at", "redirect_id", "target")).alias("_r")).select(
        "url", F.col("_r.target").alias("at")).checkpoint()
    onward = latest.select(F.col("url").alias("at"), F.lit(True).alias("_onward"))
    steps = latest.join(onward, "at", "left").select("url", "at", F.lit(1).cast("bigint").alias("hops"),
                                                     F.col("_onward").isNull().alias("ended")).checkpoint()
    done, still_open = steps.where("ended"), steps.where("NOT ended")
    while True:
        # Many addresses may lead to the same one; adaptive execution splits their side of the join.
        further = done.unionAll(still_open).select(F.col("url").alias("at"), F.col("at").alias("_next"),
                                                   F.col("hops").alias("_more"), "ended")
        steps = still_open.drop("ended").join(further, "at").select(
            "url", F.col("_next").alias("at"), (F.col("hops") + F.col("_more")).alias("hops"), "ended").checkpoint()
        closed, still_open = steps.where("ended"), steps.where("NOT ended")
        if closed.isEmpty():
            break
        done = done.unionAll(closed)
    return done.select("url", F.col("at").alias("final_url"), "hops").unionAll(
        still_open.select("url", F.lit(None).cast("string"), F.lit(None).cast("bigint")))
