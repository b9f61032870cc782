"""Spreads documents over shards of nearly equal size, keeping equal texts together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.components import checkpoint_folder
from tickerpulse.llm.packing import even_bins

#: Parcels that the driver packs for each shard, at most: large groups, coarse and fine parcels of small groups.
PARCELS = 64
#: One small group in so many goes into a fine parcel; these even out what the coarse ones leave.
FINE = 10


def assign_shards(documents: DataFrame, shards: int, key_col: str = "doc_id", text_col: str = "text",
                  overhead: int = 16) -> DataFrame:
    """Returns (key, size, text_crc32, shard, slot) for every document.

    size is the text's length in UTF-8 bytes plus `overhead`; null counts as empty. Rows with equal texts form a group
    that is never divided, so a group larger than a shard's share has a shard to itself. Slots number a shard's rows
    from 0 without gaps.

    Groups of at least 1 / (PARCELS * shards) of all bytes are packed one by one. Smaller groups are gathered by hash
    into parcels first, so the driver packs at most 3 * PARCELS * shards items, whatever the number of documents.
    """
    checkpoint_folder(documents)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(key_col).alias("key"), (F.octet_length(text) + overhead).cast("long").alias("size"),
                            F.crc32(text).alias("crc"), F.xxhash64(text).alias("group"),
                            # The checkpoint fixes which rows a part holds, so numbers within parts are stable.
                            F.spark_partition_id().alias("part")).checkpoint()
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = groups.agg(F.sum("size")).first()[0] or 0
    n = PARCELS * shards
    large = F.col("size") * n >= total
    place = F.pmod(F.xxhash64("group", F.lit("parcel")), F.lit(n * FINE))
    parcel = F.when(place % FINE == 0, (place / FINE).cast("long") + n).otherwise(place % n)
    heavy = [(r.group, r.size) for r in groups.where(large).select("group", "size").collect()]
    light = groups.where(~large).groupBy(parcel.alias("parcel")).agg(F.sum("size").alias("size")).collect()
    bins = even_bins([(("group", g), s) for g, s in heavy] + [(("parcel", r.parcel), r.size) for r in light], shards)
    homes = {"group": [], "parcel": []}
    for shard, items in enumerate(bins):
        for kind, name in items:
            homes[kind].append((name, shard))
    spark = documents.sparkSession
    # Both tables have a few thousand rows for each shard at most.
    by_group = F.broadcast(spark.createDataFrame(homes["group"], "group long, own int"))
    by_parcel = F.broadcast(spark.createDataFrame(homes["parcel"], "parcel long, common int"))
    placed = (rows.withColumn("parcel", parcel).join(by_group, "group", "left").join(by_parcel, "parcel", "left")
              .select("key", "size", "crc", "part", F.coalesce("own", "common").alias("shard")))
    return numbered(placed).select(F.col("key").alias(key_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot")


def numbered(placed: DataFrame) -> DataFrame:
    """Adds slot, counting each shard's rows from 0. Rows are numbered within their part, and parts follow each other."""
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    first = counts.select("shard", "part", F.expr("coalesce(sum(n) over (partition by shard order by part "
                                                  "rows between unbounded preceding and 1 preceding), 0)").alias("first"))
    within = F.expr("row_number() over (partition by shard, part order by key, crc, size)")
    return (placed.withColumn("within", within).join(first, ["shard", "part"])
            .withColumn("slot", F.col("first") + F.col("within") - 1).drop("within", "first"))
