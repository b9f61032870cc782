"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A node with more than one in this many of all links is a hub.
HUB_PART = 1000


def checkpoint_folder(df: DataFrame) -> None:
    """Makes sure that the session has the shared checkpoint folder that spark.checkpoint.dir names."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(folder)


def _with_smallest(links: DataFrame, total: int) -> DataFrame:
    """Adds m to links (u, v): the smallest v that u is linked to. `total` is about the number of links.

    There are at most a few thousand hubs, whatever the size of the graph. They are broadcast, so that their links stay
    where they are; the links of all other nodes are joined by node, where no node has more than its share.
    """
    least = links.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    hubs = F.broadcast(least.where(F.col("n") > total / HUB_PART).select("u", "m"))
    others = links.join(hubs, "u", "left_anti").join(least.select("u", "m"), "u")
    return links.join(hubs, "u").unionByName(others)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Returns (node, component) for every node that has a link; the component is its smallest node.

    Every round links each node's neighbours to the smallest of them, in turn upwards and downwards, so that chains
    and hubs of any size shrink to stars in a number of rounds that grows with their logarithm. Neighbours are only
    ever reduced to their minimum, never gathered. Links with a null end and links of a node to itself are ignored.
    """
    checkpoint_folder(links)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    before, now = None, (edges.count(), None)
    while now != before:
        before = now
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        larger = (_with_smallest(both, now[0]).where("v > u")
                  .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        # Here u > v holds: each node keeps its smallest neighbour, to which the other ones are linked.
        linked = _with_smallest(larger, now[0])
        edges = (linked.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
                 .distinct().checkpoint())
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
    roots = edges.select(F.col("v").alias("node")).distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionAll(roots.select("node", F.col("node").alias("component"))))
