"""Streaming over sorted groups inside Spark tasks, and links that hold a group together."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def links_in_groups(groups: DataFrame, members: DataFrame, compare: Callable) -> DataFrame:
    """(a, b): links between alike members of a group, enough to connect all that belong together.

    groups: (group, first, blocks), with a group's first member and the number of blocks it is cut into. members: the same
    with every node of the group and what `compare` needs; that takes sorted batches with a column `part` and gives links
    within each part.

    `first` is the group's smallest node and links lead from a smallest node to others, as `stars` makes them. Every block
    is compared on its own and with the first member. Members that no link ties to the first one after that meet all others, block by block. So a large group of copies is dealt out about once, and only members that
    stay apart cost more.
    """
    def linked(placed: DataFrame) -> DataFrame:
        columns = [c for c in members.columns if c not in ("group", "first", "blocks")]
        return placed.select("part", *columns).repartition("part").sortWithinPartitions("part").mapInArrow(compare, "a long, b long")

    members = members.withColumn("blocks", F.greatest(F.lit(1), F.col("blocks")).cast("int"))
    own = F.pmod(F.xxhash64("node", F.lit("block")), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = members.withColumn("place", F.explode(
        F.when(F.col("node") == F.col("first"), everywhere).otherwise(F.array(own))))
    links = linked(placed.withColumn("part", F.xxhash64("group", "place"))).checkpoint()

    if groups.where("blocks > 1").isEmpty():
        return links
    tied = links.select(F.col("a").alias("first"), F.col("b").alias("node"), F.lit(False).alias("apart")).distinct()
    apart = F.coalesce("apart", F.col("node") != F.col("first"))
    state = (members.where("blocks > 1").select("group", "first", "node", "blocks").join(tied, ["first", "node"], "left")
             .select("group", "node", "blocks", apart.alias("apart")).checkpoint())
    # As many blocks of members that stay apart as keep a block's size.
    open_groups = (state.groupBy("group", "blocks").agg(F.count("*").alias("n"), F.sum(F.col("apart").cast("long")).alias("m"))
                   .where("m > 0").select("group", F.ceil(F.col("blocks") * F.col("m") / F.col("n")).cast("int").alias("rest")))
    if open_groups.isEmpty():
        return links
    part_of = F.pmod(F.xxhash64("node", F.lit("rest")), F.col("rest")).cast("int")
    meets_rest = F.transform(F.sequence(F.lit(0), F.col("rest") - 1), lambda i: F.struct(i.alias("i"), own.alias("j")))
    meets_all = F.transform(everywhere, lambda j: F.struct(part_of.alias("i"), j.alias("j")))
    places = F.when(F.col("apart"), F.array_distinct(F.concat(meets_rest, meets_all))).otherwise(meets_rest)
    again = (state.join(open_groups, "group").select("group", "node", F.explode(places).alias("place"))
             .join(members.drop("first", "blocks"), ["group", "node"]).withColumn("part", F.xxhash64("group", "place.i", "place.j", F.lit("rest"))))
    return links.unionAll(linked(again))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Joins sorted batches so that no group is cut; yields tables with the bounds of their groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1][key][0].as_py() != keys[0] or last:
            yield _table([*held, batch.slice(0, last)], key)
            held = []
        held.append(batch.slice(last))
    if held:
        yield _table(held, key)


def _table(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches([b for b in batches if b.num_rows]).combine_chunks()
    keys = table[key].to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def spanning_links(n: int, neighbours: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """At most n - 1 links that connect what `neighbours` connects; it gives the later members close to member i."""
    label, left, links = np.arange(n), n, []
    for i in range(n - 1):
        near = neighbours(i)
        near = near[label[near] != label[i]]
        if len(near):
            labels, first = np.unique(label[near], return_index=True)
            links += [(i, int(near[k])) for k in first]
            label[np.isin(label, labels)] = label[i]
            left -= len(labels)
            if left == 1:
                break
    return links


def stars(nodes: np.ndarray, links: list[tuple[int, int]]) -> np.ndarray:
    """Pairs of nodes that connect what links between their places connect: the smallest node of each with all others."""
    root: dict[int, int] = {}

    def top(i: int) -> int:
        while (up := root.get(i, i)) != i:
            root[i] = root.get(up, up)
            i = up
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)), key=nodes.__getitem__)
        root[b] = a
    return np.array([(nodes[top(i)], nodes[i]) for i in list(root)], np.int64).reshape(-1, 2)
