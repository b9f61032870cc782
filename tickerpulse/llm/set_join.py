"""Documents that share nearly all of their three-word runs.

Documents with equal sets of runs count as one set. MinHash bands bring sets together that may be similar; within a
band, a signature tree prunes what cannot overlap enough, and the sets that remain are compared exactly, under a tree too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.arrays import mix, shingle_hashes, slices, word_hashes
from tickerpulse.llm.components import checkpoint_folder, connected_components
from tickerpulse.llm.grouped import links_in_groups, stars, whole_groups
from tickerpulse.llm.signature_tree import SignatureTree, bitmaps

#: Words in a run.
RUN = 3
#: Two sets of similarity 0.9 share no band with a probability of 5e-10.
BANDS, BAND_ROWS = 20, 4
#: Sets, and runs in them, that are compared at a time.
BLOCK_SETS, BLOCK_RUNS = 2048, 4_000_000

_SIGNED = "size long, node long, bands array<long>, map binary"
_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def distinct_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's distinct runs, in order, and each row's bounds in them. A to Z count as a to z."""
    runs, at = shingle_hashes(*word_hashes(texts, lower=True), RUN)
    row = np.repeat(np.arange(len(texts)), np.diff(at))
    order = np.lexsort((runs, row))
    runs, row = runs[order], row[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (row[1:] != row[:-1]))[:len(runs)]
    return runs[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = [_signed(texts.slice(a, b - a)) for a, b in slices(texts)]
        yield pa.concat_arrays(parts) if parts else _signed(texts)


def _signed(texts: pa.Array) -> pa.Array:
    """Size, hash, band keys and bitmap of each text's set; texts without a word have size 0 and no bands."""
    runs, at = distinct_runs(texts)
    sizes = np.diff(at)
    full = np.flatnonzero(sizes)
    node, keys = np.zeros(len(texts), np.uint64), np.zeros((len(full), BANDS), np.uint64)
    if len(full):
        starts = at[full]
        with np.errstate(over="ignore"):
            node[full] = mix(np.add.reduceat(mix(runs), starts) + sizes[full].astype(np.uint64))
            for k, factor in enumerate(_FACTORS):
                band = k // BAND_ROWS
                keys[:, band] = mix(keys[:, band] + mix(np.minimum.reduceat(runs * factor, starts)) + np.uint64(k))
    bounds = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
    bands = pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel().view(np.int64)))
    maps = pa.array([x.tobytes() for x in bitmaps(runs, at)], pa.binary())
    return pa.StructArray.from_arrays([pa.array(sizes), pa.array(node.view(np.int64)), bands, maps], ["size", "node", "bands", "map"])


def _links(percent: int, exact: bool):
    """Links between sets of a part that may be similar by their bitmaps or, if exact, that are."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "part"):
            nodes, sizes = table["node"].to_numpy(), table["size"].to_numpy()
            links = [np.empty((0, 2), np.int64)]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                if exact:
                    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["runs"].slice(a, b - a)]
                    found = similar_sets(sets, percent)
                else:
                    maps = np.frombuffer(b"".join(table["map"].slice(a, b - a).to_pylist()), np.uint64).reshape(b - a, -1)
                    found = SignatureTree(sizes[a:b], maps, percent).links()
                links.append(stars(nodes[a:b], found))
            out = np.concatenate(links)
            yield pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], ["a", "b"])
    return compare


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sorted sets whose Jaccard similarity is at least percent / 100."""
    sizes = np.array([len(s) for s in sets])
    at = np.concatenate([[0], np.cumsum(sizes)])

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        own, kept = sets[i], np.zeros(len(others), bool)
        for first in range(0, len(others), 256):
            some = others[first:first + 256]
            runs = np.concatenate([sets[k] for k in some])
            place = np.minimum(np.searchsorted(own, runs), len(own) - 1)
            starts = np.cumsum(sizes[some]) - sizes[some]
            both = np.add.reduceat(own[place] == runs, starts, dtype=np.int64)
            kept[first:first + 256] = 100 * both >= percent * (len(own) + sizes[some] - both)
        return kept

    return SignatureTree(sizes, bitmaps(np.concatenate(sets), at), percent).links(similar)


def _packed_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        out = []
        for a, b in slices(texts):
            runs, at = distinct_runs(texts.slice(a, b - a))
            out += [runs[x:y].tobytes() for x, y in zip(at[:-1], at[1:], strict=True)]
        yield pa.array(out, pa.binary())


def similar_documents(documents: DataFrame, key_col: str = "doc_id", text_col: str = "text", percent: int = 90) -> DataFrame:
    """Returns (key, n_shingles, component_id) for every row; component_id is the smallest key that links lead to.

    Two documents are linked if the sets of their three-word runs have a Jaccard similarity of at least percent / 100. A
    text of one or two words is one run. Null texts and texts without a word have no run and no link. A component without
    any key has a null id. Bands are laid out for a similarity of 0.9 or more; closer pairs are missed even less.
    """
    checkpoint_folder(documents)
    text = F.coalesce(F.col(text_col), F.lit(""))
    signed = (documents.select(F.col(key_col).alias("key"), F.xxhash64(text).alias("hash"), F.arrow_udf(_sign, _SIGNED)(text).alias("s"))
              .select("key", "hash", "s.*").checkpoint())
    sets = signed.where("size > 0").dropDuplicates(["node"]).checkpoint()
    bands = sets.select("node", F.explode("bands").alias("group"))
    shared = (bands.groupBy("group").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
              .select("group", "first", F.ceil(F.col("n") / BLOCK_SETS).alias("blocks")).checkpoint())
    members = bands.join(shared, "group").join(sets.select("node", "size", "map"), "node")
    families = connected_components(links_in_groups(shared, members, _links(percent, exact=False)))

    # A set's runs are read again from one of its documents.
    chosen = sets.select("node", "size", "hash", "key").join(families.withColumnRenamed("component", "group"), "node")
    source = documents.select(F.col(key_col).alias("_key"), text.alias("text"))
    runs = (source.join(chosen, (F.xxhash64("text") == F.col("hash")) & F.col("_key").eqNullSafe(F.col("key"))).dropDuplicates(["node"])
            .select("group", "node", "size", F.arrow_udf(_packed_runs, "binary")("text").alias("runs")))
    sizes = chosen.groupBy("group").agg(F.min("node").alias("first"), F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_RUNS)).alias("blocks"))
    components = connected_components(links_in_groups(sizes, runs.join(sizes, "group"), _links(percent, exact=True)))

    placed = signed.join(components, "node", "left").select("key", "size", F.coalesce("component", "node").alias("component"))
    least = placed.where("size > 0").groupBy("component").agg(F.min("key").alias("least"))
    return (placed.join(least, "component", "left")
            .select(F.col("key").alias(key_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id")))
