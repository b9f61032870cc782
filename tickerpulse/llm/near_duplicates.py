"""Near-duplicate documents by BagMinHash signatures of their word runs.

Signatures are cut into bands. Documents that share a band and have similar signatures form families, and inside a
family the overlap of every two texts is counted exactly. Equal texts count as one text throughout. Large buckets and
families are compared in blocks, and only the links that hold a group together leave a task, so that neither memory
nor output grows with the square of a group's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.arrays import mix, shingle_hashes, slices, word_hashes
from tickerpulse.llm.bagminhash import multisets, signatures
from tickerpulse.llm.components import checkpoint_folder, connected_components
from tickerpulse.llm.grouped import links_in_groups, spanning_links, stars, whole_groups

#: Words in a run.
RUN = 5
BANDS, BAND_ROWS = 32, 8
#: Texts, and characters of text, that are compared at a time.
BLOCK_TEXTS, BLOCK_CHARS = 2048, 24_000_000
#: Signatures that are compared at a time, each counted once for every band that it shares.
BLOCK_SIGNATURES = 8192


def _sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For each text its band keys and 16 bits of every signature position; nothing for texts without a word."""
    size = BANDS * BAND_ROWS
    for texts in batches:
        keys, signs, empty = [], [], []
        for a, b in slices(texts):
            words, at = word_hashes(texts.slice(a, b - a))
            found = signatures(*multisets(*shingle_hashes(words, at, RUN)), size)
            key = np.zeros((len(found), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for row in range(BAND_ROWS):
                key = mix(key + found[:, row::BAND_ROWS])
            keys.append(key.view(np.int64))
            signs += [x.tobytes() for x in (found & np.uint64(0xFFFF)).astype(np.uint16)]
            empty.append(np.diff(at) == 0)
        none = pa.array(np.concatenate([np.empty(0, bool), *empty]))
        flat = np.concatenate([np.empty(0, np.int64), *[k.ravel() for k in keys]])
        bands = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)), pa.array(flat))
        yield pa.StructArray.from_arrays([bands, pa.array(signs, pa.binary())], ["bands", "signature"], mask=none)


def _similar_signatures(least: float):
    """Links between texts of a bucket that agree in a share of at least `least` of their positions."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "part"):
            nodes = table["node"].to_numpy()
            signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(nodes), -1)
            sizes = np.diff(bounds)
            first = bounds[:-1][sizes == 2]
            close = first[(signs[first] == signs[first + 1]).mean(axis=1) >= least] if len(first) else first
            pairs = np.stack([nodes[close], nodes[close + 1]], 1)
            links = [np.sort(pairs, axis=1)]
            for a, b in zip(bounds[:-1][sizes > 2], bounds[1:][sizes > 2], strict=True):
                own = signs[a:b]
                found = spanning_links(b - a, lambda i, x=own: i + 1 + np.flatnonzero((x[i + 1:] == x[i]).mean(1) >= least))
                links.append(stars(nodes[a:b], found))
            out = np.concatenate(links)
            yield pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], ["a", "b"])
    return compare


def _overlapping_texts(similarity: float):
    """Links between texts of a family whose multisets of word runs overlap enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "part"):
            nodes, links = table["node"].to_numpy(), [np.empty((0, 2), np.int64)]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                found = overlap_links(table["text"].slice(a, b - a).combine_chunks(), similarity)
                links.append(stars(nodes[a:b], found))
            out = np.concatenate(links)
            yield pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], ["a", "b"])
    return compare


def overlap_links(texts: pa.Array, similarity: float) -> list[tuple[int, int]]:
    """Links that connect the texts whose weighted Jaccard similarity is at least `similarity`, by exact counts."""
    runs, counts, at = multisets(*shingle_hashes(*word_hashes(texts), RUN))
    # The k-th occurrence of a run is an element of its own, so that shared elements count the multisets' overlap.
    times = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    elements = mix(np.repeat(runs, counts) + mix(times.astype(np.uint64)))
    owner = np.repeat(np.repeat(np.arange(len(texts)), np.diff(at)), counts)
    totals = np.bincount(owner, minlength=len(texts))
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    new = np.append(True, elements[1:] != elements[:-1])[:len(elements)]
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, len(elements)))
    which = np.repeat(np.arange(len(start)), size)
    shared = size[which] > 1
    by_owner = np.argsort(owner[shared], kind="stable")
    which_of, bounds = which[shared][by_owner], np.searchsorted(owner[shared][by_owner], np.arange(len(texts) + 1))

    def neighbours(i: int) -> np.ndarray:
        own = which_of[bounds[i]:bounds[i + 1]]
        if not len(own):
            return np.empty(0, np.int64)
        sizes = size[own]
        places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(start[own], sizes)
        both = np.bincount(owner[places], minlength=len(texts))[i + 1:]
        # The small allowance keeps pairs of exactly this similarity.
        return i + 1 + np.flatnonzero(both >= similarity * (totals[i] + totals[i + 1:] - both) - 1e-9)

    return spanning_links(len(texts), neighbours)


def near_duplicate_classes(documents: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                           similarity: float = 0.8) -> DataFrame:
    """Returns (key, text_hash, class_id) for every row: rows of a class are linked by near-duplicate texts.

    Texts are linked when the multisets of their five-word runs have a weighted Jaccard similarity of at least
    `similarity`; a text of one to four words is a single run. class_id is the smallest hash of a text in the class.
    Equal texts always share a class. Null counts as empty, and texts without a word are only linked to equal ones.
    A pair of exactly 0.8 is found with a probability of 0.997, a closer pair with more.
    """
    checkpoint_folder(documents)
    text = F.coalesce(F.col(text_col), F.lit(""))
    signed = (documents.select(F.col(key_col).alias("key"), F.xxhash64(text).alias("node"), F.length(text).alias("chars"),
                               F.arrow_udf(_sign, "bands array<long>, signature binary")(text).alias("s"))
              .select("key", "node", "chars", "s.bands", "s.signature").checkpoint())
    bands = signed.select("node", F.explode("bands").alias("band"))
    # Copies of one text fill a bucket with a single node, which needs no comparison. Buckets with the same first node
    # are compared as one group, so that near copies, which share many bands, carry their signatures about once.
    rows = F.sum("rows").over(Window.partitionBy("first"))
    shared = (bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("rows"))
              .where("first < last").select("band", "first", F.ceil(rows / BLOCK_SIGNATURES).alias("blocks")).checkpoint())
    members = (bands.join(shared, "band").select(F.col("first").alias("group"), "first", "blocks", "node")
               .distinct().checkpoint())
    signs = signed.select("node", "signature").join(members.select("node").distinct(), "node").dropDuplicates(["node"])
    # Five standard errors below the threshold, so that the estimate does not lose a pair.
    least = similarity - 5 * (similarity * (1 - similarity) / (BANDS * BAND_ROWS)) ** 0.5
    families = connected_components(links_in_groups(shared, members.join(signs, "node"), _similar_signatures(least)))

    families = families.withColumnRenamed("component", "group")
    sizes = (signed.select("node", "chars").join(families, "node").dropDuplicates(["node"])
             .groupBy("group").agg(F.min("node").alias("first"), F.ceil(F.greatest(
                 F.count("*") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).alias("blocks")).checkpoint())
    texts = (documents.select(F.xxhash64(text).alias("node"), text.alias("text")).join(families.join(sizes, "group"), "node")
             .groupBy("node", "group", "first", "blocks").agg(F.min("text").alias("text")))
    links = links_in_groups(sizes, texts, _overlapping_texts(similarity))
    classes = connected_components(links)
    return (signed.select("key", "node").join(classes, "node", "left")
            .select(F.col("key").alias(key_col), F.col("node").alias("text_hash"),
                    F.coalesce("component", "node").alias("class_id")))
