"""Text quality by nearest neighbours among labelled examples.

A text is described by how it is written, not by what it says: triples of character classes, and words in repeated
passages. These terms get TF-IDF weights and a latent semantic projection, both learned from a bounded labelled
sample. Every text is then compared with every example, and the closest ones vote by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.arrays import shingle_hashes, slices, text_buffer, word_hashes
from tickerpulse.llm.sampling import sample_per_class

#: Characters that share a class; letters beyond ASCII count as lower case, all other characters as the last class.
CHARACTER_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:",
                     "!?", "#$%&*", "|<>=/\\_~^@", "'\"()[]{}-"]
_N = len(CHARACTER_CLASSES) + 1
_CLASS = np.full(256, _N - 1, np.int32)
_CLASS[128:] = 0
for _k, _members in enumerate(CHARACTER_CLASSES):
    _CLASS[[ord(c) for c in _members]] = _k
#: After the triples: words equal to the one before, words in repeated and in unrepeated runs of three words.
TERMS = _N ** 3 + 3


def term_counts(texts: pa.Array) -> np.ndarray:
    """One row of term counts for each text; zeros for null and empty texts."""
    data, bounds = text_buffer(texts)
    n = len(texts)
    counts = np.zeros((n, TERMS), np.float32)
    row = np.repeat(np.arange(n), np.diff(bounds))
    if len(data) > 2:
        kind = _CLASS[data]
        triple = (kind[:-2] * _N + kind[1:-1]) * _N + kind[2:]
        within = row[:-2] == row[2:]
        counts += np.bincount(row[:-2][within] * TERMS + triple[within], minlength=n * TERMS).reshape(n, TERMS)
    words, at = word_hashes(texts)
    word_row = np.repeat(np.arange(n), np.diff(at))
    if len(words) > 1:
        same = (words[1:] == words[:-1]) & (word_row[1:] == word_row[:-1])
        counts[:, -3] = np.bincount(word_row[1:][same], minlength=n)
    runs, at = shingle_hashes(words, at, 3)
    run_row = np.repeat(np.arange(n), np.diff(at))
    distinct = np.zeros(n)
    if len(runs):
        order = np.lexsort((runs, run_row))
        new = np.append(True, (runs[order][1:] != runs[order][:-1]) | (run_row[order][1:] != run_row[order][:-1]))
        distinct = np.bincount(run_row[order][new], minlength=n)
    counts[:, -1] = distinct
    counts[:, -2] = np.bincount(run_row, minlength=n) - distinct
    return counts


@dataclass(frozen=True)
class QualityModel:
    """Labelled examples as unit vectors of a latent space, and what leads there."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of texts with these term counts."""
        return _unit(_unit(np.log1p(counts) * self.weights) @ self.projection)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of the nearest examples that are good."""
        if not len(self.labels):
            return np.ones(len(counts))
        out = np.empty(len(counts))
        k = min(self.neighbours, len(self.labels))
        for first in range(0, len(counts), 256):
            near = self.place(counts[first:first + 256]) @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            close = np.take_along_axis(near, best, axis=1).astype(np.float64)
            weight = 1 / (1.001 - np.clip(close, -1, 1))
            out[first:first + 256] = (weight * self.labels[best]).sum(1) / weight.sum(1)
        return np.clip(out, 0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_from_counts(counts: np.ndarray, labels: np.ndarray, dimensions: int = 48, neighbours: int = 15) -> QualityModel:
    """The model of examples with these term counts and 0/1 labels."""
    if not len(labels):
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32),
                            np.zeros((0, 1), np.float32), labels, neighbours)
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1).astype(np.float32)
    values, vectors = np.linalg.eigh((x := _unit(np.log1p(counts) * weights)).T @ x)
    projection = np.ascontiguousarray(vectors[:, np.argsort(-values)[:dimensions]], np.float32)
    return QualityModel(weights, projection, _unit(x @ projection), labels.astype(np.float64), neighbours)


def fit_quality(documents: DataFrame, labels: DataFrame, text_col: str = "text", key_col: str = "doc_id",
                label_col: str = "quality", rows_per_label: int = 800, neighbours: int = 15) -> QualityModel:
    """Learns from about `rows_per_label` labelled texts of each label, 0 and 1.

    A key labelled both ways counts as 0, a key with several texts gives the one that sorts first, and null keys and
    labels teach nothing. Without any example every text gets the score 1.
    """
    labelled = (labels.where(F.col(label_col).isin(0, 1) & F.col(key_col).isNotNull())
                .groupBy(F.col(key_col).alias("key")).agg(F.min(label_col).alias("label")))
    chosen = sample_per_class(labelled, "label", "key", rows_per_label)
    # The sample has about twice rows_per_label rows, so it is sent to the texts, not the texts to it.
    texts = (documents.select(F.col(key_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "key")
             .groupBy("key", "label").agg(F.min("text").alias("text")))

    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([row.tobytes() for a, b in slices(batch) for row in term_counts(batch.slice(a, b - a))],
                           pa.binary())

    rows = sorted(texts.select("key", "label", F.arrow_udf(pack, "binary")("text").alias("counts")).collect(),
                  key=lambda r: (r.key, r.label))
    counts = np.array([np.frombuffer(r.counts, np.float32) for r in rows], np.float32).reshape(-1, TERMS)
    return fit_from_counts(counts, np.array([r.label for r in rows]), neighbours=neighbours)


def quality_score(text: Column, model: QualityModel) -> Column:
    """How likely a text is good, from 0 to 1. Null and empty texts are compared with the examples like any other."""
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.score(term_counts(texts.slice(a, b - a))) for a, b in slices(texts)]
            yield pa.array(np.concatenate([np.empty(0), *parts]), pa.float64())

    return F.arrow_udf(score, "double")(text)
