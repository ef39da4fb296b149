"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

Weights are fitted by FTRL-proximal: each coordinate has its own learning rate, and
an L1 penalty keeps most weights at zero, so those left are few enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import arrays
from encore.llm.samples import bounded_sample

BUCKETS = 1 << 20
#: Words are runs of letters, digits and bytes beyond ASCII.
WORD_TABLE = arrays.byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
GAPS = (None, 1, 2)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word, pair of neighbours and pair with one word between."""
    words, offsets = arrays.words(*arrays.text_bytes(texts), WORD_TABLE)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    rows, grams = [], []
    for kind, gap in enumerate(GAPS):
        left, right = (row, row) if gap is None else (row[:-gap], row[gap:])
        gram = words if gap is None else words[:-gap] * np.uint64(2 * kind + 1) + arrays.mix(words[gap:])
        rows.append(left[left == right])
        grams.append(arrays.mix(gram[left == right]) >> np.uint64(44))
    return np.concatenate(rows), np.concatenate(grams).astype(np.int64)


class Ftrl:
    """Weights for presence features; bucket BUCKETS is the intercept."""

    def __init__(self, rate: float = 0.1, smooth: float = 1.0, l1: float = 1.0, l2: float = 1.0) -> None:
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(0, np.abs(z) - np.where(at == BUCKETS, 0, self.l1))
        return -shrunk / ((self.smooth + np.sqrt(self.n[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        slope = probability(weights.sum()) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.rate * weights
        self.n[at] = n + slope * slope


def probability(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _fit(passes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                row, bucket = features(part.column("text"))
                keys = np.unique(row * BUCKETS + bucket)
                cuts = np.searchsorted(keys, np.arange(1, part.num_rows) * BUCKETS)
                labels = part.column("label").to_pylist()
                rows += [(np.r_[k % BUCKETS, BUCKETS].astype(np.int32), y) for k, y in zip(np.split(keys, cuts), labels)]
        model, order = Ftrl(), np.random.default_rng(7)
        for _ in range(passes):
            for i in order.permutation(len(rows)):
                model.learn(*rows[i])
        weights = model.weights(np.arange(BUCKETS + 1))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["bucket", "weight"])
    return run


def fit(labelled: DataFrame, passes: int = 3) -> np.ndarray:
    """Weights by bucket from a bounded table of (text, label 0 or 1), fitted in one task. No rows give zero weights."""
    found = labelled.orderBy(F.xxhash64("text")).coalesce(1).mapInArrow(_fit(passes), "bucket long, weight double").collect()
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[[r.bucket for r in found]] = [r.weight for r in found]
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = 12_000) -> DataFrame:
    """(text, label) for about `limit` of the rows (doc_id, label) in `labels`."""
    chosen = bounded_sample(labels.where("label is not null").select("doc_id", "label"), "doc_id", limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("long").alias("label"))


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score) for each row: the probability of label 1, from 0 to 1. A null or empty text gets the intercept's."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                row, bucket = features(part.column("text"))
                counts = weights[bucket] != 0
                keys = np.unique(row[counts] * BUCKETS + bucket[counts])
                total = np.bincount(keys // BUCKETS, weights[keys % BUCKETS], minlength=part.num_rows) + weights[BUCKETS]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(probability(total))], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
