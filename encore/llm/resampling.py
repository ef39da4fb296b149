"""Draw documents that resemble a target set: importance resampling over hashed word counts.

Each bucket of words has a gain, the logarithm of how much more often the target
uses it. A document's weight is the mean gain of its words, and Gumbel noise makes the
highest scores a draw without replacement. The score that the draw ends at is found by
weighted medians of the partitions' medians, so only documents above it are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.indexing import dense_index
from encore.llm import arrays

#: Words are runs of digits, letters and everything outside ASCII.
BYTES = arrays.byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: What CRC-32 adds for each byte.
CRC_TABLE = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)
#: Longer words are hashed one by one.
LONG_WORD = 64
#: Up to so many medians reach Spark's driver in a round.
GROUPS = 1_000


def word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, by CRC-32 of its bytes with A-Z in lower case, and len(texts) + 1 offsets by row."""
    data, offsets = arrays.text_bytes(texts)
    mapped = BYTES[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = mapped != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts, ends = np.flatnonzero(inside[1:] & (edge | ~inside[:-1])), np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    sums = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    left = np.flatnonzero(ends - starts <= LONG_WORD)
    at = starts[left]
    while len(left):
        sums[left] = CRC_TABLE[(sums[left] ^ mapped[at]) & 0xFF] ^ (sums[left] >> 8)
        more = at + 1 < ends[left]
        left, at = left[more], at[more] + 1
    sums = ~sums
    for k in np.flatnonzero(ends - starts > LONG_WORD):
        sums[k] = zlib.crc32(mapped[starts[k] : ends[k]])
    return sums % np.uint32(buckets), np.searchsorted(starts, offsets)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words of column `text` fall into each bucket; only the `buckets` sums reach Spark's driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                times += np.bincount(word_buckets(part.column("text"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(times[used])], names=["bucket", "times"])

    counts = np.zeros(buckets)
    for row in texts.select("text").mapInArrow(run, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times")).collect():
        counts[row.bucket] = row.times
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the logarithm of each bucket's share in the target by its share in the corpus, each count one higher."""
    n = len(corpus)
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(id, n_features, weight) from rows (id, text): the number of words and their mean gain, rounded down; 0 without words."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                found, offsets = word_buckets(part.column("text"), len(shared.value))
                sums, n = np.r_[0, np.cumsum(shared.value[found])][offsets], np.diff(offsets)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n), pa.array(np.diff(sums) // np.maximum(n, 1))], names=["id", "n_features", "weight"])
    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_features long, weight long")


def score_of_rank(rows: DataFrame, rank: int) -> int:
    """The `rank`-th highest value of column `score` (long, no nulls); `rank` is from 1 to the number of rows.

    Each round takes the median of every group of partitions. Their median, weighted by
    the rows that the groups still have, has at least a quarter of these rows on either side, so one quarter goes at least.
    """
    while True:
        median = F.expr("percentile_disc(0.5) within group (order by score)").cast("long").alias("median")
        groups = sorted((g.median, g.n) for g in rows.groupBy(F.spark_partition_id() % GROUPS).agg(median, F.count(F.lit(1)).alias("n")).collect())
        weights = np.cumsum([n for _, n in groups])
        pivot = groups[int(np.searchsorted(weights, weights[-1] / 2))][0]
        above, equal = rows.agg(F.count_if(F.col("score") > pivot), F.count_if(F.col("score") == pivot)).first()
        if above < rank <= above + equal:
            return pivot
        rows = rows.where(F.col("score") > pivot if rank <= above else F.col("score") < pivot)
        rank -= 0 if rank <= above else above + equal


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000, seed: int = 2024,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_features, weight, score, rank) for each row of `docs`: which documents to draw so that they resemble column `text` of `target`.

    `rank` counts from 1, the highest score first and ties by id, over `percent` of the documents
    with at least `min_words` words; it is null for all others. The noise in a score comes from `seed` and
    the id, so reruns agree. Null and empty texts have no words and weight 0; rows with equal ids draw equal noise.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(rows, buckets), bucket_counts(target, buckets))
    uniform = (F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id")), 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = weigh(rows, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).checkpoint()
    able = scored.where(F.col("n_features") >= min_words).select("score")
    drawn = able.count() * percent // 100
    high = (F.col("n_features") >= min_words) & (F.col("score") >= score_of_rank(able, drawn)) if drawn else F.lit(False)
    ranked = dense_index(scored.where(high), [F.desc("score"), F.asc_nulls_last("id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") < drawn, F.col("rank") + 1))
    return ranked.unionByName(scored.where(~high).withColumn("rank", F.lit(None).cast("long"))).withColumnRenamed("id", id_col)
