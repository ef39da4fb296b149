"""Exact top-k search by inner product, term at a time.

Queries and candidates are cut into blocks, and every query block meets every
candidate block once. A candidate block keeps a posting list for each
dimension. A query goes through its own non-zero dimensions and adds their
weighted postings to one dense array of scores, from which the best are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm import arrays

QUERY_BLOCK, ROW_BLOCK = 4096, 4096


PACKED = "block long, ids binary, width long, matrix binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: its ids, in order, and its vectors as a matrix padded with zeros."""
    for table in arrays.runs(batches, "block"):
        table = table.sort_by("id")
        vectors = table.column("vector").combine_chunks()
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
        if np.abs(matrix).max() < 1 << 31:
            matrix = matrix.astype(np.int32)
        ids = table.column("id").to_numpy().astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([table.column("block")[0].as_py()], pa.int64()), pa.array([ids.tobytes()]), pa.array([matrix.shape[1]], pa.int64()), pa.array([matrix.tobytes()])],
            names=["block", "ids", "width", "matrix"])


def _unpack(ids: bytes, width: int, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(matrix, f"i{len(matrix) // (width * len(ids))}").reshape(len(ids), width)


def postings(matrix: np.ndarray) -> list[tuple]:
    """For each dimension, where its non-zero weights are (a slice if nearly everywhere) and the weights."""
    out = []
    for column in matrix.T:
        at = np.flatnonzero(column)
        out.append((slice(None), np.ascontiguousarray(column)) if 4 * len(at) > len(column) else (at, column[at]))
    return out


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the `k` highest scores, ties to the earlier place, best first."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        places = np.r_[above, np.flatnonzero(scores == least)[: k - len(above)]]
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((places, -scores[places]))]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query id, id, score) of each query's `k` best rows in one block, without the query's own id."""
    width = min(queries.shape[1], matrix.shape[1])
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(matrix).max(initial=0)) * width
    kind = np.int32 if largest < 1 << 31 else np.int64
    lists = postings(matrix[:, :width].astype(kind))
    scores, part, found = np.empty(len(ids), kind), np.empty(len(ids), kind), []
    for query_id, query in zip(query_ids, queries.astype(kind)):
        scores[:] = 0
        for term in np.flatnonzero(query[:width]):
            at, weights = lists[term]
            scores[at] += np.multiply(weights, query[term], out=part[: len(weights)])
        places = best_of(scores, k + 1 + int(np.searchsorted(ids, query_id, "right") - np.searchsorted(ids, query_id)))
        places = places[ids[places] != query_id][:k]
        found.append((np.full(len(places), query_id), ids[places], scores[places].astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found))


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries = _unpack(row["query_ids"], row["query_width"], row["query_matrix"])
                found = search_block(*queries, *_unpack(row["ids"], row["width"], row["matrix"]), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query_id", "id", "score"])
    return run


def _blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Packed blocks of about `size` rows, and their number."""
    n = max(1, -(-rows.count() // size))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n)))
    return dealt.repartition(n, "block").sortWithinPartitions("block").mapInArrow(_pack, PACKED), n


def search(vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id_col, score): the `k` rows with the highest inner product for each query.

    `is_query` is a condition on `vectors` that picks the queries; all rows but
    those with the query's own id are candidates. Components x count as floor(scale * x),
    so scores are exact. Ties go to the smaller id. Vectors that are null, empty or
    hold null or non-finite components take no part; a shorter vector counts as
    padded with zeros. Rows that repeat an id are candidates of their own.
    """
    sound = F.size(vector_col) > 0
    sound &= F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")))
    rows = vectors.where(sound & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("vector"), F.expr(is_query).alias("is_query")).checkpoint()
    queries, _ = _blocks(rows.where("is_query").select("id", "vector").distinct(), QUERY_BLOCK)
    candidates, n = _blocks(rows.select("id", "vector"), ROW_BLOCK)
    sent = queries.select(F.col("ids").alias("query_ids"), F.col("width").alias("query_width"), F.col("matrix").alias("query_matrix"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("block"))
    found = sent.join(candidates, "block").mapInArrow(_search(k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
