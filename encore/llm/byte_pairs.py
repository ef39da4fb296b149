"""Byte-level BPE: texts to token ids and back, with a given rank file.

Each partition splits its texts into words, and a recursive DuckDB query
merges the distinct ones: every token position is a row that meets the merge
table, and each word contracts its leftmost pair of lowest rank until no pair
is left. An ordered aggregation over token positions turns ids into bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import arrays

#: Text whose distinct words are merged in one query.
MERGE_BYTES = 32 << 20
OTHER, LETTER, NUMBER, SPACE = range(4)
#: Endings that stay with their apostrophe when a word starts there.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

ENCODE_SQL = """
WITH RECURSIVE steps(word, ids) AS (
    SELECT word, ids FROM spelled
    UNION ALL
    SELECT word, ids[:(best & 1073741823) - 1] || [(best >> 30)::INT] || ids[(best & 1073741823) + 2:]
    FROM steps JOIN (
        SELECT word, min((merged::BIGINT << 30) | position) AS best
        FROM (SELECT word, unnest(ids[:-2]) AS l, unnest(ids[2:]) AS r, unnest(range(1, len(ids))) AS position
              FROM steps WHERE len(ids) > 1) AS pairs
        JOIN merges ON merges.pair = (pairs.l::BIGINT << 32) | pairs.r
        GROUP BY word) USING (word)
)
SELECT word, arg_min(ids, len(ids)) AS ids FROM steps GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT r AS row, string_agg(piece, '' ORDER BY position) AS text
FROM (SELECT r, unnest(ids) AS id, unnest(range(len(ids)))::INT AS position FROM encoded)
JOIN pieces USING (id) GROUP BY r
"""


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """Letter, number, white space or other, by code point."""
    table = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            table[found.start() : found.end()] = kind
    return table


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start in the UTF-8 bytes of some rows.

    A word is a run of letters, of numbers or of other characters, with one
    space before it if there is one; white space before that space, or at a
    row's end, is a word; so is an apostrophe with one of ENDINGS.
    """
    at = np.flatnonzero((data & 0xC0) != 0x80)  # first bytes of characters
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(chars)
    row_edge = np.zeros(n + 3, bool)
    row_edge[np.searchsorted(at, offsets)] = True
    row_edge[n:] = True
    kind = kinds()[chars]
    cut = row_edge.copy()
    cut[1:n] |= kind[1:] != kind[:-1]
    last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~row_edge[1:n])
    cut[last_space] = True
    cut[last_space + 1] = chars[last_space] != 0x20
    quotes = np.flatnonzero((chars == ord("'")) & cut[:n])
    after = np.r_[chars, [0, 0]]
    for ending in ENDINGS:
        fits = quotes
        for k, c in enumerate(ending, 1):
            fits = fits[(after[fits + k] == ord(c)) & ~row_edge[fits + k]] if len(fits) else fits
        cut[fits + 1] = False
        cut[fits + 1 + len(ending)] = True
    return at[np.flatnonzero(cut[:n])]


@lru_cache(maxsize=1)
def read_ranks(content: bytes) -> tuple[dict[bytes, int], pa.Table]:
    """The rank of each token in a rank file, and the pairs of tokens that merge into another."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    splits = [(ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t))]
    left, right, merged = (np.array(c, np.int64) for c in zip(*(s for s in splits if None not in s)))
    return ranks, pa.table({"pair": left << 32 | right, "merged": merged})


class Vocabulary:
    """A rank file's tokens as DuckDB tables: pairs of tokens that merge, and the bytes of each token."""

    def __init__(self, content: bytes) -> None:
        self.ranks, merges = read_ranks(content)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._table("merges", merges)
        self._table("pieces", pa.table({"id": list(self.ranks.values()), "piece": [t.decode("latin-1") for t in self.ranks]}))

    def _table(self, name: str, rows: pa.Table) -> None:
        self.db.register("given", rows)
        self.db.execute(f"CREATE TABLE {name} AS FROM given")
        self.db.unregister("given")

    def _ask(self, name: str, rows: pa.Table, sql: str) -> pa.Table:
        self.db.register(name, rows)
        try:
            return self.db.sql(sql).to_arrow_table()
        finally:
            self.db.unregister(name)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Token ids of each word; a word that is a token itself is that token."""
        known = np.array([self.ranks.get(w, -1) for w in words.to_pylist()], np.int64)
        rest = np.flatnonzero(known < 0)
        data, offsets = arrays.text_bytes(words.take(pa.array(rest)))
        spelled = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(self.of_byte[data]))
        merged = self._ask("spelled", pa.table({"word": rest, "ids": spelled}), ENCODE_SQL).column("ids").combine_chunks()
        whole = pa.ListArray.from_arrays(pa.array(np.arange(len(known) - len(rest) + 1, dtype=np.int32)), pa.array(known[known >= 0].astype(np.int32)))
        place = np.argsort(np.r_[np.flatnonzero(known >= 0), rest])
        return pa.concat_arrays([whole, merged.cast(whole.type)]).take(pa.array(place))

    def decode(self, ids: pa.Array) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        found = self._ask("encoded", pa.table({"r": np.arange(len(ids)), "ids": ids}), DECODE_SQL)
        texts = [b""] * len(ids)
        for row, text in zip(found.column("row").to_pylist(), found.column("text").to_pylist()):
            texts[row] = text.encode("latin-1")
        return texts


@lru_cache(maxsize=1)
def vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


def close_vocabulary() -> None:
    """End the database when a task ends: Spark keeps its Python workers, whose next task may need the memory."""
    vocabulary.cache_clear()
    arrays.release_memory()


def encode_batches(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    """Replace column `text` by `ids`, in batches of about a megabyte of text."""
    def encoded(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ends = [], []
        for part in parts:
            data, offsets = arrays.text_bytes(part.column("text"))
            starts = word_starts(data, offsets) if len(data) else np.zeros(0, np.int64)
            words.append(pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.r_[starts, len(data)].astype(np.int64)), pa.py_buffer(data)]))
            ends.append(np.searchsorted(starts, offsets))
        numbered, done = pa.concat_arrays(words).dictionary_encode(), 0
        tokens = vocabulary(content).encode_words(numbered.dictionary)
        for part, end in zip(parts, ends):
            lists = tokens.take(numbered.indices.slice(done, end[-1]))
            done += end[-1]
            offsets = np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy())][end]
            ids = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), lists.flatten())
            at = part.schema.get_field_index("text")
            yield part.set_column(at, "ids", ids)

    held, size = [], 0
    for batch in batches:
        for part in arrays.slices(batch, "text"):
            held.append(part)
            size += part.column("text").nbytes
            if size >= MERGE_BYTES:
                yield from encoded(held)
                held, size = [], 0
    if held:
        yield from encoded(held)
    held.clear()
    close_vocabulary()


def shared_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file's bytes for all executors: about a megabyte at any corpus size."""
    with open(path, "rb") as ranks:
        return spark.sparkContext.broadcast(ranks.read())


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, ids array<int>) for each row of `docs`; a null or empty text has no ids.

    `ranks_path` is a file of base64 tokens and ranks that the Spark driver can read.
    """
    content = shared_ranks(docs.sparkSession, ranks_path)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lambda b: encode_batches(b, content.value), f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id_col, decoded binary) for each row; null ids count as none, and ids that the file lacks are an error."""
    content = shared_ranks(encoded.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(vocabulary(content.value).decode(part.column("ids")), pa.binary())], names=["id", "decoded"])
        close_vocabulary()

    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce(ids_col, F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(run, f"id {encoded.schema[id_col].dataType.simpleString()}, decoded binary").withColumnRenamed("id", id_col)
