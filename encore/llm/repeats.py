"""Remove long passages that occur more than once in a corpus, byte by byte.

A start is repeated when the `min_len` bytes from it also start anywhere else,
in another text or the same one. Comparing all starts with all others would
move the corpus many times over, so the work goes in three steps:

1. Every stretch of `min_len` bytes has an anchor: the leftmost of its short
   grams with the smallest hash. Equal stretches have equal anchors.
   Neighbouring starts mostly share one, which makes a segment of about half
   of `min_len` starts. Only anchor and content hashes of segments travel.
2. A segment whose anchor occurs once holds nothing repeated. Segments that
   occur twice or more are repeated whole, however many copies there are.
   What is left are segments with a known anchor and different content: the
   edges of shared passages.
3. One text of each such segment is sorted with the others of its anchor. A
   breadth-first backward extension on the Burrows-Wheeler transform finds
   the common prefixes in order of length and stops at `min_len`: neighbours
   that no shorter length has parted are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import arrays

#: Bytes that one suffix sort takes at least before it runs.
SORT_BYTES = 1 << 20
#: Different segments of one anchor that are sorted together; anchors with more go start by start.
ANCHOR_SEGMENTS = 4_000
#: Ends a text inside a sort; no UTF-8 text has this byte.
END = 0xFF

SEGMENT = "row_key long, start long, n long, anchor long, content long"


def text_segments(data: np.ndarray, offsets: np.ndarray, min_len: int) -> tuple[np.ndarray, ...]:
    """Segments of all rows: row, first start, number of starts, anchor hash, content hash."""
    gram = max(1, min_len // 3)  # longer ones are seldom shared by chance, shorter ones give fewer segments
    none = np.zeros(0, np.int64)
    if len(data) < min_len:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    hasher = arrays.Hasher(data)
    grams = hasher.windows(gram)
    lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, width = 1, min_len - gram + 1
    while span * 2 <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    n = len(data) - min_len + 1
    anchors = (np.minimum(lowest[:n], lowest[width - span : width - span + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.maximum(0, np.diff(offsets) - min_len + 1)  # starts of each row
    valid = np.zeros(n + 1, np.int8)
    np.add.at(valid, offsets[:-1][sizes > 0], 1)
    np.add.at(valid, (offsets[:-1] + sizes)[sizes > 0], -1)
    starts = np.flatnonzero(np.cumsum(valid[:-1], dtype=np.int8))
    if not len(starts):
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    anchors = anchors[starts]
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (np.diff(starts) > 1)])
    counts = np.diff(np.r_[first, len(starts)])
    begin = starts[first]
    rows = np.searchsorted(offsets, begin, side="right") - 1
    content = hasher(begin, begin + counts + min_len - 1) ^ arrays.mix(counts.astype(np.uint64))
    return rows, begin - offsets[rows], counts, grams[anchors[first]], content


def repeated_starts(data: np.ndarray, min_len: int) -> np.ndarray:
    """Which bytes start a stretch of `min_len` bytes that also starts elsewhere in `data`, read as a ring."""
    n = len(data)
    order, rank = _sorted_rotations(data, min_len)
    before = data[order - 1]  # the Burrows-Wheeler transform
    by_char = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)
    step[by_char] = np.arange(n)
    same = before[by_char[1:]] == before[by_char[:-1]]
    following, previous = np.full(n, n, np.int64), np.full(n, -1, np.int64)
    following[by_char[:-1][same]] = by_char[1:][same]
    previous[by_char[1:][same]] = by_char[:-1][same]
    parted = np.zeros(n + 1, bool)  # parted[r]: ranks r - 1 and r differ within the lengths seen so far
    parted[0] = True
    low, high = np.array([0]), np.array([n - 1])
    for _ in range(min_len):
        sizes = high - low + 1
        at = np.repeat(low - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
        new_low = np.sort(step[at[previous[at] < np.repeat(low, sizes)]])
        new_high = np.sort(step[at[following[at] > np.repeat(high, sizes)]])
        fresh = ~parted[new_high + 1]
        low, high = new_low[fresh], new_high[fresh]
        parted[high + 1] = True
        if not len(low):
            break
    out = np.zeros(n, bool)
    out[order] = ~parted[:-1] | ~np.r_[parted[1:-1], True]
    return out


def _sorted_rotations(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts in the order of the `depth` bytes or more that follow them, by doubling the length compared."""
    n = len(data)
    ring = np.r_[data, np.resize(data, 8)].astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | ring[k : k + n]
    order = np.argsort(keys)
    head = np.r_[True, keys[order[1:]] != keys[order[:-1]]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    length = 8
    while length < depth:
        tied = np.flatnonzero(~head | ~np.r_[head[1:], True])
        if not len(tied):
            break
        who = order[tied]
        keys = (rank[who].astype(np.uint64) << np.uint64(32)) | rank[(who + length) % n].astype(np.uint64)
        sort = np.argsort(keys)
        keys, who = keys[sort], who[sort]
        order[tied] = who
        head[tied] = np.r_[True, keys[1:] != keys[:-1]]
        rank[who] = np.maximum.accumulate(np.where(head[tied], tied, 0))
        length *= 2
    return order, rank


def _segments(min_len: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                row, start, n, anchor, content = text_segments(*arrays.text_bytes(part.column("text")), min_len)
                keys = part.column("row_key").to_numpy(zero_copy_only=False)[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(start), pa.array(n), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    names=["row_key", "start", "n", "anchor", "content"])
    return run


def _cut(min_len: int):
    """Texts of the asked segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                asked = pc.list_flatten(part.column("asked"))
                row = pc.list_parent_indices(part.column("asked")).to_pylist()
                texts = [t.as_buffer().to_pybytes() for t in part.column("text")]
                start, n = asked.field("start").to_pylist(), asked.field("n")
                cut = [texts[r][s : s + k + min_len - 1] for r, s, k in zip(row, start, n.to_pylist())]
                yield pa.RecordBatch.from_arrays([asked.field("anchor"), asked.field("content"), n, pa.array(cut, pa.binary())],
                                                 names=["anchor", "content", "n", "text"])
    return run


def _cut_starts(min_len: int):
    """One row for each start of the asked segments, keyed by a hash of the stretch that begins there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cut in _cut(min_len)(batches):
            n = cut.column("n").to_numpy()
            data, offsets = arrays.text_bytes(cut.column("text"))
            shift = np.arange(n.sum()) - np.repeat(np.r_[0, np.cumsum(n)[:-1]], n)
            begin = np.repeat(offsets[:-1], n) + shift
            key = arrays.Hasher(data)(begin, begin + min_len).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.repeat(cut.column("content").to_numpy(), n)), pa.array(shift)],
                                             names=["stretch", "content", "shift"])
    return run


def _sort_anchors(min_len: int):
    """Repeated runs of starts inside segments, from texts that arrive in the order of their anchors."""
    def flush(held: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(held)
        n = table.column("n").to_numpy()
        texts = table.column("text").to_pylist()
        data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
        found = repeated_starts(data, min_len) if len(data) > min_len else np.zeros(len(data), bool)
        begin = np.r_[0, np.cumsum([len(t) + 1 for t in texts])[:-1]]
        inside = np.zeros(len(data) + 1, np.int8)
        inside[begin] += 1
        inside[begin + n] -= 1
        edges = np.diff(np.r_[0, (found & (np.cumsum(inside[:-1]) > 0)).astype(np.int8), 0])
        low, high = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
        which = np.searchsorted(begin, low, side="right") - 1
        return pa.RecordBatch.from_arrays([pa.array(table.column("content").to_numpy()[which]), pa.array(low - begin[which]), pa.array(high - low)],
                                          names=["content", "shift", "run"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in arrays.runs(batches, "anchor"):
            held.append(group)
            size += group.column("text").nbytes
            if size >= SORT_BYTES:
                yield flush(held)
                held, size = [], 0
        if held:
            yield flush(held)
    return run


def _strip(min_len: int):
    names, types = ["id", "n_bytes", "n_removed", "n_spans", "kept"], [pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text", 8 * arrays.SLICE_BYTES):
                out = []
                for text, marks in zip(part.column("text"), part.column("marks")):
                    data = text.as_buffer().to_pybytes() if text.is_valid else b""
                    at, kept, spans = 0, [], 0
                    for start, count in sorted((m["start"], m["run"]) for m in marks.as_py() or []):
                        if start > at or not spans:
                            spans += 1
                            kept.append(data[at:start])
                        at = max(at, start + count + min_len - 1)
                    rest = b"".join([*kept, data[at:]])
                    out.append((len(data), len(data) - len(rest), spans, rest))
                yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(c, t) for c, t in zip(zip(*out), types))], names=names)
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_len: int = 200) -> DataFrame:
    """Cut every byte that lies in a stretch of `min_len` bytes starting more than once in the corpus.

    Stretches are judged on the input: all copies go, the first one too, and
    overlapping ones count. Returns id_col, n_bytes, n_removed, n_spans
    (maximal removed runs) and `kept` (binary, the remaining bytes). A null text
    is empty. Rows that repeat an id are texts of their own. Segments meet by
    64-bit hashes.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = rows.select("id", "text", F.xxhash64("id", "text").alias("row_key"))
    segments = rows.where(F.length("text") >= min_len).select("row_key", "text").mapInArrow(_segments(min_len), SEGMENT)
    anchors = (segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("times"), F.min("content").alias("least"), F.max("content").alias("most"))
               .where("times > 1").select("anchor", (F.col("least") != F.col("most")).alias("mixed")))
    shared = segments.join(anchors, "anchor").checkpoint()

    contents = shared.groupBy("content").agg(
        F.count(F.lit(1)).alias("times"), F.max("mixed").alias("mixed"), F.min(F.struct("row_key", "start", "n", "anchor")).alias("one"))
    whole = contents.where("times > 1").select("content", F.lit(0).cast("long").alias("shift"), F.col("one.n").alias("run"))
    mixed = contents.where("mixed").select("content", "one.*")
    crowded = mixed.groupBy("anchor").count().where(F.col("count") > ANCHOR_SEGMENTS).select("anchor")

    def cut(asked: DataFrame, how, schema: str) -> DataFrame:
        by_row = asked.groupBy("row_key").agg(F.collect_list(F.struct("start", "n", "anchor", "content")).alias("asked"))
        return rows.join(by_row, "row_key").select("text", "asked").mapInArrow(how(min_len), schema)

    edges = (cut(mixed.join(crowded, "anchor", "left_anti"), _cut, "anchor long, content long, n long, text binary")
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sort_anchors(min_len), "content long, shift long, run long"))
    starts = cut(mixed.join(crowded, "anchor"), _cut_starts, "stretch long, content long, shift long")
    again = starts.groupBy("stretch").count().where(F.col("count") > 1).select("stretch")
    single = starts.join(again, "stretch").select("content", "shift", F.lit(1).cast("long").alias("run"))

    marks = (shared.select("row_key", "start", "content").join(whole.unionByName(edges).unionByName(single), "content")
             .groupBy("row_key").agg(F.collect_set(F.struct((F.col("start") + F.col("shift")).alias("start"), "run")).alias("marks")))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return (rows.join(marks, "row_key", "left").select("id", "text", "marks")
            .mapInArrow(_strip(min_len), schema).withColumnRenamed("id", id_col))
