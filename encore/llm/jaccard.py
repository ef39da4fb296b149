"""Link documents whose sets of word n-grams have a high Jaccard similarity, and group them.

Two sets that reach the threshold share one of the first few of their n-grams
in any common order ("prefix"). With rare n-grams first, a prefix n-gram is
seldom shared by chance. Documents that share one are sent to a common
bundle, named after the smallest document with that n-gram, and each bundle
stores its sets in a prefix tree and looks for links in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.joins import broadcast_if_small
from encore.llm import arrays
from encore.llm.components import components

#: Document frequencies are kept by hash slot: the table has a fixed size at any corpus size.
SLOTS = 1 << 20
CHUNK = 1 << 14
#: Sets in one prefix tree; a larger bundle is split into blocks, and each pair of blocks meets once.
BUNDLE_SETS = 1_000
#: A bundle with more sets is searched before the others.
CROWD_SETS = 100
#: Bytes of each hash that sets carry along: two unrelated sets of 10,000 n-grams share one by chance once in three million pairs.
GRAM_BYTES = 6
#: A table of wanted sets with more rows is joined by a shuffle of the texts.
WANTED_ROWS = 200_000
WORD_TABLE = arrays.byte_table(arrays.WHITE_SPACE)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's n-grams; a text of 1 to n - 1 words is one n-gram."""
    words, offsets = arrays.words(*arrays.text_bytes(texts), WORD_TABLE)
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        grams = arrays.mix(grams ^ words[k : k + len(grams)]) + np.uint64(k)
    for a, b in zip(offsets, offsets[1:]):
        if b - a >= n:
            yield np.unique(grams[a : b - n + 1])
        elif b > a:
            short = np.uint64(b - a)
            for w in words[a:b]:
                short = arrays.mix(np.array([short ^ w]))[0]
            yield np.array([short])
        else:
            yield np.zeros(0, np.uint64)


def _count_slots(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), n))
                counts += np.bincount((np.concatenate(sets) >> np.uint64(44)).astype(np.int64), minlength=SLOTS)
        yield from _chunks(dict(enumerate(counts.astype(np.int32).reshape(-1, CHUNK))))
    return run


def _chunks(held: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array([c.astype(np.int64).tobytes() for c in held.values()], pa.binary())],
                                         names=["chunk", "counts"])


def _add_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
            held[chunk] = held.get(chunk, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield from _chunks(held)


def slot_order(texts: DataFrame, n: int) -> np.ndarray:
    """A byte for each hash slot that grows with how many documents use it (1 MB in all)."""
    schema = "chunk int, counts binary"
    sums = texts.mapInArrow(_count_slots(n), schema).repartition(SLOTS // CHUNK, "chunk").mapInArrow(_add_slots, schema)
    counts = np.zeros((SLOTS // CHUNK, CHUNK), np.int64)
    for row in sums.toLocalIterator():
        counts[row.chunk] = np.frombuffer(row.counts, np.int64)
    return np.minimum(255, 6 * np.log2(1 + counts.ravel())).astype(np.uint8)


def shared_at_least(size):
    """How many n-grams of their prefixes a pair must share, by the size of the smaller set.

    A prefix is longer by as many, less one. Sets that meet others by chance in one or two
    n-grams are then told from near copies before they travel.
    """
    return 1 + size // 100 if isinstance(size, int) else 1 + F.floor(size / 100)


def _prefixes(n: int, percent: int, order):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = order.value
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                sizes, whole, firsts = [], [], []
                for grams in shingle_sets(part.column("text"), n):
                    size = len(grams)
                    sizes.append(size)
                    whole.append(int(arrays.mix(np.array([np.bitwise_xor.reduce(arrays.mix(grams)) + np.uint64(size)])).view(np.int64)[0]) if size else None)
                    by_rank = np.argsort(ranks[(grams >> np.uint64(44)).astype(np.int64)], kind="stable")
                    firsts.append(grams[by_rank[: size - (percent * size + 99) // 100 + shared_at_least(size)]].view(np.int64) if size else [])
                yield pa.RecordBatch.from_arrays(
                    [part.column("row_key"), part.column("text_key"), pa.array(sizes, pa.int64()), pa.array(whole, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))],
                    names=["row_key", "text_key", "n_shingles", "whole", "prefix"])
    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                sets = [s.view(np.uint8).reshape(-1, 8)[:, -GRAM_BYTES:].tobytes() for s in shingle_sets(part.column("text"), n)]
                yield pa.RecordBatch.from_arrays([part.column("whole"), part.column("bundles"), pa.array(sets, pa.binary())], names=["whole", "bundles", "grams"])
    return run


class PrefixTree:
    """Sets stored as paths from a common root, frequent members first, so that similar sets share most of a path.

    A node is a run of members without a fork. It knows which sets lie below
    it (a range, as paths are sorted) and their smallest and largest size.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        members, local, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(members), np.int64)
        rank[np.lexsort((members, -times))] = np.arange(len(members))
        ends = np.cumsum([len(s) for s in sets])
        paths = [np.sort(p) for p in np.split(rank[local], ends[:-1])]
        self.order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
        self.paths = [paths[i] for i in self.order]
        self.sizes = np.array([len(p) for p in self.paths])
        self.width = len(members)

    def _shared(self, a: int, b: int) -> int:
        x, y = self.paths[a], self.paths[b]
        k = min(len(x), len(y))
        parted = np.flatnonzero(x[:k] != y[:k])
        return int(parted[0]) if len(parted) else k

    def _fork(self) -> tuple[list[tuple], list[tuple[int, int]]]:
        """Nodes (first set, end, from depth, to depth, smallest, largest size) and the span of each one's children.

        The children of a node follow one another. Node 0 is the root.
        """
        nodes, children, done = [(0, len(self.paths), 0, 0, 1, self.width)], [], 0
        while done < len(nodes):
            a, b, _, depth, _, _ = nodes[done]
            done, below = done + 1, len(nodes)
            if b - a == 1 and len(self.paths[a]) == depth:
                children.append((below, below))
                continue
            while a < b and len(self.paths[a]) == depth:  # a set that ends here
                nodes.append((a, a + 1, depth, depth, depth, depth))
                a += 1
            heads = np.array([self.paths[i][depth] for i in range(a, b)])
            cuts = [0, *(np.flatnonzero(heads[1:] != heads[:-1]) + 1), b - a] if a < b else []
            for x, y in zip(cuts, cuts[1:]):
                sizes = self.sizes[a + x : a + y]
                nodes.append((a + x, a + y, depth, self._shared(a + x, a + y - 1), int(sizes.min()), int(sizes.max())))
            children.append((below, len(nodes)))
        return nodes, children

    def links(self, percent: int) -> Iterator[tuple[int, int]]:
        """Pairs of sets at the threshold that together connect all sets which links connect.

        A set goes down the tree level by level with the overlap so far. It leaves a
        branch when even all remaining members could not reach the threshold, or when
        everything below is connected to it already.
        """
        nodes, children = self._fork()
        first, end, above, depth, least, most = np.array(nodes).T
        child, last_child = np.array(children).T
        members = np.concatenate([self.paths[f][a:d] for f, _, a, d, _, _ in nodes])
        begin = np.cumsum(depth - above) - (depth - above)
        deepest = np.where(depth > above, members[np.minimum(begin + depth - above, len(members)) - 1], -1)
        group = np.arange(len(self.paths))
        held = np.zeros(self.width, np.int64)
        for q, path in enumerate(self.paths):
            same = np.r_[0, np.cumsum(group == group[q])]
            held[path] = 1
            at, overlap, passed = np.array([0]), np.array([0]), np.array([0])
            while len(at):
                left = np.maximum(first[at], q + 1)
                open_ = (end[at] > left) & (same[end[at]] - same[np.minimum(left, end[at])] < end[at] - left)
                at, overlap, passed = at[open_], overlap[open_], passed[open_]
                hits = np.r_[0, np.cumsum(held[members[_spans(begin[at], depth[at] - above[at])]])]
                ends = np.cumsum(depth[at] - above[at])
                overlap = overlap + hits[ends] - hits[ends - depth[at] + above[at]]
                passed = np.maximum(passed, np.searchsorted(path, deepest[at], side="right"))
                possible = overlap + np.minimum(len(path) - passed, most[at] - depth[at])
                hopeful = 100 * possible >= percent * (len(path) + np.maximum(least[at], possible) - possible)
                at, overlap, passed = at[hopeful], overlap[hopeful], passed[hopeful]
                count = last_child[at] - child[at]
                for group_found in np.unique(group[first[at[count == 0]]]):
                    if group_found != group[q]:
                        found = first[at[(count == 0)]]
                        yield self.order[q], self.order[found[group[found] == group_found][0]]
                        group[group == group_found] = group[q]
                at, overlap, passed = _spans(child[at], count), np.repeat(overlap, count), np.repeat(passed, count)
            held[path] = 0


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its length says."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _read_set(grams: pa.Scalar) -> np.ndarray:
    packed = np.frombuffer(grams.as_buffer(), np.uint8).reshape(-1, GRAM_BYTES)
    return np.pad(packed, ((0, 0), (0, 8 - GRAM_BYTES))).view(np.uint64).ravel()


def _once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rows that repeat the set and bundle of the row before."""
    last = None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("bundle", "whole")], 1)
        if len(keys):
            new = np.r_[last is None or (keys[0] != last).any(), (keys[1:] != keys[:-1]).any(1)]
            last = keys[-1]
            yield batch.filter(pa.array(new))


def _bundle_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.runs(_once(batches), "bundle"):
            whole = table.column("whole").to_numpy()
            if len(whole) < 2:
                continue
            found = list(PrefixTree([_read_set(grams) for grams in table.column("grams")]).links(percent))
            if found:
                a, b = (whole[list(side)] for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return run


def _search(rows: DataFrame, sets: DataFrame, placed: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) between sets that `placed` (whole, bundle) puts into a common bundle."""
    wanted = placed.groupBy("whole").agg(F.collect_list("bundle").alias("bundles")).join(sets.select("whole", "text_key"), "whole")
    return (rows.join(broadcast_if_small(wanted, WANTED_ROWS), "text_key").select("text", "whole", "bundles")
            .mapInArrow(_sets(n), "whole long, bundles array<long>, grams binary")
            .select("whole", "grams", F.explode("bundles").alias("bundle"))
            .repartition("bundle").sortWithinPartitions("bundle", "whole").mapInArrow(_bundle_links(percent), "a long, b long"))


def _unconnected(sent: DataFrame, known: DataFrame) -> DataFrame:
    """(whole, bundle) such that any two sets of a bundle in `sent` meet, unless `known` (id, component) connects them.

    A bundle's sets outside its largest component meet each other and that component.
    Both sides are cut into blocks, and each pair of blocks is a bundle of its own.
    """
    members = sent.join(known, sent.whole == known.id, "left").select("whole", "bundle", F.coalesce("component", "whole").alias("component"))
    parts = (members.groupBy("bundle", "component").agg(F.count("whole").alias("sets")).groupBy("bundle")
             .agg(F.max(F.struct("sets", "component")).alias("main"), F.sum("sets").alias("sets"), F.count("component").alias("parts")).where("parts > 1"))
    blocks = [F.ceil(2 * size / BUNDLE_SETS).cast("int").alias(name)
              for size, name in ((F.col("main.sets"), "inner"), (F.col("sets") - F.col("main.sets"), "outer"))]
    small = (F.col("sets") <= BUNDLE_SETS).alias("small")
    rows = members.join(parts.select("bundle", F.col("main.component").alias("main"), small, *blocks), "bundle")
    own = F.pmod(F.xxhash64("whole"), F.when(F.col("component") == F.col("main"), F.col("inner")).otherwise(F.col("outer"))).cast("int")
    rows = rows.withColumn("own", own)

    def each(blocks: str, name) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(blocks) - 1), name)

    within = each("outer", lambda k: F.xxhash64("bundle", F.lit(0), F.least("own", k), F.greatest("own", k)))
    to_main = each("inner", lambda k: F.xxhash64("bundle", F.lit(1), "own", k))
    to_others = each("outer", lambda k: F.xxhash64("bundle", F.lit(1), k, "own"))
    names = (F.when(F.col("small"), F.array("bundle")).when(F.col("component") == F.col("main"), to_others)
             .otherwise(F.concat(within, to_main)))
    return rows.select("whole", F.explode(names).alias("bundle"))


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by n-gram similarity: (id_col, n_shingles, component_id), one row per row of `docs`.

    Words are runs of non-white-space with A-Z in lower case. Two documents
    link when 100 * intersection >= percent * union of their n-gram sets;
    component_id is the smallest id, nulls aside, that links lead to. A document without
    words (or with a null text) has no n-grams and no links. Equal sets are
    compared once, however many documents have them. N-grams are 64-bit hashes.
    """
    rows = docs.select(F.col(id_col).alias("row_key"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("text_key"))
    order = docs.sparkSession.sparkContext.broadcast(slot_order(rows.select("text"), n))
    row_type = docs.schema[id_col].dataType.simpleString()
    signed = rows.mapInArrow(_prefixes(n, percent, order), f"row_key {row_type}, text_key long, n_shingles long, whole long, prefix array<long>").checkpoint()

    sets = signed.where("whole is not null").groupBy("whole").agg(F.min("row_key").alias("row_key"), F.min("text_key").alias("text_key"))
    grams = signed.where("whole is not null").dropDuplicates(["whole"]).select("whole", F.col("n_shingles").alias("size"), F.explode("prefix").alias("gram"))
    several = grams.groupBy("gram").agg(F.min("whole").alias("least"), F.max("whole").alias("most")).where("least != most").select("gram")
    # Sets that reach the threshold have sizes of the same or neighbouring bands.
    band = F.floor(F.log("size") / (1.000001 * math.log(100 / min(percent, 99.9))))
    met = grams.join(several, "gram").withColumn("band", band).checkpoint()
    beside = F.explode(F.array(*(F.col("band") + k for k in (-1, 0, 1)))).alias("band")
    company = (met.groupBy("gram", "band").count().select("gram", beside, "count")
               .groupBy("gram", "band").agg(F.sum("count").alias("sets")).where("sets > 1").select("gram", "band"))
    enough = F.count(F.lit(1)) >= shared_at_least(F.floor(F.first("size") * percent / 100))
    met = met.join(company, ["gram", "band"])
    likely = met.join(met.groupBy("whole").agg(enough.alias("enough")).where("enough").select("whole"), "whole").select("whole", "gram").checkpoint()
    bundles = likely.groupBy("gram").agg(F.min("whole").alias("bundle"), F.max("whole").alias("most")).where("bundle != most").select("gram", "bundle")
    sent = likely.join(bundles, "gram").select("whole", "bundle").distinct().checkpoint()

    # Large groups of near copies are linked within one bundle first. What that connects need not meet again elsewhere.
    crowds = sent.groupBy("bundle").agg(F.count("whole").alias("sets")).where(F.col("sets") > CROWD_SETS)
    home = sent.join(crowds, "bundle").groupBy("whole").agg(F.min(F.struct("bundle", "sets")).alias("home"))
    part = F.pmod(F.xxhash64("whole"), F.ceil(F.col("home.sets") / BUNDLE_SETS))
    first = _search(rows, sets, home.select("whole", F.xxhash64("home.bundle", part).alias("bundle")), n, percent).checkpoint()
    links = first.union(_search(rows, sets, _unconnected(sent, components(first)), n, percent))

    grouped = components(links).withColumnRenamed("id", "whole")
    classes = sets.select("whole", "row_key").join(grouped, "whole", "left").withColumn("component", F.coalesce("component", "whole"))
    smallest = classes.groupBy("component").agg(F.min("row_key").alias("component_id"))
    names = classes.join(smallest, "component").select("whole", "component_id")
    return (signed.join(names, "whole", "left")
            .select(F.col("row_key").alias(id_col), "n_shingles", F.coalesce("component_id", "row_key").alias("component_id")))
