"""A Merkle tree over a table: one root for the whole, one proof for each row.

Rows are leaves. Every source has its own tree, and the sources' roots are the leaves
of a last one. Three neighbours have one parent. Leaves are cut into superblocks that share
a node eight levels up, so above them one node in 6,561 is left. These outer nodes are
hashed by Spark level by level; then each superblock is cogrouped with those that
its proofs need, and one pass builds its inner nodes, joins the proofs and checks every leaf.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.indexing import dense_index
from encore.functions.joins import broadcast_if_small

FAN, BLOCK_LEVELS = 3, 8
#: Tables of up to so many sources or outer nodes are sent to every task; larger ones have a part for each so many.
NODES = 100_000


def leaf_hash(values: list[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; a null is `-`."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(nodes: str) -> str:
    return hashlib.sha256(nodes.encode()).hexdigest()


def _levels(n: int) -> int:
    """Levels between `n` nodes and their only root."""
    levels = 0
    while FAN**levels < n:
        levels += 1
    return levels


def _inner(nodes: list[str], count: int) -> list[list[str]]:
    """`nodes` and up to `count` levels above them."""
    levels = [nodes]
    for _ in range(count):
        nodes = [_parent("".join(nodes[i : i + FAN])) for i in range(0, len(nodes), FAN)]
        levels.append(nodes)
    return levels


def _block_root(leaves: pd.DataFrame) -> pd.DataFrame:
    first = leaves.iloc[0]
    top = _inner(leaves.sort_values("place").leaf.tolist(), first.inner)[-1][0]
    return pd.DataFrame({"tree": [first.tree], "block": [first.block], "node": [top]})


def _prove(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of a superblock's leaves, and the root that each one's `claimed` hash leads to."""
    leaves, top = leaves.sort_values("place"), outer.iloc[0]
    levels = _inner(leaves.leaf.tolist(), leaves.inner.iloc[0])[:-1]
    sides = [[("".join(level[j - j % FAN : j]), "".join(level[j + 1 : j - j % FAN + FAN])) for j in range(len(level))] for level in levels]
    above, befores, afters, folded = list(zip(top.before, top.after)), [], [], []
    for i, node in enumerate(leaves.claimed):
        path = [side[i // FAN**k] for k, side in enumerate(sides)] + above
        for before, after in path:
            node = _parent(before + node + after)
        befores.append([before for before, _ in path])
        afters.append([after for _, after in path])
        folded.append(node)
    return pd.DataFrame({"id": leaves.id, "leaf": leaves.leaf, "subroot": top.subroot, "root": top.root, "before": befores, "after": afters, "folded_root": folded})


def _outer_nodes(blocks: DataFrame, count: int, trees: int, most_blocks: int) -> DataFrame:
    """(tree, block, subroot, root, before, after): what stands beside the way from each superblock's root to the last root.

    `blocks` are `count` superblock roots (tree, block, blocks, node) of `trees` trees with up to `most_blocks` each.
    """
    none, parts = F.array().cast("array<string>"), 1 + count // NODES
    small = F.broadcast if count <= NODES else lambda nodes: nodes
    blocks = blocks.checkpoint().coalesce(parts)
    ways = blocks.select("tree", "block", F.col("tree").alias("at_tree"), F.col("block").alias("at"), none.alias("before"), none.alias("after"))
    nodes = blocks.select(F.col("tree").alias("at_tree"), F.col("block").alias("place"), F.col("blocks").alias("width"), "node")

    def climb(ways: DataFrame, nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
        for _ in range(levels):
            up = F.floor(F.col("place") / FAN)
            run = F.sort_array(F.collect_list(F.struct("place", "node"))).node
            runs = nodes.groupBy("at_tree", up.alias("parent"), "width").agg(run.alias("run")).coalesce(parts).checkpoint()
            one, many = F.col("at") % FAN, F.col("width") > 1  # a tree with one node left waits for the others
            before, after = (F.array(F.array_join(part, "")) for part in (F.slice("run", F.lit(1), one), F.slice("run", one + 2, F.lit(FAN))))
            ways = ways.withColumn("parent", F.floor(F.col("at") / FAN)).join(small(runs), ["at_tree", "parent"]).select(
                "tree", "block", "at_tree", F.col("parent").alias("at"),
                F.when(many, F.concat("before", before)).otherwise(F.col("before")).alias("before"),
                F.when(many, F.concat("after", after)).otherwise(F.col("after")).alias("after"))
            joined = F.array_join("run", "")
            nodes = runs.select("at_tree", F.col("parent").alias("place"), F.ceil(F.col("width") / FAN).alias("width"),
                                F.when(many, F.sha2(joined, 256)).otherwise(joined).alias("node"))
        return ways, nodes

    ways, subroots = climb(ways, nodes, _levels(most_blocks))
    last = F.lit(-1).cast("long")
    top = subroots.select(last.alias("at_tree"), F.col("at_tree").alias("place"), F.lit(trees).cast("long").alias("width"), "node")
    ways, root = climb(ways.withColumn("at", F.col("at_tree")).withColumn("at_tree", last), top, _levels(trees))
    found = root.first()
    subroots = subroots.select(F.col("at_tree").alias("tree"), F.col("node").alias("subroot"))
    return ways.join(small(subroots), "tree").select("tree", "block", "subroot", F.lit(found and found.node).cast("string").alias("root"), "before", "after")


def build_manifest(rows: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """(id, leaf, subroot, root, before, after, folded_root) for each row (source, id, leaf, claimed).

    `leaf` is the row's hash, and `claimed` the one to be checked, a null one being the same. Leaves stand
    by id within their source and sources by name, nulls first; equal ids stand by hash. Hashing a node between
    before[k] and after[k], for each k, leads from the leaf to the root; `folded_root` is where this leads from `claimed`.
    """
    rows = rows.select("source", "id", "leaf", F.coalesce("claimed", "leaf").alias("claimed"))
    numbered = dense_index(rows, [F.asc_nulls_first("source"), F.asc_nulls_first("id"), F.asc("leaf"), F.asc("claimed")], "number")
    sizes = numbered.groupBy("source").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = dense_index(sizes, [F.asc("first")], "tree").withColumnRenamed("source", "tree_source").checkpoint()
    place, block = F.col("number") - F.col("first"), FAN**block_levels
    blocks = F.ceil(F.col("size") / block)
    counts = trees.agg(F.coalesce(F.sum(blocks), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.max(blocks), F.lit(0))).first()
    inner = F.size(F.filter(F.array(*[F.lit(FAN**k) for k in range(block_levels)]), lambda n: n < F.col("size")))
    leaves = numbered.join(broadcast_if_small(trees, NODES), F.col("source").eqNullSafe(F.col("tree_source"))).select(
        "tree", F.floor(place / block).alias("block"), place.alias("place"), inner.alias("inner"), "id", "leaf", "claimed")
    roots = leaves.select("tree", "block", "place", "inner", "leaf").groupBy("tree", "block").applyInPandas(_block_root, "tree long, block long, node string")
    outer = _outer_nodes(roots.join(broadcast_if_small(trees, NODES), "tree").select("tree", "block", blocks.alias("blocks"), "node"), *counts)
    return leaves.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        _prove, f"id {rows.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, before array<string>, after array<string>, folded_root string")
