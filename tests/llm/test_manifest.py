"""The distributed tree against one built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from encore.llm import manifest


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a list of nodes, and what stands before and after the way from each to the root."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for k, j in enumerate(at):
            paths[k].append(("".join(runs[j // 3][: j % 3]), "".join(runs[j // 3][j % 3 + 1 :])))
        nodes, at = [h("".join(r)) for r in runs], [j // 3 for j in at]
    return nodes[0], paths


def check(spark, rows: list[tuple], block_levels: int = 8) -> None:
    """Every third row's hash has changed."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, s or ""))
    trees = {s: plain([h(str(r)) for r in rows if r[0] == s]) for s in sources}
    root, tops = plain([trees[s][0] for s in sources])
    want = {(h(str(r)), trees[r[0]][0], root, tuple(trees[r[0]][1][k] + tops[sources.index(r[0])])) for s in sources for k, r in enumerate(r for r in rows if r[0] == s)}
    given = [(s, i, h(str((s, i))), h("changed") if i % 3 == 0 else None) for s, i in rows]
    made = manifest.build_manifest(spark.createDataFrame(given, "source string, id long, leaf string, claimed string").repartition(5), block_levels).collect()
    assert {(r.leaf, r.subroot, r.root, tuple(zip(r.before, r.after))) for r in made} == want and len(made) == len(rows)
    assert all((r.folded_root == root) == (r.id % 3 > 0) for r in made)


def test_proofs_of_many_superblocks(spark):
    """Superblocks of nine leaves, so that five outer levels are needed."""
    check(spark, [("hot", i) for i in range(700)] + [("é", i) for i in range(10)] + [(None, 4), ("a", 5), ("b", 1), ("b", 2)], 2)


def test_one_row_and_no_row(spark):
    check(spark, [("only", 7)])
    check(spark, [("two", 3), ("two", 4)])
    empty = spark.createDataFrame([], "source string, id long, leaf string, claimed string")
    assert manifest.build_manifest(empty).collect() == []


@pytest.mark.parametrize("values,text", [((12, None, "né"), "2:12-3:né"), ((None, "", "a"), "-0:1:a")])
def test_leaf_hash(spark, values, text):
    columns = [F.lit(v) for v in values]
    assert spark.range(1).select(manifest.leaf_hash(columns).alias("x")).first().x == h(text)
