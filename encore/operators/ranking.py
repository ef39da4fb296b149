"""Ordering, cutting and editing ranked lists in long form (userid, pos, id)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.parse import unit_hash


def rank_per_user(scores: DataFrame, order: list[Column], key: str = "userid", k: int | None = None,
                  pos: str = "pos") -> DataFrame:
    """1-based `pos` per key in the given order (callers end `order` with an
    id tie-break). With `k`, the filter on row_number lets Spark limit each
    group on the map side before the shuffle, so a hot key ships only k rows
    per task."""
    w = Window.partitionBy(key).orderBy(*order)
    ranked = scores.withColumn(pos, F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col(pos) <= k)
    return ranked


def demote_seen_head(lists: DataFrame, seen: DataFrame, head: int = 2, min_len: int = 3,
                     item: str = "friendid") -> DataFrame:
    """In lists of `min_len` or more, entries among the first `head` that are in
    `seen` (userid, item) move to the end; both groups keep their order.

    Only the head rows meet the seen pairs. Per user, the moved head
    positions (at most `head`) and the list length are joined back, and
    every position is shifted arithmetically, so no task ever holds a whole
    list in a window.
    """
    seen_pairs = seen.select("userid", item).distinct().withColumn("_seen", F.lit(True))
    lens = lists.groupBy("userid").agg(F.count(F.lit(1)).alias("_len"))
    heads = lists.where(F.col("pos") <= head).join(seen_pairs, ["userid", item]).join(lens, "userid").where(
        F.col("_len") >= min_len)
    moved = heads.groupBy("userid").agg(F.sort_array(F.collect_list("pos")).alias("_m"), F.first("_len").alias("_len"))
    p = F.col("pos")
    m = F.col("_m")
    new_pos = (
        F.when(m.isNull(), p)
        .when(F.array_contains(m, p), F.col("_len") - F.size(m) + F.size(F.filter(m, lambda x: x <= p)))
        .otherwise(p - F.size(F.filter(m, lambda x: x < p)))
    )
    extra = [c for c in lists.columns if c not in ("userid", "pos", item)]
    return lists.join(moved, "userid", "left").select("userid", new_pos.cast("int").alias("pos"), item, *extra)


def ctr_scores(counts: DataFrame, prior: float = 0.1) -> DataFrame:
    """(userid, friendid, score): clicks / impressions, or the prior when the
    pair has no impressions."""
    summed = counts.groupBy("userid", "friendid").agg(
        F.sum("impress").alias("impress"), F.sum("click").alias("click")
    )
    return summed.select(
        "userid", "friendid",
        F.when(F.col("impress") > 0, F.col("click") / F.col("impress")).otherwise(F.lit(prior)).alias("score"),
    )


def rerank_by_ctr(lists: DataFrame, counts: DataFrame, prior: float = 0.1, floor: float = 0.05) -> DataFrame:
    """Re-rank the lists of users that have counts: score desc, ties by old
    position; entries scoring at or below `floor` drop. Users without counts
    are not output."""
    scores = ctr_scores(counts, prior)
    touched = counts.select("userid").distinct()
    rows = lists.join(touched, "userid", "left_semi").join(scores, ["userid", "friendid"], "left").withColumn(
        "score", F.coalesce("score", F.lit(prior))
    ).where(F.col("score") > floor)
    return rank_per_user(rows, [F.col("score").desc(), F.col("pos")], pos="new_pos").select(
        "userid", F.col("new_pos").alias("pos"), "friendid", "score"
    )


def insert_at(lists: DataFrame, promoted: DataFrame, slot: int = 2, item: str = "friendid") -> DataFrame:
    """Insert the one promoted id (a one-row frame) at `slot` in every list long
    enough to have that slot; later entries shift by one."""
    shifted = lists.withColumn("pos", F.when(F.col("pos") >= slot, F.col("pos") + 1).otherwise(F.col("pos")))
    inserted = lists.where(F.col("pos") == slot).select("userid").crossJoin(F.broadcast(promoted.select(item))).select(
        "userid", F.lit(slot).alias("pos"), item
    )
    return shifted.select("userid", F.col("pos").cast("int"), item).unionByName(
        inserted.select("userid", F.col("pos").cast("int"), item)
    )


def skip_head(entries: DataFrame, length: str, divisor: int | None = None, n: int | None = None,
              pos: str = "pos") -> DataFrame:
    """Drop the first len div divisor entries (or the first n)."""
    if divisor is not None:
        return entries.where(F.col(pos) > F.floor(F.col(length) / divisor))
    return entries.where(F.col(pos) > n)


def seeded_sample(df: DataFrame, by: list[str], key: list[str], n: int, seed: int = 7) -> DataFrame:
    """At most n rows per group, chosen by a seeded hash of the row key, so the
    choice does not depend on partitioning."""
    w = Window.partitionBy(*by).orderBy(unit_hash(*key, seed=seed), *key)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
