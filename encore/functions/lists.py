"""Packed list snapshots <-> long-form rows.

A packed list is one text per owner: ids (or `id:score` pairs) joined by ','.
Jobs work on the long form `(owner, pos, item)` with an explicit 1-based `pos`
so that order survives shuffles; serving strings are built only at the edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.parse import after_colon, before_colon, decimal_int, number, trimmed_int


def latest_lists(packed: DataFrame, kind: str | None = None) -> DataFrame:
    """Per (owner_id, list_kind) the row with the greatest ds; among rows of
    that day, the greatest payload in text order. Selecting before exploding
    keeps the explode to one list per owner."""
    df = packed if kind is None else packed.where(F.col("list_kind") == kind)
    w = Window.partitionBy("owner_id", "list_kind").orderBy(
        F.col("ds").desc_nulls_last(), F.col("payload").desc_nulls_last()
    )
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def explode_entries(lists: DataFrame, keep=("owner_id", "list_kind", "ds")) -> DataFrame:
    """One row per ','-separated entry of each non-null payload; `pos` is the
    1-based index among all entries, empty and malformed ones included."""
    return (
        lists.where(F.col("payload").isNotNull())
        .select(*keep, F.posexplode(F.split("payload", ",")).alias("_p", "entry"))
        .withColumn("pos", (F.col("_p") + 1).cast("int"))
        .drop("_p")
    )


def entry_id(entry) -> Column:
    """Id of an `id` or `id:score` entry: what stands before the first ':' of the
    trimmed entry, as a decimal integer, else null (`12 :0.5` has no id)."""
    e = F.trim(F.col(entry) if isinstance(entry, str) else entry)
    return decimal_int(before_colon(e))


def entry_score(entry) -> Column:
    """Score of an `id:score` entry: the text after the first ':' as a number;
    null when missing or not numeric."""
    e = F.trim(F.col(entry) if isinstance(entry, str) else entry)
    return number(after_colon(e))


def unpack(lists: DataFrame, keep=("owner_id", "list_kind", "ds")) -> DataFrame:
    """Typed entries of packed lists, malformed ones flagged with ok = false."""
    return (
        explode_entries(lists, keep)
        .withColumn("item_id", entry_id("entry"))
        .withColumn("score", entry_score("entry"))
        .withColumn("ok", F.col("item_id").isNotNull())
    )


def first_occurrence(df: DataFrame, key: list[str], item: str, pos: str = "pos") -> DataFrame:
    """Keep the first position of an item repeated within one list."""
    w = Window.partitionBy(*key, item).orderBy(pos)
    return df.withColumn("_f", F.row_number().over(w)).where("_f = 1").drop("_f")


def renumber(df: DataFrame, key: list[str], order: list[Column], pos: str = "pos") -> DataFrame:
    """Dense 1-based positions within each list, in the given order."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w).cast("int"))


def owner_lists(packed: DataFrame, kind: str, owner: str = "userid") -> DataFrame:
    """Latest list of a kind per owner with a decimal owner id, in long form:
    (owner, pos, entry, item_id, score, ok)."""
    latest = latest_lists(packed, kind).withColumn(owner, trimmed_int("owner_id"))
    return unpack(latest.where(F.col(owner).isNotNull()), keep=(owner,)).select(
        owner, "pos", "entry", "item_id", "score", "ok"
    )


def ranked_lists(packed: DataFrame, kind: str = "follow_rank") -> DataFrame:
    """Ranked id lists as (userid, pos, friendid): the latest list per owner,
    valid entries only, a repeated id kept at its first position, positions
    renumbered 1..n."""
    rows = owner_lists(packed, kind).where("ok").select(
        "userid", F.col("pos").alias("src_pos"), F.col("item_id").alias("friendid")
    )
    rows = first_occurrence(rows, ["userid"], "friendid", "src_pos")
    return renumber(rows, ["userid"], [F.col("src_pos")]).select("userid", "pos", "friendid")


def pack(rows: DataFrame, key: str, pos: str, item: Column, limit: int | None = None,
         sep: str = ",") -> DataFrame:
    """(key, pos, item) rows -> one payload per key, items joined in pos order.
    `limit` bounds the list before it is gathered."""
    if limit is not None:
        rows = rows.where(F.col(pos) <= limit)
    gathered = rows.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(pos).alias("p"), item.cast("string").alias("v")))).alias("_l")
    )
    return gathered.select(key, F.array_join(F.transform("_l", lambda x: x["v"]), sep).alias("payload"))
