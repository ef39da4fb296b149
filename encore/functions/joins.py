"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is dealt over several tasks, one for each so many rows.
HOT_KEY_ROWS = 1_000_000
# Rows a dimension may have and still be shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the side is small: the check reads
    at most max_rows + 1 rows. A larger side is returned unhinted, so Spark
    plans a shuffle join (and adaptive execution may still broadcast it)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def salted_join(rows: DataFrame, side: DataFrame, key: str, spread: list[str], how: str = "inner",
                hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Join `rows`, in which a few keys may hold most rows, with `side`, which has few rows per key.

    A plain join sends all rows of a key to one task. Here a key with more than
    `hot_rows` rows is cut into parts by a hash of the columns `spread`, and its rows of
    `side` are copied to each part. All other keys have one part. The list of
    hot keys has at most rows / `hot_rows` entries, so it is broadcast; `how` is "inner" or "left".
    """
    parts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows).select(
        key, F.ceil(F.col("_n") / hot_rows).cast("int").alias("_parts"))
    dealt = rows.join(F.broadcast(parts), key, "left").withColumn(
        "_part", F.coalesce(F.pmod(F.xxhash64(*spread), F.col("_parts")).cast("int"), F.lit(0))).drop("_parts")
    copied = side.join(F.broadcast(parts), key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
    return dealt.join(copied, [key, "_part"], how).drop("_part")
