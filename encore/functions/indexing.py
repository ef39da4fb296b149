"""Dense 0-based row indexes without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_index(df: DataFrame, order: list[Column], name: str = "idx") -> DataFrame:
    """Number rows 0..n-1 in a total `order` (callers end it with a unique
    tie-break).

    A global `row_number()` window would move every row into one task. Here
    the rows are range-partitioned by a distributed sort; each partition
    numbers its rows locally, and a table of one count per partition (bounded
    by the partition count, so safe to broadcast) supplies the offsets.
    The sorted rows are written once, as both steps must see the same partitions.
    """
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    ).checkpoint()
    per_part = sorted_df.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = per_part.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_first", "_off")
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_mid") - F.col("_first") + F.col("_off")).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_off")
    )
