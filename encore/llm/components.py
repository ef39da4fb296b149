"""Connected components of a graph given as edges, computed by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in `edges` (a, b): component is the smallest id that edges lead to.

    Each round takes the smallest label among the neighbours and then the
    label of that label, so long chains shorten quickly. Labels are written to
    the shared checkpoint folder after each round. An empty graph has no rows.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("label")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.id == near.a).select("id", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        after = (lower.join(jump, "label", "left")
                 .select("id", "was", F.least("label", F.coalesce("next", "label")).alias("label")).checkpoint())
        if after.where("label != was").isEmpty():
            return after.select("id", F.col("label").alias("component"))
        labels = after.select("id", "label")
