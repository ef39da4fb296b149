"""Jobs with one account that a third of all follows lead to: same results, and no task with far more rows than others."""

import statistics

import pytest
from pyspark.sql import functions as F

from encore.functions.joins import salted_join
from encore.plans import affinity, recall_jobs
from encore.plans.defaults import RUN_DAY
from encore.sources.tables import Tables


def same_rows(one, other) -> bool:
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty() and not one.isEmpty()


@pytest.fixture()
def plain_shuffles(spark):
    """Neither broadcast joins nor partitions merged or split at run time, so that the plan itself is seen."""
    names = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {n: spark.conf.get(n) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_is_dealt_over_tasks(spark, plain_shuffles, how):
    edges = spark.range(60_000).select(F.col("id").alias("userid"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 4000).alias("friendid"))
    side = spark.createDataFrame([(k, kind) for k in range(0, 4000, 2) for kind in "ab"] + [(7, "c")], "friendid long, kind string")
    joined = salted_join(edges, side, "friendid", ["userid"], how, hot_rows=500)
    assert same_rows(joined, edges.join(side, "friendid", how).select(joined.columns))
    tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert max(tasks) < 5 * statistics.median(tasks)


def test_jobs_give_the_same_rows_with_hot_accounts(spark, sf001):
    t = Tables(spark, sf001)
    assert same_rows(affinity.edge_base(t, RUN_DAY, hot_rows=50), affinity.edge_base(t, RUN_DAY))
    assert same_rows(recall_jobs.follow_channel(t, RUN_DAY, hot_rows=50), recall_jobs.follow_channel(t, RUN_DAY))
