"""Sketched user counts, learned neighbours, estimators and editorial links on made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from encore.operators import embeddings, reports


def test_sketches_are_exact_for_few_clickers_among_many_users(spark):
    rows = spark.range(90_000).select(
        F.col("id").alias("userid"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("alg"), (F.col("id") % 3).alias("ds"),
        F.when(F.col("id") % 300 == 0, "click").otherwise("impress").alias("action"))
    sketches = reports.daily_user_sketches(rows.union(rows))
    got = {r.alg: r for r in reports.uv_ctr_report_approx(sketches).collect()}
    assert (got["a"].users, got["a"].click_users, got["b"].users, got["b"].click_users) == (45_000, 300, 45_000, 0)
    assert got[None].click_users == 300 and abs(got[None].users - 90_000) < 0.02 * 90_000
    plan = sketches._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(alg" in plan and "hashpartitioning(userid" not in plan
    assert reports.uv_ctr_report_approx(reports.daily_user_sketches(rows.limit(0))).collect() == []


def test_accounts_of_the_same_sequences_are_neighbours(spark):
    """Two groups of 50 accounts, each followed by users of its own."""
    rng = random.Random(5)
    rows = [(u, k, 50 * (u % 2) + a) for u in range(10_000) for k, a in enumerate(rng.sample(range(50), 10), 1)]
    vectors = embeddings.account_vectors(spark.createDataFrame(rows, "userid long, seq_pos int, friendid long")).checkpoint()
    for block in (2_000, 30):
        got = embeddings.nearest_accounts(vectors, 20, block).collect()
        assert len(got) == 2_000 and all(-1 <= r.score <= 1 and r.userid != r.friendid for r in got)
        assert sum(r.userid // 50 == r.friendid // 50 for r in got) >= 1_800


def test_nearest_accounts_order(spark):
    """Exact order with ties, a zero vector and fewer accounts than asked for."""
    vectors = spark.createDataFrame([(3, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (9, [0.0, 0.0]), (4, [-1.0, 0.0])], "userid long, vector array<double>")
    got = {}
    for r in embeddings.nearest_accounts(vectors, 20, 2).orderBy("userid", "pos").collect():
        got.setdefault(r.userid, []).append((r.friendid, r.score))
    assert got[1] == [(2, 1), (3, 1), (9, 0), (4, -1)] and got[9] == [(1, 0), (2, 0), (3, 0), (4, 0)]
    assert embeddings.nearest_accounts(vectors.limit(0)).collect() == []
