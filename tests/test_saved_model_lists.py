"""Lists ranked by saved models, experiment totals, and vectors over a given vocabulary."""

import math
import os
import tempfile

import pytest
from encore.operators import features as fx
from encore.plans import follow_model_jobs, log_reports, recall_jobs
from encore.plans.similarity_jobs import common_followers


@pytest.fixture(scope="module")
def home():
    return tempfile.mkdtemp(prefix="encore-lists-")


def _ranked_well(rows, tie):
    users = {}
    for r in rows:
        users.setdefault(r.userid, []).append(r)
    for listed in users.values():
        listed.sort(key=lambda r: r.pos)
        assert [r.pos for r in listed] == list(range(1, len(listed) + 1))
        keys = [(-r.score, r[tie]) for r in listed]
        assert keys == sorted(keys) and all(0 <= r.score <= 1 for r in listed)


def test_held_out_follows_are_predicted(spark, sf001, home):
    rows = follow_model_jobs.als_follow_model(spark, sf001, home).collect()
    pairs = recall_jobs.follow_training_sets(spark, sf001, f"{home}/pairs").collect()
    trained = [r for r in pairs if r.seq_pos % 10 != 3]
    users, accounts = {r.userid for r in trained}, {r.friendid for r in trained}
    want = {(r.userid, r.friendid) for r in pairs if r.seq_pos % 10 == 3 and r.userid in users and r.friendid in accounts}
    assert want and {(r.userid, r.friendid) for r in rows} == want and all(math.isfinite(r.prediction) for r in rows)


def test_experiment_groups_add_up(spark, sf001):
    rows = {r.grp: r.asDict() for r in recall_jobs.experiment_card_report(spark, sf001).collect()}
    everyone = rows.pop("all")
    for c in ("users", "dislike", "impress", "click_photo", "follow", "clickers", "followers"):
        assert everyone[c] == sum(r[c] for r in rows.values())
    feedback = log_reports.card_feedback_daily(spark, sf001).collect()
    assert everyone["users"] == len({r.userid for r in feedback})
    assert everyone["follow_share"] == len({r.userid for r in feedback if r.follow > 0}) / everyone["users"]


def test_blocks_do_not_change_common_followers(spark):
    pairs = spark.createDataFrame([(u, f) for u in range(6) for f in range(20) if (u * f) % 3 != 1], "userid long, friendid long")
    whole, cut = ({tuple(r) for r in common_followers(pairs, block).collect()} for block in (1000, 3))
    assert whole == cut and len(whole) == 190


def test_unknown_parent_takes_the_last_slot(spark):
    df = spark.createDataFrame([(["cat_1", "cat_2_1"], "cat_1_5:0.5,cat_2_1:0.25,cat_9:3,cat_1:NaN")], "v array<string>, t string")
    row = df.select(fx.hierarchy_weights(fx.weighted_entries(df.t), df.v).alias("h"), fx.category_weights(df.t, df.v).alias("p")).first()
    assert row.h == [0.5, 0.25, 0.25] and row.p == [0.0, 0.25]
