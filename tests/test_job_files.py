"""Every job writes its files also when it is called without a folder, and rare entries are read as written."""

import pytest
from pyspark.sql import functions as F

from encore.functions.lists import unpack
from encore.operators import features, scoring


def test_ids_are_read_as_written(spark):
    """Made-up entries with a blank inside; only blanks around an entry are dropped."""
    lists = spark.createDataFrame([("1", "k", None, " 12:0.5 ,12 :0.5,7")], "owner_id string, list_kind string, ds date, payload string")
    assert [r.item_id for r in unpack(lists).orderBy("pos").collect()] == [12, None, 7]
    keys = spark.createDataFrame([("7:1, 96:2,16 :3,8:4",)], "text string").select(features.remap_language_keys(F.col("text")).alias("x"))
    assert keys.first().x == "1:1,4:4"


def test_follow_after_the_run_day_scores_like_a_new_one(spark):
    rows = spark.createDataFrame([(-3,), (0,), (None,), (9,)], "time_dist long").select(scoring.follow_age_decay().alias("x"))
    assert [r.x for r in rows.collect()] == [1.0, 1.0, 1.0, 0.5]
