"""Hand-worked cases and laws on small rows built here. All ids, names and
log rows below are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from encore.functions.indexing import dense_index
from encore.functions.lists import pack, ranked_lists, unpack
from encore.operators import catalog, features as fx, ranking, scoring, trips

D = dt.date(2026, 11, 30)


def test_follow_age_decay_and_recency(spark):
    df = spark.createDataFrame([(0,), (9,), (99,), (None,)], "time_dist long")
    got = [r[0] for r in df.select(F.round(scoring.follow_age_decay(), 8)).collect()]
    assert got == [1.0, 0.5, 0.33333333, 1.0]
    ages = spark.createDataFrame([(1, 4), (2, 9), (3, 27)], "creatorid long, age long")
    rec = {r.creatorid: round(r.u_score, 8) for r in scoring.creator_recency(ages).collect()}
    assert rec == {1: 1.0, 2: 0.33333333, 3: 0.25}


def _lists(spark, rows):
    return spark.createDataFrame(rows, "userid long, pos int, friendid long")


def _order(df):
    return [r.friendid for r in df.orderBy("pos").collect()]


def test_demote_seen_head(spark):
    a, b, c, d = 1, 2, 3, 4
    lst = _lists(spark, [(7, 1, a), (7, 2, b), (7, 3, c), (7, 4, d)])
    seen = spark.createDataFrame([(7, a), (7, c)], "userid long, friendid long")
    assert _order(ranking.demote_seen_head(lst, seen)) == [b, c, d, a]
    seen2 = spark.createDataFrame([(7, a), (7, b)], "userid long, friendid long")
    assert _order(ranking.demote_seen_head(lst, seen2)) == [c, d, a, b]
    short = _lists(spark, [(8, 1, a), (8, 2, b)])
    assert _order(ranking.demote_seen_head(short, spark.createDataFrame([(8, a)], "userid long, friendid long"))) == [a, b]


def test_rerank_by_ctr(spark):
    a, b, c, d = 1, 2, 3, 4
    lst = _lists(spark, [(7, 1, a), (7, 2, b), (7, 3, c), (7, 4, d)])
    counts = spark.createDataFrame([(7, a, 20, 1), (7, c, 10, 5)], "userid long, friendid long, impress long, click long")
    assert _order(ranking.rerank_by_ctr(lst, counts)) == [c, b, d]


def test_insert_at_second_place(spark):
    lst = _lists(spark, [(7, 1, 1), (7, 2, 2), (8, 1, 1)])
    promoted = spark.createDataFrame([(99,)], "friendid long")
    out = ranking.insert_at(lst, promoted)
    assert _order(out.where("userid = 7")) == [1, 99, 2]
    assert _order(out.where("userid = 8")) == [1]


def test_searched_song_parsing(spark):
    # Search payloads made up for the test, one of them truncated on purpose.
    log = spark.createDataFrame([
        ("5", '{"q":{"song":{"31":{"id":31}}}}'), ("5", '{"q":{"video":{"31":{"id":31}}}}'),
        ("5", '{"q":{"song":{"7":{"id":7}}}}'), ("guest", '{"q":{"song":{"31":{"id":31}}}}'),
        ("6", '{"q":{"song":{"44":'), ("6", '{"q":{"song":{"45":{"name":"a\tb"}}}}'), ("0", "{}"),
    ], "userid string, songinfo string")
    assert [tuple(r) for r in catalog.searched_songs(log).collect()] == [(5, 31)]


def test_calendar_features(spark):
    df = spark.createDataFrame([("2024-01-07 18:30:00 UTC",)], "t string").select(
        F.try_to_timestamp("t", F.lit("yyyy-MM-dd HH:mm:ss z")).alias("ts"))
    r = df.select(*trips.calendar(F.col("ts"))).first()
    assert (r.hour_passed, r.am_pm, r.day_week, r.week_month, r.week_year) == (1, 1, 1, 2, 2)


def test_distance_of_one_degree(spark):
    df = spark.createDataFrame([(40.0, -74.0, 41.0, -74.0)], "a double, b double, c double, d double")
    assert round(df.select(trips.distance_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0], 4) == 111.1896
    assert round(df.select(trips.distance_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"), 1.515)).first()[0], 4) == 146.2894
    same = spark.createDataFrame([(40.7, -74.0, 40.7, -74.0)], "a double, b double, c double, d double")
    assert same.select(trips.distance_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0] == 0.0


def test_smoothed_ctr_and_magnitude(spark):
    df = spark.createDataFrame([(0, 0), (1000, 300)], "imp long, clk long")
    assert [round(r[0], 6) for r in df.select(fx.smoothed(F.col("clk"), F.col("imp"), *fx.CTR_PRIOR)).collect()] == [0.1, 0.2]
    mags = spark.createDataFrame([(v,) for v in (0, 9, 10, 99999, 100000, -1)], "x long")
    assert [r[0] for r in mags.select(fx.magnitude_slot(F.col("x"))).collect()] == [0, 0, 1, 4, 4, 4]


def test_language_preferences(spark):
    df = spark.createDataFrame([("7:0.6,96:0.1",), (None,), ("7:0.2,x,7:0.9, 16 :0.5",)], "s string")
    got = [list(r[0]) for r in df.select(fx.music_language_vector(F.col("s"))).collect()]
    assert got == [[0.6, 0.0, 0.0, 0.0, 0.0], [0.0, 0.0, 0.0, 0.0, 1.0], [0.9, 0.0, 0.5, 0.0, 0.0]]
    remap = spark.createDataFrame([("7:0.6,5:0.2,8:0.1,junk",), (None,), ("5:1",)], "s string")
    assert [r[0] for r in remap.select(F.coalesce(fx.remap_language_keys(F.col("s")), F.lit("null"))).collect()] == [
        "1:0.6,4:0.1", "null", "null"]


def test_viewer_segment_vector(spark):
    df = spark.createDataFrame([(9,), (None,), (1,)], "gender int").withColumn(
        "segments", F.array(F.struct(F.lit("gender").alias("segment"), F.lit(1).alias("slot"),
                                     F.lit(900).cast("long").alias("impressions"), F.lit(200).cast("long").alias("clicks"))))
    got = [[round(x, 6) for x in r[0]] for r in df.select(
        fx.viewer_segment_vector(F.col("segments"), "gender", fx.gender_slot(F.col("gender")), 3)).collect()]
    assert got == [[0.1, 0.0, 0.0], [0.0, 0.0, 0.0], [0.0, round(300 / 1900, 6), 0.0]]


def test_dense_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(9)
    idx = dense_index(df, [F.col("k")]).collect()
    assert sorted(r.idx for r in idx) == list(range(5000))
    assert all(a.k < b.k for a, b in zip(sorted(idx, key=lambda r: r.idx), sorted(idx, key=lambda r: r.idx)[1:]))


def test_unpack_then_pack_round_trip(spark):
    packed = spark.createDataFrame([("1", "follow_rank", "3,1,2", D), ("2", "follow_rank", "9", D)],
                                   "owner_id string, list_kind string, payload string, ds date")
    rows = unpack(packed).select(F.col("owner_id").cast("long").alias("userid"), "pos", "item_id")
    back = {r.userid: r.payload for r in pack(rows, "userid", "pos", F.col("item_id")).collect()}
    assert back == {1: "3,1,2", 2: "9"}


def test_ranked_lists_keep_first_position_and_latest_list(spark):
    # Packed lists made up for the test, with malformed entries on purpose.
    packed = spark.createDataFrame([
        ("1", "follow_rank", "5,abc,6,5,,7", D), ("1", "follow_rank", "8", D - dt.timedelta(days=1)),
        ("2", "follow_rank", None, D), ("2", "follow_rank", "4", D - dt.timedelta(days=1)),
    ], "owner_id string, list_kind string, payload string, ds date")
    got = sorted(tuple(r) for r in ranked_lists(packed).collect())
    assert got == [(1, 1, 5), (1, 2, 6), (1, 3, 7)]


def test_standardize_uses_sample_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "score double")
    got = sorted(r.n_score for r in scoring.standardize(df, "score").collect())
    assert got == [-1.0, 0.0, 1.0]
    assert math.isclose(sum(got), 0.0)


@pytest.mark.parametrize("parts", [1, 5])
def test_seeded_sample_ignores_partitioning(spark, parts):
    df = spark.range(0, 300).select((F.col("id") % 3).alias("t"), F.col("id").alias("e")).repartition(parts)
    got = sorted(tuple(r) for r in ranking.seeded_sample(df, ["t"], ["e"], 10).collect())
    base = sorted(tuple(r) for r in ranking.seeded_sample(df.repartition(3), ["t"], ["e"], 10).collect())
    assert got == base and len(got) == 30


def test_pair_engagement_and_one_hot(spark):
    engagers = spark.createDataFrame([(1, 5, 4), (2, 5, 5), (3, 6, 1)], "eventid long, userid long, n long")
    posts = spark.createDataFrame([(1, 9), (2, 9), (3, 8)], "eventid long, creatorid long")
    got = {(r.userid, r.friendid): round(r.c_score, 8) for r in scoring.pair_engagement(engagers, posts).collect()}
    assert got == {(5, 9): 2.0, (6, 8): round(1 + math.log10(2), 8)}
    df = spark.createDataFrame([(1,), (4,), (7,), (None,)], "x int")
    assert [list(r[0]) for r in df.select(fx.encode_one_hot(F.col("x"), [1, 2, 3, 4])).collect()] == [
        [1.0, 0.0, 0.0, 0.0, 0.0], [0.0, 0.0, 0.0, 1.0, 0.0], [0.0, 0.0, 0.0, 0.0, 1.0], [0.0] * 5]
