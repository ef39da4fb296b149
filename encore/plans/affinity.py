"""Affinity ranking: in what order should a user see the accounts they follow?

The edge feature table joins the cleaned follow graph to source flags,
creator activity and windowed clicks. All that is known of a followee is first
put into one row, which the raw edges meet in a single join; then the edges are
aggregated per pair, and pair-keyed inputs join on that same partitioning. So
the edge table is shuffled twice however many inputs it meets. The edges of an
account that a large share of users follow are dealt over several tasks.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.joins import HOT_KEY_ROWS, salted_join
from encore.functions.lists import explode_entries
from encore.functions.parse import MS_PER_DAY, before_colon, positive_int, trimmed_int, whole_days
from encore.operators import catalog, engagement, graph, logs
from encore.operators.interactions import daily_interactions, interaction_windows
from encore.functions.ranking import rank_within
from encore.operators.ranking import demote_seen_head
from encore.operators.scoring import (
    PLACES, PRODUCTS, creator_recency, follow_age_decay, pair_engagement, relation_weight, standardize,
)
from encore.plans.defaults import RUN_DAY, as_of_for, epoch_ms, epoch_s
from encore.sources.sinks import (
    load_pipeline_model, materialize, path_exists, save_model, write_serving_text, write_snapshot,
)
from encore.sources.tables import Tables
from encore.plans import catalog_jobs, follow_ranking, graph_jobs
from encore.sources.workspace import job_dir, job_output
from encore.functions.lists import pack

FLAGS = ["from_phone", "from_search", "from_song", "from_artist", "from_star"]
COUNTS = ["cnt", "cnt4", "cnt7", "cnt15", "cnt31"]
FEATURES = ["time_dist"] + FLAGS + ["evt_size", "evt_dist"] + COUNTS
# Default creator activity of a followee with no engaged post.
NO_ACTIVITY_SIZE, NO_ACTIVITY_DIST = 0, 108


def _artist_flags(artists: DataFrame) -> DataFrame:
    return artists.groupBy(F.col("userid").alias("friendid")).agg(
        F.lit(1).alias("from_artist"), F.max(F.when(F.col("tag") == "star", 1).otherwise(0)).alias("from_star"))


def played_artist_pairs(packed: DataFrame, artists: DataFrame) -> DataFrame:
    """(userid, friendid): accounts of artists named in any of the user's
    long-term play lists (every day's list, not only the latest)."""
    lists = packed.where(F.col("list_kind") == "artist_play").withColumn("userid", trimmed_int("owner_id"))
    entries = explode_entries(lists.where(F.col("userid").isNotNull()), keep=("userid",)).select(
        "userid", positive_int(before_colon("entry")).alias("artistid")
    ).where(F.col("artistid").isNotNull())
    return entries.join(catalog.artist_account_map(artists), "artistid").select(
        "userid", F.col("creatorid").alias("friendid")).distinct()


def edge_base(t: Tables, run_day: dt.date, with_activity: bool = True, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Active-followee edges, one row per pair: createtime, time_dist, the
    followee-keyed flags and (optionally) creator activity, and from_phone."""
    as_of_ms, as_of_s = epoch_ms(as_of_for(run_day)), epoch_s(as_of_for(run_day))
    raw = t.follow_edges.where(F.col("friendid").isNotNull()).select("userid", "friendid", "createtime")
    followees = graph.active_accounts(t.accounts).distinct().withColumnRenamed("userid", "friendid").join(
        _artist_flags(t.artists), "friendid", "left")
    aggs = [F.min("createtime").alias("createtime"), F.max("from_artist").alias("from_artist"),
            F.max("from_star").alias("from_star")]
    if with_activity:
        eng = t.post_engagement
        activity = engagement.creator_activity(engagement.post_engagers(eng, as_of_s), eng, as_of_s).select(
            F.col("creatorid").alias("friendid"), F.col("size").alias("evt_size"), "evt_dist")
        followees = followees.join(activity, "friendid", "left")
        aggs += [F.max("evt_size").alias("evt_size"), F.max("evt_dist").alias("evt_dist")]
    edges = salted_join(raw, followees, "friendid", ["userid"], hot_rows=hot_rows).groupBy("userid", "friendid").agg(*aggs).withColumn(
        "time_dist", whole_days(F.lit(as_of_ms), F.col("createtime"), MS_PER_DAY))
    phone = graph.phone_contact_pairs(t.contacts).withColumn("from_phone", F.lit(1))
    return edges.join(phone, ["userid", "friendid"], "left")


def flagged_edges(t: Tables, run_day: dt.date, with_activity: bool = True) -> DataFrame:
    """`edge_base` with from_search and from_song; a flag that does not hold may be null."""
    search = catalog.searched_creators(t.search_log, t.song_artists, t.artists).select(
        "userid", "friendid").distinct().withColumn("from_search", F.lit(1))
    song = played_artist_pairs(t.packed_lists, t.artists).withColumn("from_song", F.lit(1))
    return edge_base(t, run_day, with_activity).join(search, ["userid", "friendid"], "left").join(
        song, ["userid", "friendid"], "left")


def edge_features(t: Tables, run_day: dt.date = RUN_DAY) -> DataFrame:
    """The 15-column per-edge feature table."""
    windows = interaction_windows(daily_interactions(t.feed_log), run_day)
    joined = flagged_edges(t, run_day).join(windows, ["userid", "friendid"], "left")
    return joined.select(
        "userid", "friendid", "time_dist",
        *[F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f) for f in FLAGS],
        F.coalesce("evt_size", F.lit(NO_ACTIVITY_SIZE)).cast("bigint").alias("evt_size"),
        F.coalesce("evt_dist", F.lit(NO_ACTIVITY_DIST)).cast("bigint").alias("evt_dist"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
    )


def affinity_edge_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           run_day: dt.date = RUN_DAY) -> DataFrame:
    """Per-edge features: follow age, source flags, creator activity and
    windowed clicks. Writes the table as Parquet."""
    out = edge_features(Tables(spark, data_dir), run_day)
    out, home = job_output(out, "affinity_edge_features", data_dir, out_dir)
    write_snapshot(out, f"{home}/edge_features")
    return out


def flag_coverage(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  run_day: dt.date = RUN_DAY) -> DataFrame:
    """Edges covered by each source flag, and the total (one row)."""
    feats = edge_features(Tables(spark, data_dir), run_day)
    return feats.agg(F.count(F.lit(1)).alias("total"),
                     *[F.sum(f).cast("bigint").alias(f) for f in FLAGS])


def interaction_score_log(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          run_day: dt.date = RUN_DAY) -> DataFrame:
    """1 + log10(clicks on the run day + 1) per pair clicked in the last 31 days."""
    w = interaction_windows(daily_interactions(Tables(spark, data_dir).feed_log), run_day)
    return w.select("userid", "friendid", "cnt", (F.lit(1.0) + F.log10(F.col("cnt") + F.lit(1))).alias("score"))


def rule_scores(t: Tables, run_day: dt.date = RUN_DAY, product: str = "atu",
                edges: DataFrame | None = None) -> DataFrame:
    """(userid, friendid, score, n_score): the rounded product of relation
    weight, follow-age decay and creator recency (or another product of
    PRODUCTS, adding pair engagement), standardised over all edges. `edges`
    may be the full edge feature table when a caller also scores it with the
    model, so both branches share one computation of it."""
    as_of_s = epoch_s(as_of_for(run_day))
    eng = t.post_engagement
    engagers = engagement.post_engagers(eng, as_of_s)
    posts = engagement.engaged_posts(engagers, eng, as_of_s)
    recency = creator_recency(posts).select(F.col("creatorid").alias("friendid"), "u_score")
    if edges is None:
        edges = edge_base(t, run_day, with_activity=False)
    edges = edges.select("userid", "friendid", "time_dist", F.coalesce("from_phone", F.lit(0)).alias("from_phone"),
                         "from_artist", "from_star").join(recency, "friendid", "left")
    if "c" in PRODUCTS[product]:
        edges = edges.join(pair_engagement(engagers, posts), ["userid", "friendid"], "left")
    factors = {
        "a": F.round(relation_weight(), PLACES),
        "t": F.round(follow_age_decay(), PLACES),
        "u": F.round(F.coalesce("u_score", F.lit(0.5)), PLACES),
        "c": F.round(F.coalesce("c_score", F.lit(1.0)), PLACES) if "c" in PRODUCTS[product] else F.lit(1.0),
    }
    score = F.lit(1.0)
    for f in PRODUCTS[product]:
        score = score * factors[f]
    scored = edges.select("userid", "friendid", F.round(score, PLACES).alias("score"))
    return standardize(scored, "score")


def rule_affinity_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          run_day: dt.date = RUN_DAY) -> DataFrame:
    """Followed accounts ranked by the standardised rule-based affinity score."""
    ranked = rank_within(rule_scores(Tables(spark, data_dir), run_day), "userid", "n_score", [F.col("friendid")])
    return ranked.select("userid", "friendid", "pos", "score", "n_score")


def _assembler(features=FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def _model_ready(feats: DataFrame) -> DataFrame:
    return feats.withColumn("time_dist", F.coalesce("time_dist", F.lit(0))).select(
        "userid", "friendid", *[F.col(c).cast("double").alias(c) for c in FEATURES])


def labelled_edges(t: Tables, run_day: dt.date = RUN_DAY) -> DataFrame:
    """Feature pairs also shown as feed avatars; label 1 when clicked at all."""
    clicks = logs.pair_click_counts(t.action_log).groupBy("userid", "friendid").agg(F.sum("click").alias("_clk"))
    return _model_ready(edge_features(t, run_day)).join(clicks, ["userid", "friendid"]).withColumn(
        "label", (F.col("_clk") > 0).cast("int")).drop("_clk")


def _evaluate_binary(pred: DataFrame) -> dict:
    scored = pred.select(F.col("label").cast("double").alias("label"), "rawPrediction")
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return {
        "areaUnderROC": ev.setMetricName("areaUnderROC").evaluate(scored),
        "areaUnderPR": ev.setMetricName("areaUnderPR").evaluate(scored),
    }


def write_report(spark: SparkSession, report: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite").text(path)


def affinity_model_train(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         run_day: dt.date = RUN_DAY, test_bucket: int = 3) -> DataFrame:
    """Fit the click model on labelled edges (test users: userid % 10 = 3),
    save it, and return the test pairs with their click probability. Also
    writes the areas under the ROC and precision-recall curves."""
    t = Tables(spark, data_dir)
    home = job_dir(spark, f"affinity_model/{run_day.isoformat()}", data_dir, out_dir)
    rows = materialize(labelled_edges(t, run_day), f"{home}/dataset")
    is_test = F.pmod(F.col("userid"), F.lit(10)) == test_bucket
    train, test = rows.where(~is_test), rows.where(is_test)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.01)
    model = Pipeline(stages=[_assembler(), lr]).fit(train)
    save_model(model, f"{home}/model")
    pred = model.transform(test)
    write_report(spark, _evaluate_binary(pred), f"{home}/report")
    return pred.select("userid", "friendid", F.col("label").cast("int"),
                       vector_to_array("probability")[1].alias("probability"))


def _affinity_model(spark: SparkSession, data_dir: str, out_dir: str | None, run_day: dt.date):
    home = job_dir(spark, f"affinity_model/{run_day.isoformat()}", data_dir, out_dir)
    if not path_exists(spark, f"{home}/model"):
        affinity_model_train(spark, data_dir, out_dir, run_day)
    return load_pipeline_model(f"{home}/model")


def model_scores(spark: SparkSession, data_dir: str, out_dir: str | None, run_day: dt.date,
                 feats: DataFrame | None = None) -> DataFrame:
    model = _affinity_model(spark, data_dir, out_dir, run_day)
    feats = _model_ready(edge_features(Tables(spark, data_dir), run_day) if feats is None else feats)
    return model.transform(feats).select("userid", "friendid", vector_to_array("probability")[1].alias("score"))


def affinity_model_rank(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        run_day: dt.date = RUN_DAY) -> DataFrame:
    """Score every followed account with the saved model, rank per user,
    demote accounts already seen today from the head, and write gzip serving
    text."""
    t = Tables(spark, data_dir)
    ranked = rank_within(model_scores(spark, data_dir, out_dir, run_day), "userid", "score", [F.col("friendid")])
    seen = logs.pair_click_counts(t.action_log).where(F.col("ds") == F.lit(run_day)).select("userid", "friendid")
    out = demote_seen_head(ranked.select("userid", "pos", "friendid", "score"), seen)
    out, home = job_output(out, "affinity_model_rank", data_dir, out_dir)
    write_serving_text(pack(out, "userid", "pos", F.col("friendid")), "userid", "payload",
                       f"{home}/model_rank/ds={run_day.isoformat()}")
    return out.select("userid", "pos", "friendid", "score")


def blended_affinity_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             run_day: dt.date = RUN_DAY) -> DataFrame:
    """Rule n_score plus the model probability where the pair has one, ranked
    per user."""
    t = Tables(spark, data_dir)
    feats = edge_features(t, run_day)
    rule = rule_scores(t, run_day, edges=feats)
    prob = model_scores(spark, data_dir, out_dir, run_day, feats).withColumnRenamed("score", "prob")
    blended = rule.join(prob, ["userid", "friendid"], "left").withColumn(
        "blend", F.col("n_score") + F.coalesce("prob", F.lit(0.0)))
    return rank_within(blended, "userid", "blend", [F.col("friendid")]).select("userid", "friendid", "pos", "blend")


# Per-edge feature table at run day 2026-11-30, stated in SQL.
AFFINITY_EDGE_FEATURES_SQL = """
WITH e AS (SELECT userid, friendid, min(createtime) AS createtime FROM follow_edges
           WHERE friendid IS NOT NULL
             AND friendid IN (SELECT userid FROM accounts WHERE event_count > 0 AND status = 0) GROUP BY ALL),
phone AS (""" + graph_jobs.PHONE_CONTACT_PAIRS_SQL + """),
srch AS (SELECT DISTINCT userid, friendid FROM (""" + catalog_jobs.SEARCHED_CREATORS_SQL + """)),
pl AS (SELECT TRY_CAST(trim(owner_id) AS BIGINT) AS userid, unnest(string_split(payload, ',')) AS entry
       FROM packed_lists WHERE list_kind = 'artist_play' AND payload IS NOT NULL
         AND regexp_full_match(trim(owner_id), '[0-9]+')),
song AS (SELECT DISTINCT pl.userid, a.userid AS friendid FROM pl JOIN artists a
         ON a.artistid = TRY_CAST(trim(split_part(pl.entry, ':', 1)) AS BIGINT)
         WHERE regexp_full_match(trim(split_part(pl.entry, ':', 1)), '[0-9]+')
           AND TRY_CAST(trim(split_part(pl.entry, ':', 1)) AS BIGINT) > 0),
act AS (""" + catalog_jobs.CREATOR_ACTIVITY_SQL + """),
w AS (""" + follow_ranking.INTERACTION_WINDOWS_SQL + """)
SELECT e.userid, e.friendid, CAST(floor((1796083200000 - e.createtime) / 86400000) AS BIGINT) AS time_dist,
  CASE WHEN phone.userid IS NULL THEN 0 ELSE 1 END AS from_phone,
  CASE WHEN srch.userid IS NULL THEN 0 ELSE 1 END AS from_search,
  CASE WHEN song.userid IS NULL THEN 0 ELSE 1 END AS from_song,
  CASE WHEN e.friendid IN (SELECT userid FROM artists) THEN 1 ELSE 0 END AS from_artist,
  CASE WHEN e.friendid IN (SELECT userid FROM artists WHERE tag = 'star') THEN 1 ELSE 0 END AS from_star,
  coalesce(act.size, 0) AS evt_size, coalesce(act.evt_dist, 108) AS evt_dist,
  coalesce(w.cnt, 0) AS cnt, coalesce(w.cnt4, 0) AS cnt4, coalesce(w.cnt7, 0) AS cnt7,
  coalesce(w.cnt15, 0) AS cnt15, coalesce(w.cnt31, 0) AS cnt31
FROM e
LEFT JOIN phone ON phone.userid = e.userid AND phone.friendid = e.friendid
LEFT JOIN srch ON srch.userid = e.userid AND srch.friendid = e.friendid
LEFT JOIN song ON song.userid = e.userid AND song.friendid = e.friendid
LEFT JOIN act ON act.creatorid = e.friendid
LEFT JOIN w ON w.userid = e.userid AND w.friendid = e.friendid
"""

# Flag coverage of the edge table, stated in SQL.
FLAG_COVERAGE_SQL = ("SELECT count(*) AS total, " + ", ".join(
    f"CAST(sum({c}) AS BIGINT) AS {c}" for c in ["from_phone", "from_search", "from_song", "from_artist", "from_star"])
                     + " "
                     "FROM (" + AFFINITY_EDGE_FEATURES_SQL + ")")

# Rule-based affinity ranking, stated in SQL.
RULE_AFFINITY_RANKING_SQL = """
WITH f AS (""" + AFFINITY_EDGE_FEATURES_SQL + """),
posts AS (SELECT p.eventId AS eventid, TRY_CAST(trim(p.creatorId) AS BIGINT) AS creatorid,
                 CAST(floor((1796083200 - p.createTime) / 86400) AS BIGINT) AS age
          FROM post_engagement p WHERE regexp_full_match(trim(p.creatorId), '[0-9]+')
            AND p.eventId IN (SELECT eventid FROM (""" + catalog_jobs.POST_ENGAGERS_SQL + """))),
u AS (SELECT creatorid, max(CASE WHEN age <= 4 THEN 1.0 ELSE 1.0 / (1.0 + ln(age) / ln(3)) END) AS u FROM posts
      GROUP BY creatorid),
s AS (SELECT f.userid, f.friendid,
        round(round(CASE WHEN from_phone = 1 OR from_artist = 1 THEN 3.0 WHEN from_star = 1 THEN 2.0 ELSE 1.0 END, 8)
        * round(CASE WHEN time_dist IS NULL THEN 1.0 ELSE 1.0 / (1.0 + log10(time_dist + 1)) END, 8)
        * round(coalesce(u.u, 0.5), 8), 8) AS score
      FROM f LEFT JOIN u ON u.creatorid = f.friendid),
n AS (SELECT *, round((score - avg(score) OVER ()) / stddev_samp(score) OVER (), 8) AS n_score FROM s)
SELECT userid, friendid, CAST(row_number() OVER (PARTITION BY userid ORDER BY n_score DESC, friendid) AS INTEGER) AS pos,
       score, n_score FROM n
"""

# One-day logarithmic interaction score, stated in SQL.
INTERACTION_SCORE_LOG_SQL = """
SELECT userid, friendid, cnt, 1 + log10(cnt + 1) AS score FROM (""" + follow_ranking.INTERACTION_WINDOWS_SQL + ")"
