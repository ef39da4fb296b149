"""Creator recall: whom should a user follow next, and why?

Two channels produce (user, creator, reason) rows: creators behind the songs a
user prefers, and accounts similar to the verified accounts a user follows.
Both drop official accounts and creators whose cards the user saw recently;
the merge drops creators already followed and gathers every reason per pair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.joins import HOT_KEY_ROWS
from encore.functions.lists import owner_lists
from encore.functions.parse import trimmed_int
from encore.functions.ranking import rank_within
from encore.operators import catalog, logs, recall
from encore.plans import catalog_jobs, list_jobs, log_reports
from encore.plans.defaults import RUN_DAY
from encore.sources.sinks import write_serving_text, write_snapshot, write_tsv
from encore.sources.tables import Tables
from encore.sources.workspace import job_output
from encore.functions.lists import pack


def ab_groups(spark: SparkSession, data_dir: str, out_dir: str | None = None, salt: str = "recall") -> DataFrame:
    """Stable experiment group per user: 'c' (80%) or 't' (20%)."""
    return Tables(spark, data_dir).accounts.select("userid", recall.assign_group(F.col("userid"), salt).alias("grp"))


def fatigue_exposures(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      run_day: dt.date = RUN_DAY, salt: str = "recall") -> DataFrame:
    """Creator cards to suppress: seen in the last 7 days (control) or 30
    days (treatment). Writes a dated suppression table."""
    out = recall.fatigue_pairs(logs.card_feedback(Tables(spark, data_dir).action_log), run_day, salt)
    out, home = job_output(out, "fatigue_exposures", data_dir, out_dir)
    write_snapshot(out.withColumn("ds", F.lit(run_day)), f"{home}/fatigue", ["ds"])
    return out


def experiment_card_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, salt: str = "recall") -> DataFrame:
    """Reactions to recommended creator cards per experiment group, and in row 'all' over everyone."""
    counts = ["dislike", "impress", "click_photo", "follow"]
    users = logs.card_feedback(Tables(spark, data_dir).action_log).groupBy("userid").agg(*[F.sum(c).alias(c) for c in counts])
    totals = ["users", *counts, "clickers", "followers"]
    groups = users.groupBy(recall.assign_group(F.col("userid"), salt).alias("grp")).agg(
        F.count(F.lit(1)).alias("users"), *[F.sum(c).alias(c) for c in counts],
        F.count_if(F.col("click_photo") > 0).alias("clickers"), F.count_if(F.col("follow") > 0).alias("followers"))
    everyone = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals]).select(F.lit("all").alias("grp"), *totals)
    return groups.union(everyone).select("grp", *totals, F.try_divide("clickers", "users").alias("click_share"),
                                         F.try_divide("followers", "users").alias("follow_share"))


def top_neighbours(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 20) -> DataFrame:
    """Each account's 20 most similar accounts from the collaborative-filtering lists."""
    return recall.top_neighbours(Tables(spark, data_dir).packed_lists, "cf1", "cf1", k)


def neighbours(t: Tables, k: int = 20) -> DataFrame:
    return recall.merge_neighbours(
        recall.top_neighbours(t.packed_lists, "cf1", "cf1", k),
        recall.top_neighbours(t.packed_lists, "deepwalk", "deepwalk", k),
    )


def merge_neighbours(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 20) -> DataFrame:
    """Collaborative-filtering and graph-embedding neighbours per account."""
    return neighbours(Tables(spark, data_dir), k)


def _official(t: Tables) -> DataFrame:
    return t.accounts.where(F.col("official")).select(F.col("userid").alias("creatorid"))


def song_channel(t: Tables, run_day: dt.date, max_songs: int = 200, blocked=()) -> DataFrame:
    prefs = owner_lists(t.packed_lists, "song_pref").where(F.col("pos") <= max_songs).select(
        "userid", trimmed_int("entry").alias("songid")).where("songid is not null")
    creators = catalog.song_creators(t.song_artists, t.artists).select("songid", "creatorid")
    rows = prefs.join(creators, "songid").select("userid", "creatorid", F.col("songid").alias("reasonid"))
    if blocked:
        rows = rows.where(~F.col("creatorid").isin(list(blocked)))
    fatigue = recall.recent_feedback_pairs(logs.card_feedback(t.action_log), run_day)
    rows = rows.join(_official(t), "creatorid", "left_anti").join(fatigue, ["userid", "creatorid"], "left_anti")
    return rows.distinct().select("userid", "creatorid", "reasonid", F.lit("s").alias("rtype"), F.lit("v1").alias("alg"))


def followed_alike(t: Tables, run_day: dt.date, k: int = 20, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """(userid, creatorid, reasons): neighbours of the verified accounts that each user follows, each pair once,
    with the set of (reasonid, alg) that lead to it. The neighbour lists are cut down to verified
    owners and recommendable creators before the follows meet them."""
    verified = t.accounts.where(F.col("verified")).select(F.col("userid").alias("friendid"))
    follows = t.follow_edges.where(F.col("friendid").isNotNull()).select("userid", "friendid")
    nb = neighbours(t, k).select(F.col("userid").alias("friendid"), F.col("friendid").alias("creatorid"), "alg")
    nb = nb.join(verified, "friendid", "left_semi").join(_official(t), "creatorid", "left_anti")
    fatigue = recall.recent_feedback_pairs(logs.card_feedback(t.action_log), run_day)
    return recall.neighbours_of_followed(follows, nb, fatigue, hot_rows)


def follow_channel(t: Tables, run_day: dt.date, k: int = 20, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Neighbours of the verified accounts that each user follows, one row per reason."""
    return followed_alike(t, run_day, k, hot_rows).select("userid", "creatorid", F.inline("reasons")).select(
        "userid", "creatorid", "reasonid", F.lit("u").alias("rtype"), "alg")


def song_recall(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                run_day: dt.date = RUN_DAY, blocked=()) -> DataFrame:
    """Accounts of artists behind the user's preferred songs (reason: the song).
    Writes recall channel partition type=song."""
    out = song_channel(Tables(spark, data_dir), run_day, blocked=blocked)
    out, home = job_output(out, "song_recall", data_dir, out_dir)
    write_snapshot(out.withColumn("type", F.lit("song")), f"{home}/recall", ["type"])
    return out


def follow_recall(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  run_day: dt.date = RUN_DAY) -> DataFrame:
    """Accounts similar to the verified accounts a user follows (reason: the
    followed account). Writes recall channel partition type=follow."""
    out = follow_channel(Tables(spark, data_dir), run_day)
    out, home = job_output(out, "follow_recall", data_dir, out_dir)
    write_snapshot(out.withColumn("type", F.lit("follow")), f"{home}/recall", ["type"])
    return out


def creator_recall_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         run_day: dt.date = RUN_DAY) -> DataFrame:
    """Union of the song and follow channels, every reason gathered per user
    and candidate creator. Each channel is also written as its own partition,
    then the merged table and serving text `creator:reasonId-type-alg&...` per user."""
    t = Tables(spark, data_dir)
    channels = [song_recall(spark, data_dir, out_dir, run_day), follow_recall(spark, data_dir, out_dir, run_day)]
    merged = recall.merge_recall(channels, t.follow_edges.where(F.col("friendid").isNotNull()))
    # One stored list per user serves the table and the text.
    lists = merged.groupBy("userid").agg(F.sort_array(F.collect_list(F.struct("creatorid", "reasons"))).alias("_l"))
    lists, home = job_output(lists, "creator_recall_merge", data_dir, out_dir)
    merged = lists.select("userid", F.inline("_l"))
    write_snapshot(merged, f"{home}/recall_merged")
    entry = F.transform("_l", lambda x: F.concat(x["creatorid"].cast("string"), F.lit(":"), recall.reasons_text(x["reasons"])))
    write_serving_text(lists, "userid", F.array_join(entry, ","), f"{home}/recall_text")
    return merged


def recall_post_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     run_day: dt.date = RUN_DAY, k: int = 50) -> DataFrame:
    """Each user's k newest unseen posts of the follow-recall creators. Users
    without impression history keep all their candidates. Writes serving text
    `eventid_0_0,...` per user."""
    t = Tables(spark, data_dir)
    pairs = followed_alike(t, run_day).select("userid", "creatorid")
    posts = t.post_pool.select(F.col("eventId").alias("eventid"), F.col("creatorId").alias("creatorid"),
                               F.col("createTime").alias("createtime"))
    seen = t.feed_log.where(F.col("action") == "eventimpress").select(
        F.col("user_id").alias("userid"), F.col("evt_id").alias("eventid")).distinct()
    out = recall.newest_unseen_posts(pairs, posts, seen, k)
    out, home = job_output(out, "recall_post_feed", data_dir, out_dir)
    write_serving_text(pack(out, "userid", "pos", F.concat(F.col("eventid").cast("string"), F.lit("_0_0"))),
                       "userid", "payload", f"{home}/recall_posts/ds={run_day.isoformat()}")
    return out


def verified_follows(t: Tables, blocked=()) -> DataFrame:
    """(userid, friendid, first_ms): each follow of a verified account once, at its first time."""
    verified = t.accounts.where(F.col("verified")).select(F.col("userid").alias("friendid"))
    follows = t.follow_edges.where(F.col("friendid").isNotNull())
    if blocked:
        follows = follows.where(~F.col("friendid").isin(list(blocked)))
    return follows.groupBy("userid", "friendid").agg(F.min("createtime").alias("first_ms")).join(verified, "friendid", "left_semi")


def follow_training_sets(spark: SparkSession, data_dir: str, out_dir: str | None = None, blocked=()) -> DataFrame:
    """Follows of verified accounts as implicit ratings, with each pair's
    place in the user's follow sequence. Writes ratings as TSV and one
    comma-joined account sequence per user."""
    pairs = verified_follows(Tables(spark, data_dir), blocked)
    out = rank_within(pairs, "userid", "first_ms", [F.col("friendid")], descending=False, pos="seq_pos").select(
        "userid", "friendid", F.lit(1.0).alias("rating"), "seq_pos")
    out, home = job_output(out, "follow_training_sets", data_dir, out_dir)
    write_tsv(out, ["userid", "friendid", "rating"], f"{home}/ratings")
    write_serving_text(pack(out, "userid", "seq_pos", F.col("friendid")), "userid", "payload",
                       f"{home}/sequences", gzip=False)
    return out


def _top_neighbours_sql(kind: str, k: int = 20) -> str:
    return """
WITH r AS (SELECT owner AS userid, item_id AS friendid, score FROM (""" + list_jobs.LATEST_ENTRIES_SQL + f""")
           WHERE list_kind = '{kind}' AND owner IS NOT NULL AND item_id IS NOT NULL AND score IS NOT NULL
             AND item_id <> owner),
b AS (SELECT userid, friendid, max(score) AS score FROM r GROUP BY ALL)
SELECT userid, CAST(pos AS INTEGER) AS pos, friendid, score, '{kind}' AS alg FROM (
  SELECT *, row_number() OVER (PARTITION BY userid ORDER BY score DESC, friendid) AS pos FROM b)
WHERE pos <= {k}
"""


# Top-20 collaborative-filtering neighbours, stated in SQL.
TOP_NEIGHBOURS_SQL = _top_neighbours_sql("cf1")

# Both neighbour sources stacked, stated in SQL.
MERGE_NEIGHBOURS_SQL = ("SELECT userid, alg, pos, friendid, score FROM (" + _top_neighbours_sql("cf1")
                        + ") UNION ALL SELECT userid, alg, pos, friendid, score FROM ("
                        + _top_neighbours_sql("deepwalk") + ")")

_FATIGUE_7D_SQL = """SELECT DISTINCT userid, TRY_CAST(puid AS BIGINT) AS creatorid FROM (""" + \
    log_reports.CARD_FEEDBACK_SQL + """) WHERE ds BETWEEN DATE '2026-11-24' AND DATE '2026-11-30'
    AND regexp_full_match(puid, '[0-9]+') AND TRY_CAST(puid AS BIGINT) IS NOT NULL"""

# Song channel of creator recall, stated in SQL.
SONG_RECALL_SQL = """
WITH prefs AS (SELECT owner AS userid, item_id AS songid FROM (""" + list_jobs.LATEST_ENTRIES_SQL + """)
               WHERE list_kind = 'song_pref' AND pos <= 200 AND owner IS NOT NULL AND item_id IS NOT NULL),
sc AS (""" + catalog_jobs.SONG_CREATOR_DIM_SQL + """)
SELECT DISTINCT p.userid, sc.creatorid, p.songid AS reasonid, 's' AS rtype, 'v1' AS alg
FROM prefs p JOIN sc USING (songid)
WHERE sc.creatorid NOT IN (SELECT userid FROM accounts WHERE official)
  AND NOT EXISTS (SELECT 1 FROM (""" + _FATIGUE_7D_SQL + """) f WHERE f.userid = p.userid AND f.creatorid = sc.creatorid)
"""

# Follow channel of creator recall, stated in SQL.
FOLLOW_RECALL_SQL = """
WITH vf AS (SELECT DISTINCT userid, friendid FROM follow_edges
            WHERE friendid IN (SELECT userid FROM accounts WHERE verified)),
nb AS (""" + MERGE_NEIGHBOURS_SQL + """)
SELECT DISTINCT vf.userid, nb.friendid AS creatorid, vf.friendid AS reasonid, 'u' AS rtype, nb.alg
FROM vf JOIN nb ON nb.userid = vf.friendid
WHERE nb.friendid <> vf.userid
  AND nb.friendid NOT IN (SELECT userid FROM accounts WHERE official)
  AND NOT EXISTS (SELECT 1 FROM follow_edges e WHERE e.userid = vf.userid AND e.friendid = nb.friendid)
  AND NOT EXISTS (SELECT 1 FROM (""" + _FATIGUE_7D_SQL + """) f WHERE f.userid = vf.userid AND f.creatorid = nb.friendid)
"""

# Verified-follow ratings with follow-sequence positions, stated in SQL.
FOLLOW_TRAINING_SETS_SQL = """
WITH p AS (SELECT userid, friendid, min(createtime) AS t FROM follow_edges
           WHERE friendid IN (SELECT userid FROM accounts WHERE verified) GROUP BY ALL)
SELECT userid, friendid, CAST(1.0 AS DOUBLE) AS rating,
       CAST(row_number() OVER (PARTITION BY userid ORDER BY t ASC NULLS LAST, friendid) AS INTEGER) AS seq_pos FROM p
"""

# Merged creator recall with every reason per pair, stated in SQL.
CREATOR_RECALL_MERGE_SQL = """
WITH c AS (SELECT * FROM (""" + SONG_RECALL_SQL + """) UNION ALL SELECT * FROM (""" + FOLLOW_RECALL_SQL + """))
SELECT userid, creatorid,
       list({'reasonid': reasonid, 'rtype': rtype, 'alg': alg} ORDER BY rtype, reasonid, alg) AS reasons
FROM c WHERE NOT EXISTS (SELECT 1 FROM follow_edges f WHERE f.userid = c.userid AND f.friendid = c.creatorid)
GROUP BY userid, creatorid
"""

# First 50 unseen posts of the follow-recall creators, stated in SQL.
RECALL_POST_FEED_SQL = """
WITH pairs AS (SELECT DISTINCT userid, creatorid FROM (""" + FOLLOW_RECALL_SQL + """)),
seen AS (SELECT DISTINCT user_id AS userid, evt_id AS eventid FROM feed_log WHERE action = 'eventimpress'),
c AS (SELECT p.userid, po.eventId AS eventid, po.createTime AS t FROM pairs p JOIN post_pool po ON po.creatorId = p.creatorid
      WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.userid = p.userid AND s.eventid = po.eventId))
SELECT userid, CAST(pos AS INTEGER) AS pos, eventid FROM (
  SELECT *, row_number() OVER (PARTITION BY userid ORDER BY t DESC, eventid DESC) AS pos FROM c) WHERE pos <= 50
"""
