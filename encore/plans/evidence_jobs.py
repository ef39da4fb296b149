"""How a user may know an account: contacts, friends elsewhere, searches and music."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import catalog, graph
from encore.plans import affinity, catalog_jobs, follow_model_jobs, log_reports
from encore.plans.defaults import RUN_DAY
from encore.sources.sinks import write_snapshot
from encore.sources.tables import Tables
from encore.sources.workspace import job_output

SOURCES = ["from_phone", "from_outside", "from_search", "from_song", "from_artist", "from_star"]


def edge_source_flags(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_day: dt.date = RUN_DAY) -> DataFrame:
    """The sources from which a user may know each active account they follow, as 0/1 flags.

    By pair: phone contacts, friends on an outside network, searched songs and played artists. By
    followed account: artist and star. Writes the table as Parquet.
    """
    t = Tables(spark, data_dir)
    outside = graph.outside_friend_pairs(t.outside_friends).withColumn("from_outside", F.lit(1))
    edges = affinity.flagged_edges(t, run_day, with_activity=False).join(outside, ["userid", "friendid"], "left")
    flags = edges.select("userid", "friendid", *[F.coalesce(f, F.lit(0)).cast("int").alias(f) for f in SOURCES])
    out, home = job_output(flags, "edge_source_flags", data_dir, out_dir)
    write_snapshot(out, f"{home}/source_flags")
    return out


def card_evidence_flags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether a user searched for, or keeps as a file, a song by each creator whose card they were shown.

    One row for each user and creator with any reaction or impression, with the number of impressions and
    follows, so that it also tells how well either kind of evidence foresees a follow.
    """
    t = Tables(spark, data_dir)
    local = catalog.local_song_creators(t.local_songs, t.song_artists, t.artists).select(
        "userid", F.col("friendid").alias("puid"), F.lit(1).alias("from_local"))
    pairs = follow_model_jobs.feedback_sums(t).join(follow_model_jobs.searched_pairs(t), ["userid", "puid"], "left").join(
        local, ["userid", "puid"], "left")
    return pairs.select("userid", "puid", "impress", "follow",
                        *[F.coalesce(f, F.lit(0)).cast("int").alias(f) for f in ("from_search", "from_local")])


# Source flags of each follow, stated in SQL.
EDGE_SOURCE_FLAGS_SQL = """
SELECT e.userid, e.friendid, from_phone, CASE WHEN o.userid IS NULL THEN 0 ELSE 1 END AS from_outside,
       from_search, from_song, from_artist, from_star
FROM (""" + affinity.AFFINITY_EDGE_FEATURES_SQL + """) e
LEFT JOIN (SELECT DISTINCT userid, friendid FROM outside_friends WHERE userid <> friendid) o
  ON o.userid = e.userid AND o.friendid = e.friendid
"""

# Evidence for each user and shown creator, stated in SQL.
CARD_EVIDENCE_FLAGS_SQL = """
WITH s AS (SELECT userid, TRY_CAST(puid AS BIGINT) AS puid, CAST(sum(impress) AS BIGINT) AS impress,
                  CAST(sum(follow) AS BIGINT) AS follow
           FROM (""" + log_reports.CARD_FEEDBACK_SQL + """)
           WHERE regexp_full_match(puid, '[0-9]+') AND TRY_CAST(puid AS BIGINT) IS NOT NULL GROUP BY ALL),
q AS (SELECT DISTINCT userid, friendid AS puid FROM (""" + catalog_jobs.SEARCHED_CREATORS_SQL + """)),
l AS (SELECT DISTINCT k.userid, c.creatorid AS puid
      FROM local_songs k JOIN (""" + catalog_jobs.SONG_CREATOR_DIM_SQL + """) c ON c.songid = TRY_CAST(k.songid AS BIGINT)
      WHERE regexp_full_match(k.songid, '[0-9]+'))
SELECT s.userid, s.puid, impress, follow, CASE WHEN q.userid IS NULL THEN 0 ELSE 1 END AS from_search,
       CASE WHEN l.userid IS NULL THEN 0 ELSE 1 END AS from_local
FROM s LEFT JOIN q ON q.userid = s.userid AND q.puid = s.puid LEFT JOIN l ON l.userid = s.userid AND l.puid = s.puid
"""
