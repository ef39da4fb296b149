"""Follow-graph and account dimension jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import graph
from encore.plans.defaults import RUN_DAY, as_of_for, epoch_ms
from encore.sources.sinks import write_tsv
from encore.sources.tables import Tables
from encore.sources.workspace import job_output


def clean_follow_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       run_day: dt.date = RUN_DAY, blocked=()) -> DataFrame:
    """Deduplicated follows with first follow time and age in whole days."""
    return graph.clean_follow_edges(Tables(spark, data_dir).follow_edges, epoch_ms(as_of_for(run_day)), blocked)


def keep_active_followees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Follow rows whose followee is an active account that has posted."""
    t = Tables(spark, data_dir)
    return graph.keep_active_followees(t.follow_edges, t.accounts).select(
        "id", "userid", "friendid", "createtime", "mutual")


def phone_contact_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs linked through the phone address book."""
    return graph.phone_contact_pairs(Tables(spark, data_dir).contacts)


def follow_degrees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Followees per user ('out') and followers per account ('in')."""
    return graph.follow_degrees(Tables(spark, data_dir).follow_edges)


def degree_histogram(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts per out-degree and in-degree bucket."""
    return graph.degree_histogram(spark, graph.follow_degrees(Tables(spark, data_dir).follow_edges))


def recommendable_creators(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verified accounts that are not official accounts."""
    return Tables(spark, data_dir).accounts.where(
        F.col("verified") & ~F.col("official")
    ).select("userid")


def artist_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Artist accounts with their artist id and name. Writes the
    account-to-id and account-to-name text tables (names only where present)."""
    out = Tables(spark, data_dir).artists.where(F.col("artistid").isNotNull()).select(
        "userid", "artistid", "artistname")
    out, home = job_output(out, "artist_accounts", data_dir, out_dir)
    write_tsv(out, ["userid", "artistid"], f"{home}/artist_ids")
    write_tsv(out.where(F.col("artistname").isNotNull()), ["userid", "artistname"], f"{home}/artist_names")
    return out


def follow_subscription_gap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users subscribed to an artist without following its account
    ('sub_not_follow'), and users following it without subscribing
    ('follow_not_sub')."""
    t = Tables(spark, data_dir)
    subs = t.accounts.select("userid", F.explode("sub_artists").alias("artistid")).where(
        F.col("artistid").isNotNull()).distinct()
    accounts_of = t.artists.where(F.col("artistid").isNotNull()).select("artistid", F.col("userid").alias("friendid"))
    follows = t.follow_edges.where(F.col("friendid").isNotNull()).select("userid", "friendid").distinct()
    sub_pairs = subs.join(accounts_of, "artistid")
    sub_not_follow = sub_pairs.join(follows, ["userid", "friendid"], "left_anti").select(
        F.lit("sub_not_follow").alias("direction"), "userid", "friendid", "artistid")
    follow_not_sub = follows.join(accounts_of, "friendid").join(subs, ["userid", "artistid"], "left_anti").select(
        F.lit("follow_not_sub").alias("direction"), "userid", "friendid", "artistid")
    return sub_not_follow.unionByName(follow_not_sub).dropDuplicates(["direction", "userid", "friendid"])


# First follow time and age at 2026-12-01 00:00 UTC per pair, stated in SQL.
CLEAN_FOLLOW_EDGES_SQL = """
SELECT userid, friendid, min(createtime) AS createtime,
       CAST(floor((1796083200000 - min(createtime)) / 86400000) AS BIGINT) AS time_dist
FROM follow_edges WHERE friendid IS NOT NULL GROUP BY ALL
"""

# Edges to active, posting followees, stated in SQL.
KEEP_ACTIVE_FOLLOWEES_SQL = """
SELECT id, userid, friendid, createtime, mutual FROM follow_edges
WHERE friendid IN (SELECT userid FROM accounts WHERE event_count > 0 AND status = 0)
"""

# Address-book pairs, stated in SQL.
PHONE_CONTACT_PAIRS_SQL = """
SELECT DISTINCT TRY_CAST(userid AS BIGINT) AS userid, TRY_CAST(friendid AS BIGINT) AS friendid
FROM contacts
WHERE json_valid(json) AND json_type(json) = 'OBJECT' AND json_extract_string(json, '$.type') = '1'
  AND regexp_full_match(userid, '[0-9]+') AND regexp_full_match(friendid, '[0-9]+')
  AND TRY_CAST(userid AS BIGINT) IS NOT NULL AND TRY_CAST(friendid AS BIGINT) IS NOT NULL
"""

# Out- and in-degrees, stated in SQL.
FOLLOW_DEGREES_SQL = """
SELECT 'out' AS direction, userid AS id, count(*) AS degree FROM follow_edges
WHERE friendid IS NOT NULL GROUP BY userid
UNION ALL
SELECT 'in', friendid, count(*) FROM follow_edges WHERE friendid IS NOT NULL GROUP BY friendid
"""

# Degree buckets with every bucket present, stated in SQL.
DEGREE_HISTOGRAM_SQL = """
WITH d AS (""" + FOLLOW_DEGREES_SQL + """),
b AS (SELECT * FROM (VALUES
  ('out', 2), ('out', 10), ('out', 20), ('out', 40), ('out', 70), ('out', 100), ('out', 150), ('out', 300),
  ('out', 1000), ('out', 2000), ('out', 3000),
  ('in', 1), ('in', 100), ('in', 500), ('in', 2000), ('in', 5000), ('in', 10000), ('in', 20000), ('in', 50000),
  ('in', 80000), ('in', 200000), ('in', 500000)) t(direction, lower_bound)),
u AS (SELECT direction, lower_bound,
             lead(lower_bound) OVER (PARTITION BY direction ORDER BY lower_bound) AS upper_bound FROM b)
SELECT u.direction, CAST(u.lower_bound AS BIGINT) AS lower_bound, count(d.id) AS accounts
FROM u LEFT JOIN d ON d.direction = u.direction AND d.degree >= u.lower_bound
  AND (u.upper_bound IS NULL OR d.degree < u.upper_bound)
GROUP BY ALL
"""

# Verified, non-official accounts, stated in SQL.
RECOMMENDABLE_CREATORS_SQL = "SELECT userid FROM accounts WHERE verified AND NOT official"

# Subscription / follow gaps, stated in SQL.
FOLLOW_SUBSCRIPTION_GAP_SQL = """
WITH subs AS (SELECT DISTINCT userid, a AS artistid FROM (SELECT userid, unnest(sub_artists) AS a FROM accounts)
              WHERE a IS NOT NULL),
acc AS (SELECT artistid, userid AS friendid FROM artists WHERE artistid IS NOT NULL),
fol AS (SELECT DISTINCT userid, friendid FROM follow_edges WHERE friendid IS NOT NULL)
SELECT DISTINCT ON (direction, userid, friendid) * FROM (
  SELECT 'sub_not_follow' AS direction, s.userid, acc.friendid, s.artistid
  FROM subs s JOIN acc USING (artistid) ANTI JOIN fol ON fol.userid = s.userid AND fol.friendid = acc.friendid
  UNION ALL
  SELECT 'follow_not_sub', f.userid, f.friendid, acc.artistid
  FROM fol f JOIN acc USING (friendid) ANTI JOIN subs ON subs.userid = f.userid AND subs.artistid = acc.artistid)
"""

# Artist accounts with id and name, stated in SQL.
ARTIST_ACCOUNTS_SQL = "SELECT userid, artistid, artistname FROM artists WHERE artistid IS NOT NULL"
