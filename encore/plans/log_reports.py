"""Jobs over the action log: avatar click counts, card feedback, follow-page
impressions, dwell time and the reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import logs, reports
from encore.plans.defaults import RUN_DAY
from encore.sources.sinks import write_snapshot
from encore.sources.tables import Tables, read_trailing_days
from encore.sources.workspace import job_dir, job_output

DWELL_SPANS = (1, 4, 7, 15, 30)


def pair_click_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily feed-avatar impressions and clicks per user, shown account and
    algorithm; one partition per day."""
    out = logs.pair_click_counts(Tables(spark, data_dir).action_log)
    out, home = job_output(out, "pair_click_counts", data_dir, out_dir)
    write_snapshot(out, f"{home}/pair_click_counts", ["ds"])
    return out


def card_feedback_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily dislikes, card impressions, avatar clicks and follows per user and
    recommended creator; one partition per day."""
    out = logs.card_feedback(Tables(spark, data_dir).action_log)
    out, home = job_output(out, "card_feedback_daily", data_dir, out_dir)
    write_snapshot(out, f"{home}/card_feedback", ["ds"])
    return out


def follow_page_impressions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts shown on the follow-recommendation page with algorithm and card type."""
    return logs.follow_page_impressions(Tables(spark, data_dir).action_log)


def daily_dwell(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seconds per user and day on the friends feed and timeline pages."""
    out = logs.daily_dwell(Tables(spark, data_dir).action_log)
    out, home = job_output(out, "daily_dwell", data_dir, out_dir)
    write_snapshot(out, f"{home}/daily_dwell", ["ds"])
    return out


def dwell_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  run_day: dt.date = RUN_DAY) -> DataFrame:
    """Dwell seconds over the last 1, 4, 7, 15 and 30 days per user, with the
    population mean of the 30-day total on every row (a one-row aggregate
    joined by broadcast, not a driver round trip)."""
    daily = read_trailing_days(logs.daily_dwell(Tables(spark, data_dir).action_log), run_day, max(DWELL_SPANS))
    sums = daily.groupBy("userid").agg(*[
        F.sum(F.when(F.col("ds") >= F.lit(run_day - dt.timedelta(days=n - 1)), F.col("duration")).otherwise(0))
        .cast("bigint").alias(f"dur{n}")
        for n in DWELL_SPANS
    ])
    mean = sums.agg(F.avg("dur30").alias("avg_30"))
    return sums.crossJoin(F.broadcast(mean))


def _counts_on(spark, data_dir, day):
    return logs.pair_click_counts(Tables(spark, data_dir).action_log).where(F.col("ds") == F.lit(day))


def ctr_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               run_day: dt.date = RUN_DAY) -> DataFrame:
    """Feed-avatar click-through on the run day, per algorithm and overall."""
    return reports.ctr_report(_counts_on(spark, data_dir, run_day))


def uv_ctr_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  run_day: dt.date = RUN_DAY) -> DataFrame:
    """Share of shown users who clicked on the run day, per algorithm and overall."""
    return reports.uv_ctr_report(_counts_on(spark, data_dir, run_day))


def uv_ctr_report_approx(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """User-level click-through over the whole log span with approximate distinct counts, exact up to 65,536 users.

    The daily sketches are stored one partition per day, and the report unions them.
    """
    home = job_dir(spark, "user_sketches", data_dir, out_dir)
    write_snapshot(reports.daily_user_sketches(logs.avatar_rows(Tables(spark, data_dir).action_log)), home, ["ds"])
    return reports.uv_ctr_report_approx(spark.read.parquet(home))


def page_funnel(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                run_day: dt.date = RUN_DAY, page: str = "eventpage", scene: str = "feed") -> DataFrame:
    """One day's funnel on a page and scene: impressions, users who acted, and
    users per clicked target."""
    from encore.functions.parse import prop

    rows = Tables(spark, data_dir).action_log.where(
        (F.col("ds") == F.lit(run_day)) & (prop("page") == page) & (prop("scene") == scene)
    ).select("userid", "action", prop("target").alias("target"))
    imp = rows.agg(F.count_if(F.col("action") == "impress").cast("bigint").alias("imp_cnt"))
    acts = rows.where(
        (F.col("action") == "click") & F.col("userid").isNotNull()
        & (F.col("target") != "not_interested")
    )
    clk = acts.agg(F.count_distinct("userid").cast("bigint").alias("clk_cnt"))
    per_target = acts.groupBy(F.col("target").alias("type")).agg(
        F.count_distinct("userid").cast("bigint").alias("cnt")
    )
    return per_target.crossJoin(F.broadcast(imp)).crossJoin(F.broadcast(clk)).select("imp_cnt", "clk_cnt", "type", "cnt")


def exposure_follow_conversion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shown (user, account) pairs per surface and how many ended up followed."""
    t = Tables(spark, data_dir)
    follows = t.follow_edges.where(F.col("friendid").isNotNull()).select("userid", "friendid").distinct()
    page = logs.follow_page_impressions(t.action_log).where(F.col("userid").isNotNull()).select(
        F.lit("follow_page").alias("surface"), "userid", "friendid")
    feed = logs.pair_click_counts(t.action_log).where(F.col("impress") > 0).select(
        F.lit("feed_avatar").alias("surface"), "userid", "friendid")
    shown = page.unionByName(feed).distinct()
    flagged = shown.join(follows.withColumn("_f", F.lit(1)), ["userid", "friendid"], "left")
    agg = flagged.groupBy("surface").agg(
        F.count(F.lit(1)).alias("shown"), F.count("_f").alias("followed")
    )
    grid = spark.createDataFrame([("follow_page",), ("feed_avatar",)], "surface string")
    return grid.join(agg, "surface", "left").select(
        "surface", F.coalesce("shown", F.lit(0)).cast("bigint").alias("shown"),
        F.coalesce("followed", F.lit(0)).cast("bigint").alias("followed"),
        F.try_divide(F.col("followed").cast("double"), F.col("shown")).alias("rate"),
    )


def activity_tier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tier users 1-3 by feed refreshes and recommendation impressions over the
    log span: 3 if refreshes > 3 and impressions > 20; 2 if > 0 and > 9; else 1."""
    al = Tables(spark, data_dir).action_log.where(F.col("userid").isNotNull())
    per_user = al.groupBy("userid").agg(
        F.count_if(F.col("action") == "refresh").alias("refreshes"),
        F.count_if(F.col("action") == "impress").alias("recommendations"),
    )
    tier = (
        F.when((F.col("refreshes") > 3) & (F.col("recommendations") > 20), 3)
        .when((F.col("refreshes") > 0) & (F.col("recommendations") > 9), 2)
        .otherwise(1)
    )
    return per_user.select("userid", "refreshes", "recommendations", tier.alias("tier"))


# Avatar rows of the post feed with a numeric shown account, stated in SQL.
_AVATAR_SQL = """
SELECT userid, TRY_CAST(props['id'] AS BIGINT) AS friendid, props['alg'] AS alg, action, ds
FROM action_log
WHERE props['target'] = 'userphoto' AND props['page'] = 'eventpage' AND map_contains(props, 'is_update')
  AND map_contains(props, 'alg') AND userid IS NOT NULL AND regexp_full_match(props['id'], '[0-9]+')
  AND TRY_CAST(props['id'] AS BIGINT) IS NOT NULL
"""

# Daily avatar impressions and clicks, stated in SQL.
PAIR_CLICK_COUNTS_SQL = """
SELECT userid, friendid, alg, ds, count(*) FILTER (WHERE action = 'impress') AS impress,
       count(*) FILTER (WHERE action = 'click') AS click
FROM (""" + _AVATAR_SQL + """) GROUP BY ALL
"""

# Daily creator-card feedback, stated in SQL.
CARD_FEEDBACK_SQL = """
WITH r AS (
  SELECT userid, ds, action, props['target'] AS target, props['resource'] AS resource,
         props['targetid'] AS targetid, props['type'] AS type,
         CASE WHEN props['target'] = 'follow' THEN props['resourceid'] ELSE props['targetid'] END AS puid
  FROM action_log
  WHERE props['page'] = 'eventpage' AND action IN ('impress', 'click') AND userid IS NOT NULL
    AND props['target'] IN ('rcmmd_user', 'singer', 'taste', 'acquaintance', 'publisher',
                            'not_interested', 'user_card', 'userphoto', 'follow'))
SELECT userid, puid, ds,
  count(*) FILTER (WHERE action = 'click' AND target = 'not_interested' AND resource = 'rcmmd_user') AS dislike,
  count(*) FILTER (WHERE action = 'impress' AND target = 'user_card'
                   AND resource IN ('rcmmd_user', 'singer', 'taste', 'acquaintance', 'publisher')) AS impress,
  count(*) FILTER (WHERE action = 'click' AND target = 'userphoto'
                   AND resource IN ('rcmmd_user', 'singer', 'taste', 'acquaintance', 'publisher')) AS click_photo,
  count(*) FILTER (WHERE action = 'click' AND target = 'follow' AND targetid = 'button' AND resource = 'user_card'
                   AND type IN ('rcmmd_user', 'singer', 'taste', 'acquaintance', 'publisher')) AS follow
FROM r WHERE puid IS NOT NULL AND puid <> 'module'
GROUP BY ALL
"""

# Follow-page impressions, stated in SQL.
FOLLOW_PAGE_IMPRESSIONS_SQL = """
SELECT userid, TRY_CAST(props['resourceid'] AS BIGINT) AS friendid, props['alg'] AS alg, props['type'] AS type, ds
FROM action_log
WHERE action = 'impress' AND props['page'] = 'addfollow' AND regexp_full_match(props['resourceid'], '[0-9]+')
  AND TRY_CAST(props['resourceid'] AS BIGINT) IS NOT NULL
"""

# Daily feed dwell seconds, stated in SQL.
DAILY_DWELL_SQL = """
SELECT userid, ds, CAST(sum(TRY_CAST(props['time'] AS BIGINT)) AS BIGINT) AS duration
FROM action_log
WHERE action = 'view' AND props['type'] = 'end' AND props['id'] IN ('NMFriendsViewController', 'tracktimeline')
  AND userid IS NOT NULL AND regexp_full_match(props['time'], '[0-9]+')
  AND TRY_CAST(props['time'] AS BIGINT) BETWEEN 0 AND 18000
GROUP BY ALL
"""

# Trailing dwell windows and the population mean, stated in SQL.
DWELL_WINDOWS_SQL = """
WITH d AS (""" + DAILY_DWELL_SQL + """),
s AS (
  SELECT userid,
    sum(duration) FILTER (WHERE ds >= DATE '2026-11-30') AS dur1,
    sum(duration) FILTER (WHERE ds >= DATE '2026-11-27') AS dur4,
    sum(duration) FILTER (WHERE ds >= DATE '2026-11-24') AS dur7,
    sum(duration) FILTER (WHERE ds >= DATE '2026-11-16') AS dur15,
    sum(duration) AS dur30
  FROM d WHERE ds BETWEEN DATE '2026-11-01' AND DATE '2026-11-30' GROUP BY userid)
SELECT userid, CAST(coalesce(dur1, 0) AS BIGINT) AS dur1, CAST(coalesce(dur4, 0) AS BIGINT) AS dur4,
       CAST(coalesce(dur7, 0) AS BIGINT) AS dur7, CAST(coalesce(dur15, 0) AS BIGINT) AS dur15,
       CAST(dur30 AS BIGINT) AS dur30, CAST(avg(dur30) OVER () AS DOUBLE) AS avg_30
FROM s
"""

_RUN_DAY_COUNTS = "SELECT * FROM (" + PAIR_CLICK_COUNTS_SQL + ") WHERE ds = DATE '2026-11-30'"

# Run-day avatar click-through per alg and overall, stated in SQL.
CTR_REPORT_SQL = """
WITH c AS (""" + _RUN_DAY_COUNTS + """)
SELECT alg, CAST(sum(impress) AS BIGINT) AS imp, CAST(sum(click) AS BIGINT) AS clk,
       CASE WHEN sum(impress) = 0 THEN NULL ELSE sum(click) / sum(impress) END AS ctr
FROM c GROUP BY alg
UNION ALL
SELECT NULL, CAST(sum(impress) AS BIGINT), CAST(sum(click) AS BIGINT), CASE WHEN sum(impress) = 0 THEN NULL ELSE sum(click) / sum(impress) END
FROM c HAVING count(*) > 0
"""

# Run-day user-level click-through per alg and overall, stated in SQL.
UV_CTR_REPORT_SQL = """
WITH c AS (""" + _RUN_DAY_COUNTS + """)
SELECT alg, count(DISTINCT userid) AS users, count(DISTINCT userid) FILTER (WHERE click > 0) AS click_users,
       count(DISTINCT userid) FILTER (WHERE click > 0) / count(DISTINCT userid) AS uv_ctr
FROM c GROUP BY alg
UNION ALL
SELECT NULL, count(DISTINCT userid), count(DISTINCT userid) FILTER (WHERE click > 0),
       count(DISTINCT userid) FILTER (WHERE click > 0) / count(DISTINCT userid)
FROM c HAVING count(*) > 0
"""

# Run-day funnel on the post feed, stated in SQL.
PAGE_FUNNEL_SQL = """
WITH r AS (SELECT userid, action, props['target'] AS target FROM action_log
           WHERE ds = DATE '2026-11-30' AND props['page'] = 'eventpage' AND props['scene'] = 'feed'),
a AS (SELECT * FROM r WHERE action = 'click' AND userid IS NOT NULL AND target <> 'not_interested')
SELECT (SELECT count(*) FROM r WHERE action = 'impress') AS imp_cnt,
       (SELECT count(DISTINCT userid) FROM a) AS clk_cnt, target AS type, count(DISTINCT userid) AS cnt
FROM a GROUP BY target
"""

# Exposure-to-follow conversion per surface, stated in SQL.
EXPOSURE_FOLLOW_CONVERSION_SQL = """
WITH fol AS (SELECT DISTINCT userid, friendid FROM follow_edges WHERE friendid IS NOT NULL),
shown AS (
  SELECT DISTINCT 'follow_page' AS surface, userid, friendid FROM (""" + FOLLOW_PAGE_IMPRESSIONS_SQL + """)
  WHERE userid IS NOT NULL
  UNION
  SELECT DISTINCT 'feed_avatar', userid, friendid FROM (""" + PAIR_CLICK_COUNTS_SQL + """) WHERE impress > 0),
s AS (SELECT surface, count(*) AS shown, count(fol.userid) AS followed
      FROM shown LEFT JOIN fol USING (userid, friendid) GROUP BY surface)
SELECT g.surface, coalesce(shown, 0) AS shown, coalesce(followed, 0) AS followed,
       CASE WHEN coalesce(shown, 0) = 0 THEN NULL ELSE followed / shown END AS rate
FROM (VALUES ('follow_page'), ('feed_avatar')) g(surface) LEFT JOIN s USING (surface)
"""
