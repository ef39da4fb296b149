"""Statistics that other jobs read as given: what posts earn per viewer segment, and what users click."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.joins import salted_join
from encore.plans import log_reports
from encore.sources.sinks import materialize, write_serving_text, write_snapshot
from encore.sources.tables import Tables
from encore.sources.workspace import job_dir


def post_segment_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Impressions and clicks of each post per age, gender and refresh segment of its viewers.

    Clicks are summed per viewer and post before the viewers' attributes join them, and the rows of a
    viewer with a large share of the log are dealt over several tasks. Also writes one list per post, `segments`.
    """
    t, home = Tables(spark, data_dir), job_dir(spark, "post_segment_stats", data_dir, out_dir)
    seen = t.feed_log.where(F.col("action").isin("eventimpress", "eventclick")).groupBy(F.col("user_id").alias("userid"), F.col("evt_id").alias("eventid")).agg(
        F.count_if(F.col("action") == "eventimpress").alias("impressions"), F.count_if(F.col("action") == "eventclick").alias("clicks"))
    age = F.when(F.col("age_type").between(0, 3), F.col("age_type"))
    gender = F.when(F.col("gender").isin(1, 2), F.col("gender")).when(F.col("gender").isNotNull(), 0)
    tiers = log_reports.activity_tier(spark, data_dir).select("userid", "tier")
    viewers = t.accounts.select("userid", age.alias("age"), gender.alias("gender")).join(tiers, "userid", "full")
    slots = F.array(F.struct(F.lit("age").alias("segment"), F.col("age").cast("int").alias("slot")),
                    F.struct(F.lit("gender").alias("segment"), F.col("gender").cast("int").alias("slot")),
                    F.struct(F.lit("refresh").alias("segment"), F.coalesce("tier", F.lit(0)).alias("slot")))
    counted = salted_join(seen, viewers, "userid", ["eventid"], "left").select("eventid", F.explode(slots).alias("s"), "impressions", "clicks")
    out = materialize(counted.where("s.slot is not null").groupBy("eventid", "s.segment", "s.slot").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")), f"{home}/stats")
    write_snapshot(out.groupBy("eventid").agg(F.sort_array(F.collect_list(
        F.struct("segment", "slot", "impressions", "clicks"))).alias("segments")), f"{home}/lists")
    return out


def user_taste_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's clicks by category and by language of the post, and their share of all the user's clicks.

    Also writes one line `item:weight,...` per user and kind, the heaviest item first.
    """
    t, home = Tables(spark, data_dir), job_dir(spark, "user_taste_profiles", data_dir, out_dir)
    posts = t.post_pool.select(F.col("eventId").alias("eventid"), F.col("eventCategory").alias("category"), F.col("eventLanguage").cast("string").alias("language"))
    clicks = t.feed_log.where(F.col("action") == "eventclick").groupBy(F.col("user_id").alias("userid"), F.col("evt_id").alias("eventid")).agg(F.count(F.lit(1)).alias("n"))
    items = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("item")) for kind in ("category", "language"))))
    sums = salted_join(clicks, posts, "eventid", ["userid"]).select("userid", items.alias("i"), "n").where("i.item is not null").groupBy(
        "userid", "i.kind", "i.item").agg(F.sum("n").alias("clicks"))
    totals = sums.groupBy("userid", "kind").agg(F.sum("clicks").alias("total"))
    out = materialize(sums.join(totals, ["userid", "kind"]).select(
        "userid", "kind", "item", "clicks", (F.col("clicks") / F.col("total")).alias("weight")), f"{home}/profiles")
    listed = F.sort_array(F.collect_list(F.struct((-F.col("weight")).alias("w"), "item", "weight")))
    lines = out.groupBy("userid", "kind").agg(F.array_join(F.transform(
        listed, lambda x: F.concat(x["item"], F.lit(":"), x["weight"].cast("string"))), ",").alias("payload"))
    write_serving_text(lines, F.concat_ws("\t", F.col("userid").cast("string"), "kind"), "payload", f"{home}/text")
    return out


# Impressions and clicks per post and viewer segment, stated in SQL.
POST_SEGMENT_STATS_SQL = """
WITH tiers AS (
  SELECT userid, CASE WHEN r > 3 AND i > 20 THEN 3 WHEN r > 0 AND i > 9 THEN 2 ELSE 1 END AS tier
  FROM (SELECT userid, count(*) FILTER (action = 'refresh') AS r, count(*) FILTER (action = 'impress') AS i
        FROM action_log WHERE userid IS NOT NULL GROUP BY userid)),
f AS (SELECT evt_id AS eventid, action, a.age_type, a.gender, coalesce(tier, 0) AS tier
      FROM feed_log LEFT JOIN accounts a ON a.userid = user_id LEFT JOIN tiers ON tiers.userid = user_id
      WHERE action IN ('eventimpress', 'eventclick')),
s AS (SELECT eventid, action, 'age' AS segment, age_type AS slot FROM f WHERE age_type BETWEEN 0 AND 3
      UNION ALL SELECT eventid, action, 'gender', CASE WHEN gender IN (1, 2) THEN gender ELSE 0 END FROM f WHERE gender IS NOT NULL
      UNION ALL SELECT eventid, action, 'refresh', tier FROM f)
SELECT eventid, segment, CAST(slot AS INTEGER) AS slot, count(*) FILTER (action = 'eventimpress') AS impressions,
       count(*) FILTER (action = 'eventclick') AS clicks FROM s GROUP BY ALL
"""

# Clicks and their shares by category and language of the posts, stated in SQL.
USER_TASTE_PROFILES_SQL = """
WITH c AS (SELECT user_id AS userid, p.eventCategory AS category, CAST(p.eventLanguage AS VARCHAR) AS language
           FROM feed_log JOIN post_pool p ON p.eventId = evt_id WHERE action = 'eventclick'),
k AS (SELECT userid, 'category' AS kind, category AS item FROM c WHERE category IS NOT NULL
      UNION ALL SELECT userid, 'language', language FROM c WHERE language IS NOT NULL)
SELECT userid, kind, item, count(*) AS clicks, count(*) / sum(count(*)) OVER (PARTITION BY userid, kind) AS weight
FROM k GROUP BY userid, kind, item
"""
