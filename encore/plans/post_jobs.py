"""Jobs over the post pool: type codes, active creators, review samples,
attribute exports, calendar features, statistics readiness, rate features
and segment click-through layouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.parse import S_PER_DAY, day_of_s, one_hot, whole_days
from encore.operators import features as fx
from encore.operators.ranking import seeded_sample
from encore.operators.reports import non_null_counts
from encore.plans.defaults import RUN_DAY, as_of_for, epoch_s
from encore.sources.sinks import write_tsv
from encore.sources.tables import Tables
from encore.sources.workspace import job_output

STAT_COLUMNS = ["score", "impressCount", "clickCount", "zanCount", "commentCount", "forwardCount", "segments"]
# Segment slot layout of the popularity profile: (segment, slots).
PROFILE_LAYOUT = [("refresh", 4), ("age", 4), ("gender", 3)]


def coded_posts(t: Tables) -> DataFrame:
    return t.post_pool.select(
        F.col("eventId").alias("eventid"), F.col("creatorId").alias("creatorid"),
        fx.post_type_code(F.col("eventType")).alias("event_type"), F.col("createTime").alias("createtime"),
    ).where(F.col("event_type").isNotNull())


def post_type_codes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts with their numeric type code; unknown types and shared comments drop."""
    return coded_posts(Tables(spark, data_dir))


def active_creators(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    run_day: dt.date = RUN_DAY, days: int = 30, low: int = 10, high: int = 5000) -> DataFrame:
    """Creators with low < typed posts < high created after midnight of run_day - days."""
    since = epoch_s(dt.datetime.combine(run_day - dt.timedelta(days=days), dt.time(), tzinfo=dt.timezone.utc))
    posts = coded_posts(Tables(spark, data_dir)).where(F.col("createtime") > since)
    return posts.groupBy(F.col("creatorid").alias("user_id")).agg(F.count(F.lit(1)).alias("cnt")).where(
        (F.col("cnt") > low) & (F.col("cnt") < high))


def sample_posts_per_type(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          n: int = 10, seed: int = 7) -> DataFrame:
    """Up to n example posts per type, chosen by a seeded hash of the post id."""
    posts = coded_posts(Tables(spark, data_dir))
    return seeded_sample(posts, ["event_type"], ["eventid"], n, seed).select("event_type", "eventid", "creatorid")


ATTRIBUTE_COLUMNS = ["eventId", "vType", "creatorId", "artistIds", "videoBgmIds", "bgmIds", "userTagIds",
                     "auditTagIds", "category", "isControversial", "rawPrediction", "rawPrediction4newUser",
                     "isMusicVideo", "downgradeScore", "poolStatsScore"]


def post_attribute_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts in the fifteen-column item layout of the content-based reason
    service, all strings, nulls as empty. Writes tab-separated text."""
    p = Tables(spark, data_dir).post_pool

    def s(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    zero = F.lit("0")
    out = p.select(
        s("eventId").alias("eventId"), F.lit("event").alias("vType"), s("creatorId").alias("creatorId"),
        s("artistIdsForRec").alias("artistIds"), s("songIdsForRec").alias("videoBgmIds"),
        zero.alias("bgmIds"), zero.alias("userTagIds"), zero.alias("auditTagIds"),
        s("eventCategory").alias("category"), zero.alias("isControversial"), zero.alias("rawPrediction"),
        zero.alias("rawPrediction4newUser"), s("isMusicEvent").alias("isMusicVideo"),
        zero.alias("downgradeScore"), zero.alias("poolStatsScore"),
    )
    out, home = job_output(out, "post_attribute_table", data_dir, out_dir)
    write_tsv(out, ATTRIBUTE_COLUMNS, f"{home}/post_attributes")
    return out


def post_age_day_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          run_day: dt.date = RUN_DAY) -> DataFrame:
    """Day of year and of month of each post's creation (UTC), and its age in
    whole 24-hour periods."""
    p = Tables(spark, data_dir).post_pool
    day = day_of_s(F.col("createTime"))
    return p.select(
        F.col("eventId").alias("eventid"), F.dayofyear(day).alias("day_of_year"),
        F.dayofmonth(day).alias("day_of_month"),
        whole_days(F.lit(epoch_s(as_of_for(run_day))), F.col("createTime"), S_PER_DAY).alias("age_days"))


def feature_readiness(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether each post statistics column is populated."""
    return non_null_counts(spark, Tables(spark, data_dir).post_pool, STAT_COLUMNS)


def rate_columns(p: DataFrame) -> list:
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    imp = z("impressCount")
    return [
        fx.smoothed(z("clickCount"), imp, *fx.CTR_PRIOR).alias("ctr"),
        (z("zanCount") / (imp + F.lit(1))).alias("zan_rate"),
        (z("commentCount") / (imp + F.lit(1))).alias("comment_rate"),
        (z("forwardCount") / (imp + F.lit(1))).alias("forward_rate"),
        fx.magnitude_vector(z("zanCount")).alias("zan_mag"),
        fx.magnitude_vector(z("commentCount")).alias("comment_mag"),
        fx.magnitude_vector(z("forwardCount")).alias("forward_mag"),
        F.when(z("score") > -1, F.log1p(z("score"))).alias("log_score"),
    ]


def post_rate_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Smoothed rates and magnitude one-hots per post."""
    p = Tables(spark, data_dir).post_pool
    return p.select(F.col("eventId").alias("eventid"), *rate_columns(p))


def segment_ctr_pivot(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      segment: str = "age", values=(0, 1, 2, 3)) -> DataFrame:
    """One (slot, impressions, clicks, clickrate) struct per segment value,
    zeros for absent values. Built per row from the post's own statistics
    array, so no shuffle is needed."""
    p = Tables(spark, data_dir).post_pool

    def stat(v):
        e = fx.segment_entry(F.col("segments"), segment, F.lit(v))
        imp, clk = F.coalesce(e["impressions"], F.lit(0)), F.coalesce(e["clicks"], F.lit(0))
        rate = F.when(imp == 0, F.lit(0.0)).otherwise(clk / imp)
        return F.struct(F.lit(v).cast("int").alias("slot"), imp.cast("bigint").alias("impressions"),
                        clk.cast("bigint").alias("clicks"), rate.cast("double").alias("clickrate"))

    return p.select(F.col("eventId").alias("eventid"), F.array(*[stat(v) for v in sorted(values)]).alias("stats"))


def segment_profile(segments) -> F.Column:
    parts = []
    for seg, n in PROFILE_LAYOUT:
        for slot in range(n):
            e = fx.segment_entry(segments, seg, F.lit(slot))
            imp, clk = F.coalesce(e["impressions"], F.lit(0)), F.coalesce(e["clicks"], F.lit(0))
            rate = F.when(e.isNull(), F.lit(0.0)).otherwise(fx.smoothed(clk, imp, *fx.PROFILE_PRIOR))
            parts += [imp.cast("double"), clk.cast("double"), rate.cast("double")]
    return F.array(*parts)


def segment_ctr_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Impressions, clicks and smoothed rate in every refresh, age and gender
    segment, flattened to 33 values."""
    p = Tables(spark, data_dir).post_pool
    return p.select(F.col("eventId").alias("eventid"), segment_profile(F.col("segments")).alias("profile"))


def category_vocabulary(t: Tables, given: list[str] | None = None) -> DataFrame:
    """One row with the array `vocabulary`: the given categories, or all categories of posts in code-point order."""
    if given is not None:
        return t.spark.createDataFrame([(list(given),)], "vocabulary array<string>")
    return t.post_pool.agg(F.sort_array(F.collect_set("eventCategory")).alias("vocabulary"))


def category_preference_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                vocabulary: list[str] | None = None) -> DataFrame:
    """Each user's category weights, one slot per category of the vocabulary."""
    t = Tables(spark, data_dir)
    rows = t.accounts.select("userid", "user_category").crossJoin(F.broadcast(category_vocabulary(t, vocabulary)))
    return rows.select("userid", fx.category_weights(F.col("user_category"), F.col("vocabulary")).alias("vector"))


def category_hierarchy_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               vocabulary: list[str] | None = None) -> DataFrame:
    """Category and parent category (cat_007 for cat_007_1) of each post (kind 'post', weight 1)
    and of each user's preferences (kind 'user', their weights). Rows without a category are left out."""
    t = Tables(spark, data_dir)
    posts = t.post_pool.where("eventCategory is not null").select(
        F.lit("post").alias("kind"), F.col("eventId").alias("id"),
        F.array(F.struct(F.col("eventCategory").alias("k"), F.lit(1.0).alias("w"))).alias("entries"))
    users = t.accounts.select(F.lit("user").alias("kind"), F.col("userid").alias("id"),
                              fx.weighted_entries(F.col("user_category")).alias("entries")).where(F.size("entries") > 0)
    rows = posts.unionByName(users).crossJoin(F.broadcast(category_vocabulary(t, vocabulary)))
    return rows.select("kind", "id", fx.hierarchy_weights(F.col("entries"), F.col("vocabulary")).alias("vector"))


def alg_prefix_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       vocabulary: list[str] = fx.ALG_PREFIXES) -> DataFrame:
    """Each distinct algorithm tag of the feed log with its prefix and the prefix's one-hot vector."""
    tags = Tables(spark, data_dir).feed_log.select("alg").distinct()
    prefix = F.substring_index("alg", "_", 1)
    return tags.select("alg", prefix.alias("prefix"), fx.known_or_other(prefix, vocabulary).alias("vector"))


def alg_family_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct algorithm tag of the feed log with its family (0-9),
    numeric code and one-hot vector."""
    algs = Tables(spark, data_dir).feed_log.select("alg").distinct()
    fam, code = fx.alg_family(F.col("alg"))
    return algs.select("alg", fam.cast("int").alias("family"), code.cast("int").alias("code"),
                       one_hot(fam, 10).alias("vector"))


# Post type codes, stated in SQL.
POST_TYPE_CODES_SQL = """
SELECT eventId AS eventid, creatorId AS creatorid, CASE eventType
  WHEN 'share_playlist' THEN 13 WHEN 'share_djprogram' THEN 17 WHEN 'share_album' THEN 19 WHEN 'share_mv' THEN 21
  WHEN 'forward' THEN 22 WHEN 'share_column' THEN 24 WHEN 'share_djradio' THEN 28 WHEN 'share_artist' THEN 36
  WHEN 'share_concert' THEN 38 WHEN 'pub_video' THEN 39 WHEN 'share_video' THEN 41 END AS event_type,
  createTime AS createtime
FROM post_pool WHERE eventType IN ('share_playlist', 'share_djprogram', 'share_album', 'share_mv', 'forward',
  'share_column', 'share_djradio', 'share_artist', 'share_concert', 'pub_video', 'share_video')
"""

# Creators with 10 < typed posts < 5000 since 2026-10-31 00:00 UTC, stated in SQL.
ACTIVE_CREATORS_SQL = """
SELECT creatorid AS user_id, count(*) AS cnt FROM (""" + POST_TYPE_CODES_SQL + """)
WHERE createtime > 1793404800 GROUP BY creatorid HAVING count(*) > 10 AND count(*) < 5000
"""

# Post calendar and age features, stated in SQL.
POST_AGE_DAY_FEATURES_SQL = """
SELECT eventId AS eventid, CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(dayofmonth(d) AS INTEGER) AS day_of_month,
       CAST(floor((1796083200 - createTime) / 86400) AS BIGINT) AS age_days
FROM (SELECT *, DATE '1970-01-01' + CAST(floor(createTime / 86400) AS INTEGER) AS d FROM post_pool)
"""

# Statistics column readiness, stated in SQL.
FEATURE_READINESS_SQL = """
SELECT * FROM (VALUES
  ('score', (SELECT count(score) FROM post_pool)),
  ('impressCount', (SELECT count(impressCount) FROM post_pool)),
  ('clickCount', (SELECT count(clickCount) FROM post_pool)),
  ('zanCount', (SELECT count(zanCount) FROM post_pool)),
  ('commentCount', (SELECT count(commentCount) FROM post_pool)),
  ('forwardCount', (SELECT count(forwardCount) FROM post_pool)),
  ('segments', (SELECT count(segments) FROM post_pool))) t(column_name, non_null)
""".replace("FROM (VALUES", "FROM (SELECT column_name, non_null, non_null > 0 AS ready FROM (VALUES", 1) + ")"


def _mag_sql(c: str) -> str:
    x = f"coalesce({c}, 0)"
    slot = f"CASE WHEN {x} = 0 THEN 0 WHEN {x} BETWEEN 1 AND 99999 THEN length(CAST({x} AS VARCHAR)) - 1 ELSE 4 END"
    return "[" + ", ".join(f"CASE WHEN {slot} = {i} THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END"
                           for i in range(5)) + "]"


# Smoothed rates and magnitude one-hots, stated in SQL.
POST_RATE_FEATURES_SQL = f"""
SELECT eventId AS eventid,
  (coalesce(clickCount, 0) + 100) / (coalesce(impressCount, 0) + 1000) AS ctr,
  coalesce(zanCount, 0) / (coalesce(impressCount, 0) + 1) AS zan_rate,
  coalesce(commentCount, 0) / (coalesce(impressCount, 0) + 1) AS comment_rate,
  coalesce(forwardCount, 0) / (coalesce(impressCount, 0) + 1) AS forward_rate,
  {_mag_sql("zanCount")} AS zan_mag, {_mag_sql("commentCount")} AS comment_mag,
  {_mag_sql("forwardCount")} AS forward_mag,
  CASE WHEN coalesce(score, 0) > -1 THEN ln(1 + coalesce(score, 0)) END AS log_score
FROM post_pool
"""


def _entry_sql(seg: str, slot: int) -> str:
    return f"list_filter(coalesce(segments, []), lambda s: s.segment = '{seg}' AND s.slot = {slot})[1]"


# Flattened segment profile, stated in SQL.
SEGMENT_CTR_PROFILE_SQL = "SELECT eventId AS eventid, [" + ", ".join(
    f"CAST(coalesce({_entry_sql(seg, i)}.impressions, 0) AS DOUBLE), "
    f"CAST(coalesce({_entry_sql(seg, i)}.clicks, 0) AS DOUBLE), "
    f"CASE WHEN {_entry_sql(seg, i)} IS NULL THEN 0.0 ELSE (coalesce({_entry_sql(seg, i)}.clicks, 0) + 100) / "
    f"(coalesce({_entry_sql(seg, i)}.impressions, 0) + 10000) END"
    for seg, n in PROFILE_LAYOUT for i in range(n)) + "] AS profile FROM post_pool"

# Age segment statistics pivoted to four structs, stated in SQL.
SEGMENT_CTR_PIVOT_SQL = "SELECT eventId AS eventid, [" + ", ".join(
    f"{{'slot': {i}, 'impressions': CAST(coalesce({_entry_sql('age', i)}.impressions, 0) AS BIGINT), "
    f"'clicks': CAST(coalesce({_entry_sql('age', i)}.clicks, 0) AS BIGINT), "
    f"'clickrate': CASE WHEN coalesce({_entry_sql('age', i)}.impressions, 0) = 0 THEN 0.0 ELSE "
    f"coalesce({_entry_sql('age', i)}.clicks, 0) / {_entry_sql('age', i)}.impressions END}}"
    for i in range(4)) + "] AS stats FROM post_pool"

# Algorithm families, stated in SQL.
ALG_FAMILY_VECTORS_SQL = """
WITH a AS (SELECT DISTINCT alg FROM feed_log),
f AS (SELECT alg, CASE
  WHEN contains(alg, 'hotEvent') THEN 0 WHEN starts_with(alg, 'category') THEN 1
  WHEN starts_with(alg, 'goodEvent') THEN 2 WHEN contains(alg, 'keyword') THEN 3
  WHEN contains(alg, 'itembased') THEN 4 WHEN starts_with(alg, 'tag_E') THEN 5
  WHEN contains(lower(alg), 'artist') THEN 6 WHEN starts_with(alg, 'playaction') THEN 7
  WHEN alg = 'userEvent' THEN 8 ELSE 9 END AS family FROM a)
SELECT alg, family, [6, -1, 5, 11, 4, -12, -2, 2, -10, NULL][family + 1] AS code,
       list_transform(range(10), lambda i: CASE WHEN i = family THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END)
         AS vector
FROM f
"""

# Fifteen-column item layout, all text, stated in SQL.
POST_ATTRIBUTE_TABLE_SQL = """
SELECT coalesce(CAST(eventId AS VARCHAR), '') AS eventId, 'event' AS vType,
  coalesce(CAST(creatorId AS VARCHAR), '') AS creatorId, coalesce(artistIdsForRec, '') AS artistIds,
  coalesce(songIdsForRec, '') AS videoBgmIds, '0' AS bgmIds, '0' AS userTagIds, '0' AS auditTagIds,
  coalesce(eventCategory, '') AS category, '0' AS isControversial, '0' AS rawPrediction,
  '0' AS rawPrediction4newUser, coalesce(CAST(isMusicEvent AS VARCHAR), '') AS isMusicVideo,
  '0' AS downgradeScore, '0' AS poolStatsScore
FROM post_pool
"""

# Algorithm prefixes, stated in SQL.
ALG_PREFIX_VECTORS_SQL = f"""
SELECT alg, prefix, list_transform(range({len(fx.ALG_PREFIXES) + 1}), lambda i: CASE WHEN i = coalesce(
         list_position({fx.ALG_PREFIXES}, prefix) - 1, {len(fx.ALG_PREFIXES)}) THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS vector
FROM (SELECT DISTINCT alg, split_part(alg, '_', 1) AS prefix FROM feed_log)
"""

# Category weights of each user over all post categories, stated in SQL.
CATEGORY_PREFERENCE_VECTORS_SQL = """
WITH v AS (SELECT list(DISTINCT eventCategory ORDER BY eventCategory) FILTER (eventCategory IS NOT NULL) AS vocabulary FROM post_pool),
a AS (SELECT userid, list_filter(list_transform(string_split(coalesce(user_category, ''), ','), lambda e: {
        'k': split_part(e, ':', 1), 'w': TRY_CAST(split_part(e, ':', 2) AS DOUBLE)}), lambda e: e.w IS NOT NULL) AS entries FROM accounts)
SELECT userid, list_transform(vocabulary, lambda c: coalesce(
         (list_transform(list_filter(entries, lambda e: e.k = c), lambda e: CASE WHEN isnan(e.w) THEN 0 ELSE e.w END))[-1], 0)) AS vector
FROM a, v
"""
