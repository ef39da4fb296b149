"""Account similarity from the follow graph, the lists that neighbour recall reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.joins import salted_join
from encore.operators import embeddings
from encore.operators.ranking import rank_per_user
from encore.plans import recall_jobs
from encore.plans.affinity import write_report
from encore.plans.defaults import RUN_DAY, midnight_ms
from encore.sources.sinks import materialize, write_tsv
from encore.sources.tables import Tables
from encore.sources.workspace import job_dir

#: Follows of one user that meet all others of that user in one group of the join.
BLOCK_FOLLOWS = 1_000


def common_followers(pairs: DataFrame, block: int = BLOCK_FOLLOWS) -> DataFrame:
    """(a, b, common) for accounts a < b that `common` users follow, from distinct (userid, friendid).

    A user who follows thousands is cut into blocks, so that no single task pairs all of their follows.
    """
    blocks = F.ceil(F.col("follows") / block).cast("int")
    rows = pairs.join(pairs.groupBy("userid").agg(F.count("friendid").alias("follows")), "userid")
    left = rows.select("userid", F.col("friendid").alias("a"), F.pmod(F.xxhash64("friendid"), blocks).cast("int").alias("block"))
    right = rows.select("userid", F.col("friendid").alias("b"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    return left.join(right, ["userid", "block"]).where("a < b").groupBy("a", "b").agg(F.count("userid").alias("common"))


def similar_accounts(pairs: DataFrame, k: int = 20) -> DataFrame:
    """(userid, pos, friendid, common, score) from distinct (userid, friendid): the k accounts most often followed together with each."""
    common = common_followers(pairs)
    followers = pairs.groupBy("friendid").agg(F.count("userid").alias("n"))
    scored = (common.join(followers.select(F.col("friendid").alias("a"), F.col("n").alias("of_a")), "a")
              .join(followers.select(F.col("friendid").alias("b"), F.col("n").alias("of_b")), "b")
              .withColumn("score", F.round(F.col("common") / F.sqrt(F.col("of_a") * F.col("of_b")), 8)))
    both = F.explode(F.array(F.struct(F.col("a").alias("userid"), F.col("b").alias("friendid")),
                             F.struct(F.col("b").alias("userid"), F.col("a").alias("friendid")))).alias("pair")
    return rank_per_user(scored.select(both, "common", "score").select("pair.*", "common", "score"),
                         [F.col("score").desc(), F.col("friendid")], k=k).select("userid", "pos", "friendid", "common", "score")


def account_similarity(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 20) -> DataFrame:
    """The k accounts most often followed together with each verified account, by cosine similarity.

    Writes account, neighbour and score as tab-separated text.
    """
    home = job_dir(spark, "account_similarity", data_dir, out_dir)
    pairs = materialize(recall_jobs.verified_follows(Tables(spark, data_dir)).select("userid", "friendid"), f"{home}/follows")
    out = materialize(similar_accounts(pairs, k), f"{home}/neighbours")
    write_tsv(out, ["userid", "friendid", "score"], f"{home}/text")
    return out


def recommend_from(known: DataFrame, users: DataFrame, k: int = 20) -> DataFrame:
    """(userid, pos, friendid, score): for each of `users`, the k best neighbours of the accounts they follow in `known` (userid, friendid).

    A candidate's score is the exact sum over all followed accounts that lead to it; followed accounts and the user are no candidates.
    """
    near = similar_accounts(known).select(F.col("userid").alias("friendid"), F.col("friendid").alias("near"), F.col("score").cast("decimal(18,8)").alias("score"))
    reached = salted_join(known.join(users, "userid", "left_semi"), near, "friendid", ["userid"]).where("near != userid").groupBy(
        "userid", F.col("near").alias("friendid")).agg(F.sum("score").alias("score"))
    return rank_per_user(reached.join(known, ["userid", "friendid"], "left_anti"), [F.col("score").desc(), F.col("friendid")], k=k)


def follow_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_day: dt.date = RUN_DAY, days: int = 7, k: int = 20) -> DataFrame:
    """How many of each user's follows of the last `days` days were among the k accounts recommended from the follows before.

    Writes the share of new follows that were foreseen over all users.
    """
    home = job_dir(spark, "follow_backtest", data_dir, out_dir)
    pairs = materialize(recall_jobs.verified_follows(Tables(spark, data_dir)).where("first_ms is not null"), f"{home}/follows")
    start = midnight_ms(run_day - dt.timedelta(days=days - 1))
    known, new = (pairs.where(c).select("userid", "friendid") for c in (F.col("first_ms") < start, F.col("first_ms") >= start))
    users = new.groupBy("userid").agg(F.count(F.lit(1)).alias("new_follows"))
    recommended = recommend_from(known, users, k).join(new.withColumn("hit", F.lit(True)), ["userid", "friendid"], "left").groupBy("userid").agg(
        F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits"), F.min(F.when(F.col("hit"), F.col("pos"))).alias("first_hit"))
    out = materialize(users.join(recommended, "userid", "left").select(
        "userid", "new_follows", F.coalesce("recommended", F.lit(0)).alias("recommended"), F.coalesce("hits", F.lit(0)).alias("hits"), "first_hit"), f"{home}/users")
    total = out.agg(F.try_divide(F.sum("hits"), F.sum("new_follows")).alias("share")).first()
    write_report(spark, {"foreseen": total.share}, f"{home}/report")
    return out


def sequence_neighbours(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 20) -> DataFrame:
    """The k accounts nearest to each verified account, by vectors learned from the order in which users followed them.

    Saves the vectors and writes account, neighbour and score as tab-separated text.
    """
    home = job_dir(spark, "sequence_neighbours", data_dir, out_dir)
    vectors = materialize(embeddings.account_vectors(recall_jobs.follow_training_sets(spark, data_dir)), f"{home}/vectors")
    out = materialize(embeddings.nearest_accounts(vectors, k), f"{home}/neighbours")
    write_tsv(out, ["userid", "friendid", "score"], f"{home}/text")
    return out


# Accounts followed together, stated in SQL.
_SIMILAR_SQL = """
WITH p AS (SELECT DISTINCT userid, friendid FROM ({pairs})),
n AS (SELECT friendid, count(*) AS n FROM p GROUP BY friendid),
c AS (SELECT x.friendid AS a, y.friendid AS b, count(*) AS common
      FROM p x JOIN p y ON x.userid = y.userid AND x.friendid <> y.friendid GROUP BY ALL),
s AS (SELECT a, b, common, round(common / sqrt(na.n * nb.n), 8) AS score
      FROM c JOIN n na ON na.friendid = a JOIN n nb ON nb.friendid = b)
SELECT a AS userid, CAST(row_number() OVER (PARTITION BY a ORDER BY score DESC, b) AS INTEGER) AS pos,
       b AS friendid, common, score
FROM s QUALIFY pos <= 20
"""
ACCOUNT_SIMILARITY_SQL = _SIMILAR_SQL.format(pairs=recall_jobs.FOLLOW_TRAINING_SETS_SQL)

# Follows since 24 November 2026 that were foreseen from those before, stated in SQL.
_TIMED_SQL = """
SELECT userid, friendid FROM follow_edges WHERE friendid IN (SELECT userid FROM accounts WHERE verified)
GROUP BY userid, friendid HAVING min(createtime) {when} 1795478400000
"""
FOLLOW_BACKTEST_SQL = f"""
WITH known AS ({_TIMED_SQL.format(when="<")}), fresh AS ({_TIMED_SQL.format(when=">=")}),
near AS ({_SIMILAR_SQL.format(pairs=_TIMED_SQL.format(when="<"))}),
c AS (SELECT k.userid, n.friendid, sum(CAST(n.score AS DECIMAL(18, 8))) AS score
      FROM known k JOIN near n ON n.userid = k.friendid WHERE n.friendid <> k.userid
        AND NOT EXISTS (SELECT 1 FROM known o WHERE o.userid = k.userid AND o.friendid = n.friendid) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY score DESC, friendid) AS pos FROM c QUALIFY pos <= 20),
h AS (SELECT r.userid, count(*) AS recommended, count(f.userid) AS hits, min(pos) FILTER (f.userid IS NOT NULL) AS first_hit
      FROM r LEFT JOIN fresh f ON f.userid = r.userid AND f.friendid = r.friendid GROUP BY r.userid)
SELECT u.userid, new_follows, coalesce(recommended, 0) AS recommended, coalesce(hits, 0) AS hits, CAST(first_hit AS INTEGER) AS first_hit
FROM (SELECT userid, count(*) AS new_follows FROM fresh GROUP BY userid) u LEFT JOIN h USING (userid)
"""
