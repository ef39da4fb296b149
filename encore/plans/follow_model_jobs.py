"""Follow models: how likely is a user to follow a recommended creator, and a
factorisation of the verified-follow matrix."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.indexing import dense_index
from encore.functions.parse import decimal_int
from encore.operators import catalog, logs
from encore.plans.affinity import _evaluate_binary, write_report
from encore.plans.recall_jobs import follow_training_sets
from encore.sources.sinks import materialize, save_model
from encore.sources.tables import Tables
from encore.sources.workspace import job_dir

COUNTS = ["dislike", "impress", "click_photo", "follow"]


def feedback_sums(t: Tables) -> DataFrame:
    """(userid, puid) with all reactions of the user to that creator's cards."""
    fb = logs.card_feedback(t.action_log).select("userid", decimal_int("puid").alias("puid"), *COUNTS).where(
        F.col("puid").isNotNull())
    return fb.groupBy("userid", "puid").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])


def searched_pairs(t: Tables) -> DataFrame:
    """(userid, puid, from_search = 1): creators of songs that the user searched for."""
    return catalog.searched_creators(t.search_log, t.song_artists, t.artists).select(
        "userid", F.col("friendid").alias("puid")).distinct().withColumn("from_search", F.lit(1))


def candidate_labels(t: Tables, bucket: int = 1, modulus: int = 23) -> DataFrame:
    labelled = feedback_sums(t).withColumn("label", ((F.col("follow") > 0) | (F.col("click_photo") > 0)).cast("int")).where(
        (F.col("label") == 1) | (F.pmod(F.col("userid"), F.lit(modulus)) == bucket))
    return labelled.join(searched_pairs(t), ["userid", "puid"], "left").select(
        "userid", "puid", *COUNTS, F.coalesce("from_search", F.lit(0)).cast("int").alias("from_search"), "label")


def follow_candidate_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            bucket: int = 1) -> DataFrame:
    """Recommended creator cards labelled by whether the user followed or
    opened the creator, with the search evidence flag; negatives kept only
    for one user bucket (userid % 23)."""
    return candidate_labels(Tables(spark, data_dir), bucket)


def follow_model_train(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       use_click_photo: bool = False, test_bucket: int = 3) -> DataFrame:
    """Logistic regression of the follow label on dislikes, card impressions
    and search evidence (test users: userid % 10 = 3). Saves the model and
    writes the area under ROC."""
    home = job_dir(spark, "follow_model", data_dir, out_dir)
    feats = ["dislike", "impress", "from_search"] + (["click_photo"] if use_click_photo else [])
    rows = materialize(candidate_labels(Tables(spark, data_dir)).select(
        "userid", "puid", F.col("label").cast("double").alias("label"), *[F.col(c).cast("double") for c in feats]),
        f"{home}/dataset")
    is_test = F.pmod(F.col("userid"), F.lit(10)) == test_bucket
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.01)
    model = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"), lr]).fit(rows.where(~is_test))
    save_model(model, f"{home}/model")
    pred = model.transform(rows.where(is_test))
    write_report(spark, _evaluate_binary(pred), f"{home}/report")
    return pred.select("userid", "puid", F.col("label").cast("int"),
                       vector_to_array("probability")[1].alias("probability"))


def als_follow_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, test_bucket: int = 3,
                     rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 5) -> DataFrame:
    """Alternating least squares on the verified-follow ratings. Long ids are
    mapped to dense model ids (numbered without a single-task sort) and back;
    every tenth follow of a user is held out, and predicted where both its
    user and account were seen in training. Saves the model and writes RMSE."""
    home = job_dir(spark, "als_follow", data_dir, out_dir)
    ratings = materialize(follow_training_sets(spark, data_dir).select("userid", "friendid", "rating", "seq_pos"),
                          f"{home}/ratings")
    users = dense_index(ratings.select("userid").distinct(), [F.col("userid")], "u").withColumn("u", F.col("u").cast("int"))
    items = dense_index(ratings.select("friendid").distinct(), [F.col("friendid")], "i").withColumn(
        "i", F.col("i").cast("int"))
    coded = ratings.join(users, "userid").join(items, "friendid")
    is_test = F.col("seq_pos") % 10 == test_bucket
    train, test = coded.where(~is_test), coded.where(is_test)
    als = ALS(userCol="u", itemCol="i", ratingCol="rating", rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
              coldStartStrategy="drop")
    model = als.fit(train)
    save_model(model, f"{home}/model")
    seen_u, seen_i = train.select("u").distinct(), train.select("i").distinct()
    pred = model.transform(test.join(seen_u, "u", "left_semi").join(seen_i, "i", "left_semi"))
    out = pred.select("userid", "friendid", "rating", F.col("prediction").cast("double").alias("prediction"))
    rmse = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(out) \
        if out.limit(1).count() else None
    write_report(spark, {"rmse": rmse}, f"{home}/report")
    return out


def _candidate_labels_sql() -> str:
    from encore.plans import catalog_jobs, log_reports

    return """
WITH f AS (SELECT userid, TRY_CAST(puid AS BIGINT) AS puid, dislike, impress, click_photo, follow
           FROM (""" + log_reports.CARD_FEEDBACK_SQL + """)
           WHERE regexp_full_match(puid, '[0-9]+') AND TRY_CAST(puid AS BIGINT) IS NOT NULL),
s AS (SELECT userid, puid, CAST(sum(dislike) AS BIGINT) AS dislike, CAST(sum(impress) AS BIGINT) AS impress,
             CAST(sum(click_photo) AS BIGINT) AS click_photo, CAST(sum(follow) AS BIGINT) AS follow
      FROM f GROUP BY ALL),
l AS (SELECT *, CASE WHEN follow > 0 OR click_photo > 0 THEN 1 ELSE 0 END AS label FROM s),
q AS (SELECT DISTINCT userid, friendid AS puid FROM (""" + catalog_jobs.SEARCHED_CREATORS_SQL + """))
SELECT l.userid, l.puid, dislike, impress, click_photo, follow,
       CASE WHEN q.userid IS NULL THEN 0 ELSE 1 END AS from_search, label
FROM l LEFT JOIN q ON q.userid = l.userid AND q.puid = l.puid
WHERE label = 1 OR ((l.userid % 23) + 23) % 23 = 1
"""


# Follow-candidate labels with search evidence, stated in SQL.
FOLLOW_CANDIDATE_LABELS_SQL = _candidate_labels_sql()
