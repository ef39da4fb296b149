import tempfile

from pyspark.sql import functions as F

from encore.plans import affinity, trip_jobs
from encore.sources.tables import Tables


def test_affinity_model_scores_every_test_pair_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="encore-aff-")
    pred = affinity.affinity_model_train(spark, sf001, out)
    labelled = affinity.labelled_edges(Tables(spark, sf001)).where(F.pmod("userid", F.lit(10)) == 3)
    assert pred.count() == labelled.count() == pred.select("userid", "friendid").distinct().count()
    assert pred.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    ranked = affinity.affinity_model_rank(spark, sf001, out)
    feats = affinity.affinity_edge_features(spark, sf001)
    assert ranked.count() == feats.count()
    assert ranked.select("userid", "friendid").exceptAll(feats.select("userid", "friendid")).count() == 0


def test_fare_model_beats_the_constant_model(spark, sf001):
    out = tempfile.mkdtemp(prefix="encore-fare-")
    pred = trip_jobs.fare_model_train(spark, sf001, out)
    stats = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("fare_amount")) ** 2)).alias("rmse"),
                     F.stddev_pop("fare_amount").alias("sd")).first()
    assert stats.rmse < stats.sd
    scored = trip_jobs.fare_scoring_export(spark, sf001, out)
    joined = scored.join(pred, "key").select(F.max(F.abs(scored["prediction"] - pred["prediction"]))).first()[0]
    assert joined is not None and joined < 1e-9
    assert scored.count() == trip_jobs.trip_features(spark, sf001).count()
