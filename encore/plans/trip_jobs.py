"""Taxi-fare regression: ingest, features, training and batch scoring."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.parse import unit_hash
from encore.operators import trips
from encore.plans.affinity import write_report
from encore.sources.sinks import load_pipeline_model, materialize, path_exists, save_model, write_tsv
from encore.sources.tables import Tables
from encore.sources.workspace import job_dir, job_output

FEATURES = ["passenger_count", "distance_km", "hour_passed", "am_pm", "day_week", "week_month", "week_year"]


def trip_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete labelled trips with typed fields (key dropped). Writes how many rows were rejected."""
    raw = Tables(spark, data_dir).trips
    kept, home = job_output(trips.ingest(raw), "trip_ingest", data_dir, out_dir)
    report = raw.agg(F.count(F.lit(1)).alias("n")).crossJoin(kept.agg(F.count(F.lit(1)).alias("k"))).select(
        (F.col("n") - F.col("k")).alias("rejected"), F.col("k").alias("kept"))
    report.write.mode("overwrite").parquet(f"{home}/trip_ingest_report")
    return kept.drop("key")


def trip_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid trips with distance and local calendar features."""
    return trips.trip_features(Tables(spark, data_dir).trips)


def _split(df: DataFrame, seed: int = 3, train_share: float = 0.8):
    u = unit_hash("key", seed=seed)
    return df.where(u < train_share), df.where(u >= train_share)


def _model_rows(df: DataFrame) -> DataFrame:
    return df.select("key", F.col("fare_amount").cast("double"), *[F.col(c).cast("double") for c in FEATURES])


def fare_model_train(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 3) -> DataFrame:
    """Min-max scaled linear regression of the fare on distance, passengers and
    calendar features, fitted on a seeded 80% of trips; returns predictions
    for the other 20%. Saves the model and writes the test RMSE."""
    home = job_dir(spark, "fare_model", data_dir, out_dir)
    rows = materialize(_model_rows(trips.trip_features(Tables(spark, data_dir).trips)), f"{home}/dataset")
    train, test = _split(rows, seed)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        MinMaxScaler(inputCol="raw", outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="fare_amount", maxIter=200, regParam=0.01),
    ])
    model = pipe.fit(train)
    save_model(model, f"{home}/model")
    pred = model.transform(test).select("key", "fare_amount", "prediction")
    rmse = RegressionEvaluator(metricName="rmse", labelCol="fare_amount", predictionCol="prediction").evaluate(pred)
    write_report(spark, {"rmse": rmse}, f"{home}/report")
    return pred


def fare_scoring_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every valid trip with the saved fare model. Writes
    `key<TAB>prediction` text."""
    home = job_dir(spark, "fare_model", data_dir, out_dir)
    if not path_exists(spark, f"{home}/model"):
        fare_model_train(spark, data_dir, out_dir)
    model = load_pipeline_model(f"{home}/model")
    out = model.transform(_model_rows(trips.trip_features(Tables(spark, data_dir).trips))).select("key", "prediction")
    out, home = job_output(out, "fare_scoring_export", data_dir, out_dir)
    write_tsv(out, ["key", "prediction"], f"{home}/fare_scores")
    return out


_INGEST_SQL = """
SELECT key, fare_amount, TRY_STRPTIME(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') AS pickup_datetime,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count
FROM trips
WHERE key IS NOT NULL AND fare_amount IS NOT NULL AND pickup_datetime IS NOT NULL AND pickup_datetime <> ''
  AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL
  AND dropoff_latitude IS NOT NULL AND passenger_count IS NOT NULL
  AND TRY_STRPTIME(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL
"""

# Complete, typed trips, stated in SQL.
TRIP_INGEST_SQL = ("SELECT fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, "
                   "dropoff_latitude, passenger_count FROM (" + _INGEST_SQL + ")")

# Valid trips with distance and calendar features, stated in SQL.
TRIP_FEATURES_SQL = """
WITH t AS (SELECT *, CASE WHEN pickup_latitude = dropoff_latitude AND pickup_longitude = dropoff_longitude THEN 0.0
    ELSE degrees(acos(greatest(-1.0, least(1.0,
      sin(radians(pickup_latitude)) * sin(radians(dropoff_latitude))
      + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
        * cos(radians(pickup_longitude - dropoff_longitude)))))) * 60 * 1.1515 * 1.609344 END AS distance_km,
    pickup_datetime - INTERVAL 5 HOUR AS local_time
  FROM (""" + _INGEST_SQL + """)),
v AS (SELECT *, CAST(local_time AS DATE) AS d, hour(local_time) AS h, dayofweek(local_time) + 1 AS dw FROM t
      WHERE distance_km > 0 AND fare_amount >= 2.5 AND passenger_count > 0
        AND pickup_longitude > -78 AND pickup_longitude < -70 AND dropoff_longitude > -78 AND dropoff_longitude < -70
        AND pickup_latitude > 37 AND pickup_latitude < 45 AND dropoff_latitude > 37 AND dropoff_latitude < 45)
SELECT key, fare_amount, passenger_count, distance_km, CAST(h % 12 AS INTEGER) AS hour_passed,
  CASE WHEN h >= 12 THEN 1 ELSE 0 END AS am_pm, CAST(dw AS INTEGER) AS day_week,
  CAST((dayofmonth(d) + dayofweek(date_trunc('month', d)) + 1 - 2) // 7 + 1 AS INTEGER) AS week_month,
  CAST((dayofyear(d + CAST(7 - dw AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS week_year
FROM v
"""
