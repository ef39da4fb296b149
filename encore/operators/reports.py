"""Report aggregations: click-through, user-level click-through, funnels,
conversion, coverage, histograms and list audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ctr_report(counts: DataFrame) -> DataFrame:
    """Impressions, clicks and their ratio per alg, plus an overall row with
    alg null (one rollup, so the input is scanned once)."""
    agg = counts.rollup("alg").agg(
        F.sum("impress").cast("bigint").alias("imp"),
        F.sum("click").cast("bigint").alias("clk"),
        F.grouping("alg").alias("_total"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit(None)).otherwise(F.col("alg")).cast("string").alias("alg"),
        "imp", "clk", F.try_divide(F.col("clk").cast("double"), F.col("imp")).alias("ctr"),
    )


def _user_flags(counts: DataFrame) -> DataFrame:
    """One row per (alg, userid) with whether the user clicked: the
    pre-aggregation that makes the distinct counts below cheap."""
    return counts.groupBy("alg", "userid").agg(F.max(F.col("click") > 0).alias("clicked"))


def uv_ctr_report(counts: DataFrame) -> DataFrame:
    """Distinct users shown and distinct users who clicked, per alg and
    overall (a user in several algs counts once overall)."""
    flags = _user_flags(counts)
    per_alg = flags.groupBy("alg").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("clicked").alias("click_users")
    )
    overall = flags.groupBy("userid").agg(F.max("clicked").alias("clicked")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if("clicked").alias("click_users")
    ).where(F.col("users") > 0).select(F.lit(None).cast("string").alias("alg"), "users", "click_users")
    return per_alg.unionByName(overall).select(
        "alg", F.col("users").cast("bigint"), F.col("click_users").cast("bigint"),
        (F.col("click_users") / F.col("users")).alias("uv_ctr"),
    )


def daily_user_sketches(avatar_rows: DataFrame, lg_k: int = 16) -> DataFrame:
    """(alg, ds, users_sketch, clickers_sketch) from raw log rows (userid, alg, ds, action): mergeable
    theta sketches of the users shown and of those who clicked, per algorithm and day.

    A sketch keeps up to 2^lg_k hashed ids. Up to there its count is exact, beyond it
    has a standard error of 0.4 % at lg_k = 16. Each task builds its own sketches, so
    no user id is shuffled; stored once per day, they serve reports over any span.
    """
    return avatar_rows.groupBy("alg", "ds").agg(
        F.theta_sketch_agg("userid", lg_k).alias("users_sketch"),
        F.theta_sketch_agg(F.when(F.col("action") == "click", F.col("userid")), lg_k).alias("clickers_sketch"),
    )


def uv_ctr_report_approx(sketches: DataFrame, lg_k: int = 16) -> DataFrame:
    """uv_ctr_report from daily sketches, unioned per algorithm and overall (alg null) in one rollup."""
    users, clickers = (F.theta_sketch_estimate(F.theta_union_agg(c, lg_k)) for c in ("users_sketch", "clickers_sketch"))
    return sketches.rollup("alg").agg(users.alias("users"), clickers.alias("click_users")).where("users > 0").select(
        "alg", F.col("users").cast("bigint"), F.col("click_users").cast("bigint"), (F.col("click_users") / F.col("users")).alias("uv_ctr"))


def list_length_histogram(spark: SparkSession, lengths: DataFrame, length: str = "len") -> DataFrame:
    """Lists per length bucket: widths of 10 up to 100, then [100, 150),
    [150, 200) and 200 and over; all 13 buckets present."""
    bounds = list(range(0, 100, 10)) + [100, 150, 200]
    b = F.when(F.col(length) >= 200, 200).when(F.col(length) >= 150, 150).when(F.col(length) >= 100, 100).otherwise(
        (F.floor(F.col(length) / 10) * 10).cast("int")
    )
    counts = lengths.select(b.cast("int").alias("lower_bound")).groupBy("lower_bound").agg(
        F.count(F.lit(1)).alias("lists")
    )
    grid = spark.createDataFrame([(x,) for x in bounds], "lower_bound int")
    return grid.join(counts, "lower_bound", "left").select(
        "lower_bound", F.coalesce("lists", F.lit(0)).cast("bigint").alias("lists")
    )


def non_null_counts(spark: SparkSession, df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column the number of non-null rows and whether it is populated,
    from one pass over the table."""
    one = df.agg(*[F.count(F.col(c)).alias(c) for c in cols])
    stacked = one.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null")) for c in cols])).alias("s")
    ).select("s.*")
    return stacked.select("column_name", F.col("non_null").cast("bigint"), (F.col("non_null") > 0).alias("ready"))
