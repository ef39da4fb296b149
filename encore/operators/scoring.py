"""Rule-based affinity factors and score standardisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 8


def relation_weight() -> Column:
    """3 for a phone contact or an artist, 2 for a star, otherwise 1."""
    return (
        F.when((F.col("from_phone") == 1) | (F.col("from_artist") == 1), 3.0)
        .when(F.col("from_star") == 1, 2.0)
        .otherwise(1.0)
    )


def follow_age_decay(time_dist: str = "time_dist") -> Column:
    """1 / (1 + log10(age_days + 1)); 1.0 when the follow time is unknown or after the day of the run."""
    return F.when(F.col(time_dist).isNull(), F.lit(1.0)).otherwise(
        F.lit(1.0) / (F.lit(1.0) + F.log10(F.greatest(F.col(time_dist), F.lit(0)) + F.lit(1)))
    )


def post_recency(age: str = "age") -> Column:
    """1 for a post at most 4 days old, else 1 / (1 + log3(age))."""
    return F.when(F.col(age) <= 4, F.lit(1.0)).otherwise(F.lit(1.0) / (F.lit(1.0) + F.log(3.0, F.col(age))))


def creator_recency(engaged_posts: DataFrame) -> DataFrame:
    """(creatorid, u_score): the best post recency over a creator's engaged posts."""
    return engaged_posts.groupBy("creatorid").agg(F.max(post_recency("age")).alias("u_score"))


def standardize(df: DataFrame, col: str, out: str = "n_score") -> DataFrame:
    """Global z-score with the sample standard deviation, rounded. The mean and
    deviation come from a one-row aggregate joined by broadcast."""
    stats = df.agg(F.avg(col).alias("_mean"), F.stddev_samp(col).alias("_sd"))
    return df.crossJoin(F.broadcast(stats)).withColumn(
        out, F.round((F.col(col) - F.col("_mean")) / F.col("_sd"), PLACES)
    ).drop("_mean", "_sd")


def pair_engagement(engagers: DataFrame, posts: DataFrame) -> DataFrame:
    """(userid, friendid, c_score): 1 + log10(n + 1) with n the user's
    engagement count over all of the creator's posts; pairs without any are
    absent (score 1.0 when joined with a default)."""
    per_pair = engagers.join(posts.select("eventid", F.col("creatorid").alias("friendid")), "eventid").groupBy(
        "userid", "friendid").agg(F.sum("n").alias("_n"))
    return per_pair.select("userid", "friendid", (F.lit(1.0) + F.log10(F.col("_n") + F.lit(1))).alias("c_score"))


# Score products: relation x age decay x creator recency (default), the
# two-factor product, and the four-factor product with pair engagement.
PRODUCTS = {"atu": ("a", "t", "u"), "at": ("a", "t"), "atcu": ("a", "t", "c", "u")}
