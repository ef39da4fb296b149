"""Access to the raw input tables of one data folder.

Each table is one Parquet dataset `<data_dir>/<name>.parquet`. Reads are lazy:
column pruning and filters reach the scan through Catalyst.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "accounts", "artists", "song_artists", "follow_edges", "contacts", "action_log",
    "feed_log", "post_pool", "post_engagement", "search_log", "packed_lists", "trips",
    "editorial_dump", "local_songs", "outside_friends",
)


class Tables:
    """Lazy handles on the raw tables of one folder: `Tables(spark, d).feed_log`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.table(name)


def read_snapshot(df: DataFrame, day: dt.date, day_col: str = "ds", action: str | None = None) -> DataFrame:
    """One day of a day-partitioned table, optionally one action."""
    out = df.where(F.col(day_col) == F.lit(day))
    if action is not None:
        out = out.where(F.col("action") == action)
    return out


def read_trailing_days(df: DataFrame, day: dt.date, n: int, day_col: str = "ds") -> DataFrame:
    """The n days ending on `day`, both ends included; later days never leak in."""
    return df.where(F.col(day_col).between(F.lit(day - dt.timedelta(days=n - 1)), F.lit(day)))


def read_day_offsets(df: DataFrame, day: dt.date, offsets, day_col: str = "ds") -> DataFrame:
    """Union of chosen days relative to `day` (e.g. -1, -3, -5, -7) as one scan."""
    days = [day + dt.timedelta(days=o) for o in offsets]
    return df.where(F.col(day_col).isin([F.lit(d) for d in days]))
