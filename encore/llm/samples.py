"""Bounded samples for fitting a model in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1 << 30


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About `limit` rows, or all if there are fewer; the hash of `key` decides, so reruns agree."""
    n = rows.count()
    return rows if n <= limit else rows.where(F.pmod(F.xxhash64(key), F.lit(SCALE)) < SCALE * limit // n)


def distinct_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About `limit` distinct rows, or all distinct rows if there are fewer, drawn like `bounded_sample`."""
    n = rows.select(F.xxhash64(*rows.columns)).distinct().count()
    drawn = rows if n <= limit else rows.where(F.pmod(F.xxhash64(key), F.lit(SCALE)) < SCALE * limit // n)
    return drawn.distinct()
