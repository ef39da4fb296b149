"""Taxi trips: ingestion, validity rules, great-circle distance and local
calendar features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["fare_amount", "pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
          "dropoff_latitude", "passenger_count"]
# Degrees of arc -> kilometres: 60 nautical miles per degree, statute miles
# per nautical mile, kilometres per statute mile.
NAUTICAL_MILES_PER_DEGREE = 60.0
STATUTE_PER_NAUTICAL = 1.1515
KM_PER_STATUTE_MILE = 1.609344
# Bounding box of valid pickups and drop-offs (open intervals).
LON_RANGE, LAT_RANGE = (-78.0, -70.0), (37.0, 45.0)


def ingest(trips: DataFrame) -> DataFrame:
    """Rows with every field present and a valid 'yyyy-MM-dd HH:mm:ss UTC'
    pickup time, typed; the key is kept for joins."""
    complete = F.lit(True)
    for c in ["key"] + FIELDS:
        complete = complete & F.col(c).isNotNull()
    ts = F.try_to_timestamp(F.col("pickup_datetime"), F.lit("yyyy-MM-dd HH:mm:ss z"))
    return trips.where(complete & (F.col("pickup_datetime") != "")).select(
        "key", "fare_amount", ts.alias("pickup_datetime"), "pickup_longitude", "pickup_latitude",
        "dropoff_longitude", "dropoff_latitude", "passenger_count",
    ).where(F.col("pickup_datetime").isNotNull())


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                statute_per_nautical: float = STATUTE_PER_NAUTICAL) -> Column:
    """Great-circle distance by the spherical law of cosines, cosine clamped
    to [-1, 1]. Identical ends are exactly 0: the formula's rounding would
    otherwise leave a few centimetres and let a zero-length trip look valid."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    cosang = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon1 - lon2))
    angle = F.degrees(F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosang))))
    km = angle * F.lit(NAUTICAL_MILES_PER_DEGREE * statute_per_nautical * KM_PER_STATUTE_MILE)
    return F.when((lat1 == lat2) & (lon1 == lon2), F.lit(0.0)).otherwise(km)


def calendar(ts: Column, offset_hours: int = -5) -> list[Column]:
    """hour_passed (0-11), am_pm, day_week (Sunday = 1), week_month and
    week_year (Sunday-first weeks, week 1 holds the 1st) of a shifted instant,
    computed from epoch seconds so the session time zone does not matter."""
    secs = F.unix_seconds(ts) + F.lit(offset_hours * 3600)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    hour = F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int")
    dow = F.dayofweek(day)
    first_dow = F.dayofweek(F.trunc(day, "month"))
    saturday = F.date_add(day, (F.lit(7) - dow).cast("int"))
    return [
        F.pmod(hour, F.lit(12)).alias("hour_passed"),
        F.when(hour >= 12, 1).otherwise(0).alias("am_pm"),
        dow.alias("day_week"),
        (F.floor((F.dayofmonth(day) + first_dow - 2) / 7) + 1).cast("int").alias("week_month"),
        (F.floor((F.dayofyear(saturday) - 1) / 7) + 1).cast("int").alias("week_year"),
    ]


def valid(df: DataFrame) -> DataFrame:
    inside = F.lit(True)
    for side in ("pickup", "dropoff"):
        inside = inside & (F.col(f"{side}_longitude") > LON_RANGE[0]) & (F.col(f"{side}_longitude") < LON_RANGE[1])
        inside = inside & (F.col(f"{side}_latitude") > LAT_RANGE[0]) & (F.col(f"{side}_latitude") < LAT_RANGE[1])
    return df.where((F.col("distance_km") > 0) & (F.col("fare_amount") >= 2.5) & (F.col("passenger_count") > 0) & inside)


def trip_features(trips: DataFrame) -> DataFrame:
    rows = ingest(trips).withColumn("distance_km", distance_km(
        F.col("pickup_latitude"), F.col("pickup_longitude"), F.col("dropoff_latitude"), F.col("dropoff_longitude")))
    return valid(rows).select("key", "fare_amount", "passenger_count", "distance_km",
                              *calendar(F.col("pickup_datetime")))


def ingest_text(lines: DataFrame, labelled: bool = True) -> DataFrame:
    """Raw comma-separated trip lines (header first) -> typed rows with key.
    Labelled files keep only lines of exactly eight non-empty fields; the
    scoring file has no fare and seven fields."""
    n = 8 if labelled else 7
    parts = F.split(F.col("value"), ",")
    rows = lines.where(~F.col("value").startswith("key,")).where(
        (F.size(parts) == n) & (F.size(F.filter(parts, lambda x: F.length(F.trim(x)) == 0)) == 0))
    names = (["key", "fare_amount"] if labelled else ["key"]) + FIELDS[1:]
    types = {"key": "string", "pickup_datetime": "string", "passenger_count": "int"}
    out = rows.select(*[parts[i].try_cast(types.get(c, "double")).alias(c) for i, c in enumerate(names)])
    ts = F.try_to_timestamp(F.col("pickup_datetime"), F.lit("yyyy-MM-dd HH:mm:ss z"))
    return out.withColumn("pickup_datetime", ts).where(F.col("pickup_datetime").isNotNull())
