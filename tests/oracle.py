"""Compare a Spark result with the same question asked of DuckDB in SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "accounts", "artists", "song_artists", "follow_edges", "contacts", "action_log",
    "feed_log", "post_pool", "post_engagement", "search_log", "packed_lists", "trips",
    "editorial_dump", "local_songs", "outside_friends",
)


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def same_rows(spark_df, sql: str, data_dir: str, places: int = 4, tol: float = 1e-6):
    """Order-insensitive equality of the Spark rows and the DuckDB rows;
    doubles agree within `tol` (rows are paired after sorting on values
    rounded to `places`)."""
    got = [_norm(tuple(r), 12) for r in spark_df.collect()]
    want = [_norm(tuple(r), 12) for r in duck_rows(sql, data_dir)]
    got.sort(key=lambda r: repr(_norm(r, places)))
    want.sort(key=lambda r: repr(_norm(r, places)))
    if len(got) != len(want) or not all(_close(a, b, tol) for a, b in zip(got, want)):
        gk = {repr(_norm(r, places)) for r in got}
        wk = {repr(_norm(r, places)) for r in want}
        extra = [r for r in got if repr(_norm(r, places)) not in wk][:5]
        missing = [r for r in want if repr(_norm(r, places)) not in gk][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
        )
    return len(got)
