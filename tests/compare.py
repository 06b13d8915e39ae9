"""Helpers comparing a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import timezone

import duckdb

TABLES = ("flight_usd_feed", "hotel_usd_feed", "flight_quote_feed", "hotel_quote_feed", "trip_upsert_log", "words")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        v *= 1 + 1e-12  # means of cents often end in exactly half of the last digit, summed up or down
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.9g}")
    if getattr(v, "tzinfo", None) is not None:
        v = v.astimezone(timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat() if not hasattr(v, "hour") else v.replace(tzinfo=None).isoformat()
    return v


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, duck_rows, digits: int = 6) -> tuple[Counter, Counter]:
    a, b = multiset(spark_rows, digits), multiset(duck_rows, digits)
    return a - b, b - a
