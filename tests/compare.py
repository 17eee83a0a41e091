"""Row-set comparison between a Spark result and DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "sightings", "footprints", "search_boxes", "xy_lines", "ixy_lines",
    "rect_lines", "irect_lines", "window_lines", "range_lines",
)


def duck(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a, b = bag(spark_rows), bag(duck_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"spark {sum(a.values())} rows, duckdb {sum(b.values())}; only spark {only_a}; only duckdb {only_b}"
