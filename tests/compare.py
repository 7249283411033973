"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    g, w = sorted(got, key=repr), sorted(want, key=repr)
    if g != w:
        missing = [r for r in w if r not in g][:5]
        extra = [r for r in g if r not in w][:5]
        raise AssertionError(f"{label}: {len(g)} rows vs {len(w)} expected\nmissing={missing}\nextra={extra}")
