"""Multiset comparison of query results with tolerant numbers."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}") if f != 0 else 0.0
    if isinstance(v, dt.timedelta):
        return round(v / dt.timedelta(microseconds=1))
    if isinstance(v, int):
        return v
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = normalized(spark_rows), normalized(sql_rows)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:limit]}; "
            f"{sum(only_b.values())} rows only in SQL, e.g. {list(only_b)[:limit]}")
