"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def norm(v):
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    return v


def spark_rows(df) -> Counter:
    return Counter(repr(tuple(norm(x) for x in r)) for r in df.collect())


def duck_rows(con, sql) -> Counter:
    return Counter(repr(tuple(norm(x) for x in r)) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 3) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"spark-only={only_a}\nsql-only={only_b}"
