"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import Row


def _norm(v, digits: int):
    if isinstance(v, Row):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        # DuckDB returns structs as dicts in field order, like Spark's Row.
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), digits)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df, digits: int = 9):
    return [_norm(tuple(r), digits) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 9):
    return [_norm(tuple(r), digits) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, digits: int = 9) -> None:
    got = Counter(rows_of_spark(df, digits))
    want = Counter(rows_of_duck(con, sql, digits))
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(
            f"results differ: {sum(got.values())} rows vs {sum(want.values())} expected;"
            f" unexpected {extra}; missing {missing}"
        )
