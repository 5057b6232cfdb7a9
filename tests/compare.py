"""Helpers to compare Spark results with expected results as multisets."""

from __future__ import annotations

import collections
import datetime
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return normalise(df.select(*cols).collect())


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    if columns:
        rel = rel.select(*[f'"{c}"' for c in columns])
    return normalise(rel.fetchall())


def multiset_diff(left, right, limit=10):
    a, b = collections.Counter(left), collections.Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return only_left, only_right


def assert_same_multiset(left, right, label=""):
    only_left, only_right = multiset_diff(left, right)
    assert not only_left and not only_right, (
        f"{label}: {len(left)} vs {len(right)} rows\n"
        f"only in Spark: {only_left}\nonly in expected: {only_right}")
