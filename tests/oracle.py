"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math



def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_matches(spark_df, con, sql, columns=None, tol=1e-6):
    """Same multiset of rows, column by column, floats within ``tol``."""
    columns = columns or spark_df.columns
    got = _rows([r.asDict() for r in spark_df.select(*columns).collect()], columns)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert set(columns) <= set(names), f"columns differ: {names} vs {columns}"
    want = _rows([dict(zip(names, r)) for r in cur.fetchall()], columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(same(x, y, tol) for x, y in zip(g, w)), f"row differs:\n spark {g}\n duck  {w}"
