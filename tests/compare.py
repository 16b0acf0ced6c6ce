"""Order-free comparison of query results with a numeric tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb


def duck(folder: str, sql: str, tables=("products", "sales_history", "csv_lines")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _one(v):
    if v is None:
        return (0, 0.0, "")
    if isinstance(v, bool):
        return (1, float(v), "")
    if isinstance(v, (int, float)):
        f = float(v)
        return (2, 0.0, "nan") if math.isnan(f) else (1, float(f"{f:.8g}"), "")
    return (3, 0.0, str(_norm(v)))


def _key(row):
    return tuple(_one(v) for v in row)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return _norm(a) == _norm(b)


def rows_match(left, right, rel=1e-9, abs_=1e-9):
    """(ok, message): same multiset of rows, floats compared with tolerance."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    ls = sorted((tuple(r) for r in left), key=_key)
    rs = sorted((tuple(r) for r in right), key=_key)
    for x, y in zip(ls, rs):
        if len(x) != len(y) or not all(close(a, b, rel, abs_) for a, b in zip(x, y)):
            return False, f"first difference: {x} vs {y}"
    return True, ""
