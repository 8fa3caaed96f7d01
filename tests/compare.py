"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "order_returns", "region_managers", "batch_lines")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def rows_equal(a, b, rel: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y and not (x is None and y is None):
                return False
            continue
        if isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """True if the Spark rows equal the SQL rows as multisets (doubles to 1e-9)."""
    left = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    right = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} sql {len(right)}"
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    for i, (x, y) in enumerate(zip(ls, rs)):
        if not rows_equal(x, y):
            return False, f"first difference at sorted row {i}: spark {x} sql {y}"
    return True, "ok"
