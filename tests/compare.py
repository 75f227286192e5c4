"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "purchase_orders",
    "order_lines",
    "products",
    "accounts",
    "customer_metric_versions",
    "demand_versions",
    "nation",
    "events",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if v is None:
        return ("0", None)
    return ("s", str(v))


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n" and a[1] is not None and b[1] is not None:
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-300)
    return a == b


def _sort_key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((kind, ""))
        elif kind == "n":
            out.append((kind, f"{v:.9e}"))
        else:
            out.append((kind, str(v)))
    return tuple(out)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, data_dir: str, sql: str, rel: float = 1e-12, ordered: bool = False) -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    a = [tuple(_norm(v) for v in r) for r in s_rows]
    b = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
    mismatches = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[:3]}"
