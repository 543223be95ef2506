"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("list", tuple(_norm(x) for x in v))
    return ("obj", v)


def _key(row):
    return tuple((k[0], repr(k[1])) if k[0] != "num" or not math.isnan(k[1]) else ("nan", "") for k in row)


def _close(a, b, rel=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a[1] == b[1]


def _sort_key(row):
    out = []
    for k in row:
        if k[0] == "num":
            out.append((1, round(k[1], 6) if not math.isnan(k[1]) else float("inf"), ""))
        elif k[1] is None:
            out.append((0, 0, ""))
        else:
            out.append((2, 0, repr(k[1])))
    return out


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Multiset equality of the Spark result and the SQL result, column names
    included; numbers agree to ``rel``.  Returns the row count."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), (g, w)
    return len(got)
