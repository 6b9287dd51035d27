"""Comparing a Spark result with DuckDB SQL that states the expected result over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["bronze_bars", "vendor_files", "accounts", "portfolios", "trade_signals", "trade_log",
          "service_logs", "spot_quotes"]


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def mismatches(spark_rows, duck_rows, columns, rel=1e-9, abs_=1e-9) -> list:
    """Rows that differ after normalising and sorting both sides (empty when equal)."""
    s = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(s) != len(d):
        return [("row count", len(s), len(d))]
    return [(x, y) for x, y in zip(s, d) if not close(x, y, rel, abs_)]
