"""Compare a Spark result with a DuckDB statement of the same query, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("utterances", "call_log", "legacy_results", "runs", "label_names", "policy_thresholds")


def duck(tables_root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_root}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, columns, digits=9):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns, digits=9):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall()), key=repr)


def diff(spark_rows, duck_rows, limit=5):
    """Rows only in one side, a few of each, for a readable failure message."""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return only_spark, only_duck
