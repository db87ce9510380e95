"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["grade_payloads", "grade_rows", "portal_requests", "account_state", "term_calendar"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        if hasattr(v, "asDict"):
            return tuple(norm(x, places) for x in v)
        return tuple(norm(x, places) for x in v)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def spark_rows(df, places=6):
    cols = df.columns
    return cols, [tuple(norm(r[c], places) for c in cols) for r in df.collect()]


def sql_rows(con, sql, cols, places=6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(norm(r[i], places) for i in idx) for r in rel.fetchall()]


def diff(df, con, sql, places=6, show=5):
    """Return (missing_in_spark, extra_in_spark) as Counters."""
    cols, a = spark_rows(df, places)
    b = sql_rows(con, sql, cols, places)
    ca, cb = Counter(a), Counter(b)
    return cb - ca, ca - cb
