"""Comparison of a query's rows with DuckDB running its SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["ledger_raw", "ledger_upload", "upload_text", "balance_snapshot", "events"]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duckdb_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same(df, base: str, sql: str):
    cols, expected = duckdb_rows(base, sql)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols
    a = Counter(tuple(norm(x) for x in r) for r in got)
    b = Counter(tuple(norm(x) for x in r) for r in expected)
    only_spark = list((a - b).keys())[:3]
    only_sql = list((b - a).keys())[:3]
    assert a == b, f"spark only: {only_spark}; sql only: {only_sql}"
