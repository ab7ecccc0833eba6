"""Compare a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bytearray | memoryview):
        return bytes(v)
    if isinstance(v, list | tuple):
        return tuple(norm(x) for x in v)
    return v


def rows(records) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(df, con, sql: str) -> int:
    got = rows(df.collect())
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    want = rows(res.fetchall())
    assert len(got) == len(want)
    assert got == want
    return len(got)
