"""Compare a Spark DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import Row


def canonical(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(sorted((k, canonical(x, digits)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted(((str(k), canonical(x, digits)) for k, x in v.items()),
                            key=lambda kv: kv[0]))
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of_spark(df, digits=6):
    cols = df.columns
    return sorted((tuple(canonical(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, digits=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = sorted((tuple(canonical(x, digits) for x in row) for row in res.fetchall()), key=repr)
    return names, out


def assert_same(df, data_dir: str, sql: str, digits: int = 6):
    con = duck(data_dir)
    names, expected = rows_of_duck(con, sql, digits)
    assert list(df.columns) == names, (df.columns, names)
    got = rows_of_spark(df, digits)
    if got != expected:
        gs, es = set(got), set(expected)
        missing = [r for r in expected if r not in gs][:5]
        extra = [r for r in got if r not in es][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}")
