"""Compare a Spark result with the same result stated as DuckDB SQL."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal,)):
        return ("num", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", repr(round(v, 9)))
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str):
    cols, expected = duck_rows(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows(df)), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
