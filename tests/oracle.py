"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    # Floats enter the sort key rounded, so that last-digit differences
    # between the engines do not reorder rows.
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql, ignore=("ingestion_timestamp",), rel=1e-9):
    columns = [c for c in spark_df.columns if c not in ignore]
    got = sorted((tuple(_norm(v) for v in r) for r in rows_of_spark(spark_df, columns)), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rows_of_duck(con, sql, columns)), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    for a, b in zip(got, want):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"first differing row:\n spark  {a}\n duckdb {b}"
