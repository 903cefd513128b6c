"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables and compare rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else str(v)) for v in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_rows_match(spark_rows, expected_rows, tol: float = 1e-9):
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_close(x, y, tol) for x, y in zip(g, e)), f"{g} != {e}"


def assert_matches_sql(df, sql: str, tables_dir: str, tol: float = 1e-9):
    """The DataFrame holds the same bag of rows as the SQL, with the SQL's column names."""
    columns, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows_match([tuple(r) for r in df.collect()], expected, tol)
