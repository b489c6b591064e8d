"""Helpers to compare a Spark result with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

PROJECT_TABLES = ("cdr_raw", "export_lines", "treated_export")


def duck_rows(sql: str, tables_dir: str, tables=PROJECT_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in tables:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        elif isinstance(v, (dt.datetime, dt.date)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected_cols, expected_rows, rel=1e-9):
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in expected_cols], (got_cols, expected_cols)
    got = sorted(([_norm(v) for v in r] for r in spark_df.collect()), key=_sort_key)
    exp = sorted(([_norm(v) for v in r] for r in expected_rows), key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        ok = all(_close(a, b, rel=rel) for a, b in zip(g, e))
        assert ok, f"row {i} differs:\n got {g}\n exp {e}"
