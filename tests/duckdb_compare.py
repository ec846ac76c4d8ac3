"""Compare a Spark result with the DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from farebox.plans.reference import reference_sql


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if isinstance(v, decimal.Decimal):
        return (3, str(v.normalize()) if v == v else "nan")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return (5, bytes(v).hex())
    return (6, str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_equal(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    key = lambda r: tuple((k, round(v, 6) if isinstance(v, float) else v) for k, v in r)
    ls = sorted((tuple(_norm(v) for v in r) for r in left), key=key)
    rs = sorted((tuple(_norm(v) for v in r) for r in right), key=key)
    for i, (a, b) in enumerate(zip(ls, rs)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {i}: {a} != {b}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(folder: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    rel = con.sql(reference_sql(name))
    return rel.columns, rel.fetchall()


def assert_matches(df, folder: str, name: str) -> None:
    cols, expected = duck_rows(folder, name)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    ok, why = rows_equal(spark_rows(df), expected)
    assert ok, f"{name}: {why}"
