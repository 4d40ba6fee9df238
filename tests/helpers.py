"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb

TABLES = ("incidents", "geocodes", "income", "stations")


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    if hasattr(v, "isoformat"):
        return (1, v.isoformat()[:19])
    return (1, v)


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(got, expected, abs_tol: float = 1e-9) -> None:
    a, b = normalized(got), normalized(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for (fa, va), (fb, vb) in zip(ra, rb):
            assert fa == fb, (ra, rb)
            if isinstance(va, float) or isinstance(vb, float):
                assert abs(float(va) - float(vb)) <= abs_tol + 1e-9 * abs(float(vb)), (ra, rb)
            else:
                assert va == vb, (ra, rb)
