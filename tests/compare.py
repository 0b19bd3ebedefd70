"""Helpers that compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

RAW_TABLES = ("application_train", "application_test", "bureau", "installments_payments")


def duckdb_rows(data_dir: str, sql: str, tables=RAW_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((v is None, str(type(_norm(v)).__name__), _norm(v) if v is not None else 0) for v in row)


def assert_same_rows(spark_rows: list[tuple], ref_rows: list[tuple], ordered: bool = False) -> None:
    """Rows must match as multisets (or in order), numbers to a tight tolerance."""
    assert len(spark_rows) == len(ref_rows), f"{len(spark_rows)} rows vs {len(ref_rows)} reference rows"
    a = list(spark_rows) if ordered else sorted(spark_rows, key=_key)
    b = list(ref_rows) if ordered else sorted(ref_rows, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i}: {len(x)} vs {len(y)} columns"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v), f"row {i} column {j}: {u!r} != {v!r}\n spark {x}\n ref   {y}"
