"""Shared helpers for the tests: data folders, SQL engine and comparisons."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from storepulse.tables import TABLES, table_path


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def sql_rows(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in an embedded SQL engine with the tables as views."""
    con = duckdb.connect()
    for name in TABLES:
        path = table_path(tables, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_text(x) -> str:
    if isinstance(x, float):
        return f"{x:.4f}"
    if isinstance(x, tuple):
        return "(" + ",".join(_sort_text(y) for y in x) + ")"
    return str(x)


def _key(row):
    return tuple((x is None, str(type(x)), _sort_text(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, tables: str, sql: str, rel_tol: float = 1e-9) -> None:
    """The DataFrame and the SQL give the same multiset of rows."""
    cols, expected = sql_rows(tables, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = normalise(spark_rows(df))
    exp = normalise(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
