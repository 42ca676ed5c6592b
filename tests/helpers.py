"""Helpers to compare Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import os

import duckdb

from tidesync.sources.shop import TABLE_SCHEMAS


def duckdb_rows(sql: str, root: str, names: list | None = None) -> list[tuple]:
    """Rows of ``sql`` over the tables in ``root``; fills ``names`` with the column names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    if names is not None:
        names.extend(d[0] for d in result.description)
    return result.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize() if v != 0 else decimal.Decimal(0), "f")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
