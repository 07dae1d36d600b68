"""Comparing a DataFrame with the rows of a reference SQL statement.

Rows are compared as multisets after rendering every value as text, so the
order of rows never matters and decimals, timestamps and nested values
compare by value.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb


def render(value) -> str:
    if value is None:
        return "∅"
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return f"{value:.9g}"
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else format(value.normalize(), "f")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, (list, tuple)):
        return "[" + ",".join(render(v) for v in value) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{render(k)}:{render(v)}" for k, v in sorted(value.items(), key=lambda kv: render(kv[0]))) + "}"
    return str(value)


def rows_as_text(rows) -> Counter:
    return Counter(tuple(render(v) for v in row) for row in rows)


def duckdb_rows(sql: str, root: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def compare(df, sql: str, root: str, tables: list[str]) -> tuple[bool, str]:
    """Whether the DataFrame holds the same rows as the SQL statement."""
    got = rows_as_text(df.collect())
    cols, rows = duckdb_rows(sql, root, tables)
    want = rows_as_text(rows)
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    missing = list((want - got).items())[:3]
    extra = list((got - want).items())[:3]
    return False, f"{sum(got.values())} vs {sum(want.values())} rows; missing {missing}; extra {extra}"
