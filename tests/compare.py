"""Multiset comparison of a Spark result with DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb

TABLES = (
    "src_regions",
    "src_nations",
    "src_customers",
    "src_orders",
    "src_lineitems",
    "raw_address",
    "column_tags",
    "role_grants",
)


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, datetime.datetime):
        return v
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql: str, source_dir: str) -> int:
    """Assert equal column names and equal rows as multisets; return the row count."""
    names, expected = duck_rows(sql, source_dir)
    assert df.columns == names, (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    a, b = normalize(got), normalize(expected)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"rows differ: missing {missing} extra {extra}")
    return len(got)


def plan_text(df, mode: str = "extended") -> str:
    """The text ``DataFrame.explain`` prints for ``mode``."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()
