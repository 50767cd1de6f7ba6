"""Check a job's DataFrame against reference SQL run by DuckDB on the same tables.

Used by the test suite; also handy for validating a job on new data. DuckDB
reads the Parquet tables directly (views named after the tables), so the
reference SQL is an independent statement of what the job must return.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

TABLES = ["receipt_lines", "shoppers", "products", "feed_files"]


def duckdb_rows(sql: str, base_dir: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the Parquet tables of ``base_dir``."""
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in tables or TABLES:
            path = os.path.join(base_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        rel = con.execute(sql)
        cols = [d[0] for d in rel.description]
        return cols, rel.fetchall()
    finally:
        con.close()


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (decimal.Decimal, float)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def normalise(rows, places: int = 6) -> Counter:
    """Rows as a multiset of tuples with numbers rounded and dates as text."""
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(actual, expected, places: int = 6, show: int = 5) -> str:
    """Empty when the multisets agree, else a short description of the gap."""
    a, e = normalise(actual, places), normalise(expected, places)
    if a == e:
        return ""
    extra = list((a - e).elements())[:show]
    missing = list((e - a).elements())[:show]
    return (f"rows actual={sum(a.values())} expected={sum(e.values())}; "
            f"unexpected={extra}; missing={missing}")
