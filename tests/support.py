"""Helpers shared by the tests: table folders, DuckDB runs, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from pathlib import Path

import duckdb

TABLES = [
    "db1_product", "svss", "rivalformats", "rivalconnections", "rivalnames", "platforms",
    "rivalcodes", "platformcodes", "prices_storage", "offers", "feed_lines", "sheet_rows",
    "dealer_formats", "dealer_sheets", "platform_records", "supplier_records",
]


def data_dir(name: str) -> str:
    """A folder of test tables under ``$TEST_DATA_DIR`` (``sf0.01``, ``odd`` ...)."""
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / name)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only spark ({sum((ca - cb).values())}): {only_a}\nonly oracle ({sum((cb - ca).values())}): {only_b}"
