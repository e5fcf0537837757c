"""Helpers shared by the tests: canonical row values and DuckDB runs."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

TABLES = ("feed_files", "realized_rows", "daily_rows", "statement_cells", "account_list", "report_runs", "fx_rates")


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def canon(v):
    """A hashable, engine-independent form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return Decimal(repr(v)).normalize()
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "tolist"):
        return canon(v.tolist())
    return v


def canon_rows(rows) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in rows)


def duckdb_rows(sql: str, folder: str):
    """Run ``sql`` in DuckDB over the tables of ``folder`` (views by name)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    miss = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing {len(list((expected - actual).elements()))}: {miss}\nextra {len(list((actual - expected).elements()))}: {extra}"
