"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "spot_bars", "futures_bars", "option_quotes", "vix_ticks", "flow_daily",
    "trading_calendar", "lookup_requests",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, digits: int) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def assert_same(spark_df, con, sql: str, digits: int = 6, columns=None) -> None:
    cols = columns or spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.select(*cols).collect()], digits)
    rel = con.sql(sql)
    want_cols = rel.columns
    assert [c.lower() for c in want_cols] == [c.lower() for c in spark_df.columns], (
        want_cols, spark_df.columns)
    idx = [want_cols.index(c) for c in cols]
    want = rows_of([tuple(r[i] for i in idx) for r in rel.fetchall()], digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}"
    )
