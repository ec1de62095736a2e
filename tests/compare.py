"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "interest_raw",
    "interest_staging",
    "interest_final",
    "extract_landing",
    "search_log",
    "run_requests",
    "term_landing",
]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, cols, expected_rows):
    assert spark_df.columns == cols, f"columns {spark_df.columns} != {cols}"
    got = multiset(spark_rows(spark_df))
    want = multiset(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
