"""Comparison of Spark results with DuckDB statements over the same staging tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

STAGING = ["stg_business", "stg_user", "stg_review", "stg_tip", "stg_checkin", "stg_covid",
           "stg_precipitation", "stg_temperature"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STAGING:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent < 0 else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def as_bag(rows, cols, drop: set[str] | None = None) -> Counter:
    drop = drop or set()
    keep = [i for i, c in enumerate(cols) if c not in drop]
    return Counter(tuple(_norm(r[i]) for i in keep) for r in rows)


def compare(spark_df, root: str, sql: str, drop: set[str] | None = None, dense_id: str | None = None):
    """Assert the Spark frame and the SQL give the same multiset of rows."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if dense_id:
        ids = sorted(r[s_cols.index(dense_id)] for r in s_rows)
        assert ids == list(range(1, len(ids) + 1)), "ids are not 1..n"
    a, b = as_bag(s_rows, s_cols, drop), as_bag(d_rows, d_cols, drop)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(f"rows differ: spark-only {only_s} duckdb-only {only_d} "
                             f"(spark {len(s_rows)}, duckdb {len(d_rows)})")
    return len(s_rows)
