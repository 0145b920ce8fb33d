"""Order-insensitive comparison of Spark results with DuckDB result SQL."""

from __future__ import annotations

import datetime
import math
from collections import Counter

TABLES = ("release_log", "funnel_stage", "load_request", "customer_store")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_connection(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def diff(spark_df, con, sql: str) -> str | None:
    """None when the Spark frame and the SQL give the same columns and rows; else a description."""
    ref = con.sql(sql)
    if list(spark_df.columns) != list(ref.columns):
        return f"columns differ: {spark_df.columns} vs {ref.columns}"
    got = normalise_rows(tuple(r) for r in spark_df.collect())
    want = normalise_rows(ref.fetchall())
    if got == want:
        return None
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return f"{sum(got.values())} vs {sum(want.values())} rows; only in Spark {extra}; only in SQL {missing}"
