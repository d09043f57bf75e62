"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math

import datetime
import duckdb
import pandas as pd

# Columns stamped with the processing clock; they differ run to run.
CLOCK_COLUMNS = {"ingestion_timestamp", "alert_timestamp", "silver_load_timestamp", "processing_timestamp"}
RAW_TABLES = ["card_messages", "cardholders", "merchants", "watchlist_sheet", "watchlist_drops"]


def duckdb_tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if type(v).__name__ == "date":
            return str(v)
        return ts.value // 1000
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalized_rows(rows: list[dict], columns: list[str]) -> list[tuple]:
    out = [tuple(_norm_value(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[dict], list[str]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()], cols


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, date_types()) or isinstance(b, date_types()):
        return str(a) == str(b)
    return a == b


def date_types():
    import datetime
    return (datetime.date,)


def diff(spark_df, con, sql: str, ignore: set[str] = frozenset()) -> str | None:
    """None when the Spark result equals the SQL result as a multiset; else a description."""
    drows, dcols = duck_rows(con, sql)
    cols = [c for c in spark_df.columns if c not in CLOCK_COLUMNS and c not in ignore]
    missing = [c for c in cols if c not in dcols]
    if missing:
        return f"columns missing from reference SQL: {missing}"
    srows = normalized_rows(spark_rows(spark_df.select(*cols)), cols)
    rrows = normalized_rows(drows, cols)
    if len(srows) != len(rrows):
        return f"row count {len(srows)} != reference {len(rrows)}"
    for s, r in zip(srows, rrows):
        if len(s) != len(r) or not all(_close(a, b) for a, b in zip(s, r)):
            return f"first differing row:\n spark {s}\n ref   {r}"
    return None
