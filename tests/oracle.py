"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["weather_messages", "api_responses", "raw_weather_files", "silver_stream", "silver_batch"]
SQL_DIR = Path(__file__).resolve().parent.parent / "meteolake" / "plans"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """One comparable form for values coming from either engine."""
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(round(x, 6)) if isinstance(x, float) else str(x))
                 for x in row)


def close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, tables_dir: str, sql: str, tol: float = 1e-9) -> list:
    """Rows (as a multiset) that differ between Spark and DuckDB."""
    cols = spark_df.columns
    left = sorted((tuple(norm(r[c]) for c in cols) for r in spark_df.collect()), key=_key)
    dcols, drows = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    right = sorted((tuple(norm(x) for x in r) for r in drows), key=_key)
    if len(left) != len(right):
        return [("row count", len(left), len(right))]
    return [(a, b) for a, b in zip(left, right) if not close(a, b, tol)]
