"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("contact_answers", "income_rows", "crime_report_lines")


def canonical(value) -> str:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return "<null>"
    if value is pd.NaT:
        return "<null>"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, float):
        return f"{round(value, 6):.6f}"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return canonical(value.item())
    return str(value)


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(canonical(v) for v in row) for row in df.collect())


def rows_of_duckdb(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = sorted(tuple(canonical(v) for v in row) for row in cur.fetchall())
    return names, rows
