"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pandas as pd

TABLES = ["charge_detail", "accounting_units", "release_archives", "fee_pages", "landed_files", "value_history"]


def _norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def rows_of_duckdb(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    result = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in row) for row in result), key=repr)
