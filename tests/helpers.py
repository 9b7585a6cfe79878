"""Comparison helpers shared by the tests."""

import datetime
import math
import os

import duckdb


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6) + 0.0
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def rows_of(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_sort_key)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    result = con.execute(sql)
    cols = [c[0] for c in result.description]
    rows = sorted((tuple(normalise(v) for v in r) for r in result.fetchall()), key=_sort_key)
    return cols, rows
