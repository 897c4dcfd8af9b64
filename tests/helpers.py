"""Comparison helpers: rows of a Spark result or a DuckDB query as sortable tuples."""

import datetime
import math
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows(df, columns=None):
    """Sorted, normalised rows of a Spark DataFrame."""
    if columns:
        df = df.select(*columns)
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck(data_dir: str, sql: str):
    """Columns and sorted rows of ``sql`` over the parquet tables of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    out = sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=_key)
    con.close()
    return cols, out
