"""Compare a Spark query with reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["daily_bars", "vendor_bars", "fetch_log", "master_snapshots", "quote_pages",
          "code_names", "listing_sh", "listing_sz", "listing_bj"]


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return sorted((_norm(a), _norm(b)) for a, b in v)
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            return sorted((_norm(k), _norm(x)) for k, x in zip(v["key"], v["value"]))
        return sorted((_norm(k), _norm(x)) for k, x in v.items())
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(spark_df, con, sql, columns=None):
    """Assert that both sides hold the same rows (as multisets), floats within 1e-9."""
    columns = columns or spark_df.columns
    left = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    picks = [names.index(c) for c in columns]
    right = [tuple(_norm(row[i]) for i in picks) for row in cur.fetchall()]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} sql {len(right)}"
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    for a, b in zip(left, right):
        assert all(_same(x, y) for x, y in zip(a, b)), f"rows differ:\n spark {a}\n sql   {b}"
