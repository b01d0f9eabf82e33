"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("ap_records", "client_details", "client_stats", "rf_records", "client_counts",
          "api_pages", "varbinds", "oid_catalog", "trap_varbinds", "agents", "packets",
          "cli_captures")


def data_root(scale: str) -> str:
    """Folder of one scale step, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, v)
    if isinstance(v, dict):
        return (2, tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return (4, v.value // 1000)
    return (5, v)


def rows_of_spark(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(_spark_value(x)) for x in r))
    return out


def _spark_value(x):
    if hasattr(x, "asDict"):
        return {k: _spark_value(v) for k, v in x.asDict().items()}
    if isinstance(x, dict):
        return {k: _spark_value(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_spark_value(v) for v in x]
    if hasattr(x, "timestamp") and hasattr(x, "tzinfo"):
        return pd.Timestamp(x)
    return x


def rows_of_sql(con, sql: str) -> list[tuple]:
    res = con.execute(sql)
    rows = res.fetchall()
    return [tuple(_norm(_duck_value(x)) for x in r) for r in rows]


def _duck_value(x):
    if isinstance(x, dict):
        return {k: _duck_value(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_duck_value(v) for v in x]
    if hasattr(x, "timestamp") and hasattr(x, "tzinfo"):
        return pd.Timestamp(x)
    try:
        import decimal
        if isinstance(x, decimal.Decimal):
            return int(x) if x == x.to_integral_value() else float(x)
    except ImportError:
        pass
    return x


def _sort_key(row):
    return tuple(_coarse(x) for x in row)


def _coarse(v):
    tag, val = v
    if tag == 1:
        return (tag, float(f"{val:.6g}"))
    if isinstance(val, tuple):
        return (tag, tuple(_coarse(x) if isinstance(x, tuple) and len(x) == 2 else x
                           for x in val))
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(df, sql: str, root: str, ordered: bool = False) -> int:
    """Assert equal rows (as multisets unless ``ordered``); returns the row count."""
    con = duck(root)
    cols_sql = [d[0] for d in con.execute(sql).description]
    assert list(df.columns) == cols_sql, (df.columns, cols_sql)
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
    return len(got)
