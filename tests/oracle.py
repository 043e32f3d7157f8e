"""Compare a Spark result with SQL run by DuckDB over the same Parquet
tables (registered as views under their table names)."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "__float__") and not isinstance(v, (str, dt.date, dt.datetime)):
        return _norm(float(v), places)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_rows, duck_rows, places: int = 6):
    """Multiset equality after rounding floats; returns (ok, message)."""
    a = sorted((tuple(_norm(v, places) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, places) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            close = len(x) == len(y) and all(
                (p == q) or (isinstance(p, float) and isinstance(q, float)
                             and math.isclose(p, q, rel_tol=1e-9, abs_tol=10 ** -places))
                for p, q in zip(x, y))
            if not close:
                return False, f"first difference: spark {x} vs sql {y}"
    return True, ""


def compare(spark_df, sql: str, base_dir: str, places: int = 6):
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    con = duck(base_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    assert names == cols, f"columns differ: spark {cols} vs sql {names}"
    return rows_equal(got, want_rows, places)
