"""Compare a Spark result with DuckDB SQL over the same table folder."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{data_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, str):
        return _norm(float(v), digits)
    return v


def rows_of_spark(df, digits: int = 9, columns: list[str] | None = None):
    """Rows as a multiset; with ``columns`` (same names, any order) they are taken in that order."""
    if columns is not None and sorted(columns) == sorted(df.columns):
        df = df.select(*[f"`{c}`" for c in columns])
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def columns_of_duck(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(sql).description]


def rows_of_duck(con, sql: str, digits: int = 9):
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.5g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def same_rows(a: Counter, b: Counter) -> bool:
    """Equal as multisets, floats compared with a relative tolerance."""
    if a == b:
        return True
    ra, rb = sorted(a.elements(), key=lambda r: repr(_coarse(r))), sorted(b.elements(), key=lambda r: repr(_coarse(r)))
    return len(ra) == len(rb) and all(_close(x, y) for x, y in zip(ra, rb))


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_s = list((spark_rows - duck_rows).elements())[:limit]
    only_d = list((duck_rows - spark_rows).elements())[:limit]
    return (f"spark={sum(spark_rows.values())} duck={sum(duck_rows.values())}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}")
