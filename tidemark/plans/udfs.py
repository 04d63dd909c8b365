"""Caller-function jobs, shown on the bar and user tables.

Each takes the caller's Python function; the defaults reproduce element-wise
examples whose built-in equivalents exist elsewhere in the package, which
makes the slow path easy to check against the fast one.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import udfs as X
from tidemark.sources.tables import read_table


def _double(v):
    return v * 2


def _is_even(v):
    return v % 2 == 0


def _tokens(rec: dict):
    name = rec.get("name")
    if name is None:
        return []
    return [(i + 1, tok) for i, tok in enumerate(name.split(" "))]


def udf_map_filter(spark: SparkSession, data_dir: str, fn: Callable = _double,
                   predicate: Callable = _is_even) -> DataFrame:
    """Bars whose volume passes ``predicate``, with ``fn(volume)`` as ``mapped``."""
    bars = read_table(spark, data_dir, "fuel_bars").select("instrument_id", "Date", "volume")
    kept = X.filter_rows(bars, predicate, ["volume"])
    return X.map_column(kept, fn, ["volume"], "mapped", "bigint")


def udtf_flat_map(spark: SparkSession, data_dir: str, fn: Callable = _tokens) -> DataFrame:
    """Zero or more rows per user from ``fn`` (default: name tokens with their position)."""
    users = read_table(spark, data_dir, "app_users").select("user_id", "name")
    return X.flat_map(users, fn, "pos int, token string", keep=["user_id"])


def udaf_reduce(spark: SparkSession, data_dir: str, fn: Callable = operator.add) -> DataFrame:
    """Fold bar volumes per product with ``fn`` (default: addition)."""
    bars = read_table(spark, data_dir, "fuel_bars").select("product", "volume")
    return X.fold(bars, "volume", fn, key="product", out="folded").withColumn("folded", F.col("folded").cast("bigint"))
