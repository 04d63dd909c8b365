"""Keyed-collection operators: the DataFrame forms of map, filter, flatMap,
join, reduce, reduceByKey and groupByKey.

Each one stays inside Spark's JVM expressions, so it is code-generated and
combined map-side where an aggregate allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_tokens(df: DataFrame, text: str, keep: Sequence[str], sep: str = " ") -> DataFrame:
    """One row per token of ``text`` split at every ``sep``; empty tokens are kept.

    ``pos`` is the 1-based place of the token.  Null text gives no rows.
    """
    import re

    parts = F.split(F.col(text), re.escape(sep), -1)
    return df.select(*keep, F.posexplode(parts).alias("_p", "token")).select(
        *keep, (F.col("_p") + 1).cast("int").alias("pos"), "token"
    )


def token_counts(tokens: DataFrame, owner: str) -> DataFrame:
    """Occurrences and distinct owners per non-empty token."""
    return (
        tokens.where(F.col("token") != "")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct(owner).alias("users"))
    )


def join_by_key(left: DataFrame, right: DataFrame, key: str, null_safe: bool = True, how: str = "inner") -> DataFrame:
    """Equi-join on ``key``; repeated keys multiply.  Null keys match each other when ``null_safe``."""
    l, r = left.alias("l"), right.alias("r")
    cond = F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")) if null_safe else F.col(f"l.{key}") == F.col(f"r.{key}")
    return l.join(r, cond, how)


def reduce_sum(df: DataFrame, value: str, out: str = "total") -> DataFrame:
    """Sum of a whole column with the row count; an empty input gives a null sum."""
    return df.agg(F.sum(value).alias(out), F.count(F.lit(1)).alias("rows"))


def reduce_by_key(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Sum per key, combined on each executor before the shuffle."""
    return df.groupBy(key).agg(F.sum(value).alias(out))


def group_by_key(df: DataFrame, key: str, value: str, order: Sequence[str], out: str = "values") -> DataFrame:
    """All values of each key as one ordered list, keeping duplicates and nulls.

    Values are wrapped in a struct with their ordering columns so that
    ``collect_list`` keeps nulls and ``array_sort`` gives a repeatable order
    (nulls first within each ordering column, NaN after all numbers).
    """
    item = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    gathered = df.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias("_l"))
    return gathered.select(
        key,
        F.size("_l").cast("bigint").alias("n"),
        F.transform("_l", lambda s: s["_v"]).alias(out),
    )


def distinct_count_approx(df: DataFrame, groups: Sequence[str | Column], item: str, rsd: float = 0.01, out: str = "count") -> DataFrame:
    """HyperLogLog++ distinct count per group, bounded memory at any scale."""
    return df.groupBy(*groups).agg(F.approx_count_distinct(item, rsd).cast("bigint").alias(out))
