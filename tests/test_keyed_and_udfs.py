"""Keyed operators (join, reduce, group, split) and the caller-function slow path."""

from __future__ import annotations

import operator

from pyspark.sql import functions as F

import pytest

from tidemark.operators import keyed as K
from tidemark.operators import udfs as X


def test_join_multiplies_and_matches_null_keys(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "k string, v int")
    right = spark.createDataFrame([("a", 10), ("a", 20), ("a", 30), (None, 40)], "k string, w int")
    rows = K.join_by_key(left, right, "k").select("l.k", "v", "w").collect()
    assert len([r for r in rows if r["k"] == "a"]) == 6
    assert [(r["v"], r["w"]) for r in rows if r["k"] is None] == [(3, 40)]
    assert K.join_by_key(left, right, "k", null_safe=False).count() == 6


def test_reduce_sum_empty_is_null(spark):
    empty = spark.createDataFrame([], "v bigint")
    row = K.reduce_sum(empty, "v").collect()[0]
    assert row["total"] is None and row["rows"] == 0
    nums = spark.createDataFrame([(i,) for i in range(1, 6)], "v bigint")
    assert K.reduce_sum(nums, "v").collect()[0]["total"] == 15


def test_reduce_and_group_by_key(spark):
    df = spark.createDataFrame([("a", 1, 1), ("b", 1, 2), ("a", 2, 3), ("a", None, 0)], "k string, v int, o int")
    sums = {r["k"]: r["total"] for r in K.reduce_by_key(df, "k", "v").collect()}
    assert sums == {"a": 3, "b": 1}
    groups = {r["k"]: r["values"] for r in K.group_by_key(df, "k", "v", order=["o"]).collect()}
    assert groups == {"a": [None, 1, 2], "b": [1]}


def test_split_keeps_empty_tokens(spark):
    df = spark.createDataFrame([(1, "hello world"), (2, " a  b "), (3, ""), (4, None)], "id int, t string")
    got = [(r["id"], r["pos"], r["token"]) for r in K.split_tokens(df, "t", ["id"]).orderBy("id", "pos").collect()]
    assert got == [(1, 1, "hello"), (1, 2, "world"), (2, 1, ""), (2, 2, "a"), (2, 3, ""), (2, 4, "b"),
                   (2, 5, ""), (3, 1, "")]


def test_caller_map_and_filter(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, None]], "x bigint")
    kept = X.filter_rows(df, lambda x: x % 2 == 0, ["x"])
    mapped = X.map_column(kept, lambda x: x * 2, ["x"], "y", "bigint")
    assert sorted((r["x"], r["y"]) for r in mapped.collect()) == [(2, 4), (4, 8)]


def test_caller_flat_map_matches_builtin_split(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None), (3, "x")], "id int, t string")
    out = X.flat_map(df, lambda r: [] if r["t"] is None else [(i + 1, s) for i, s in enumerate(r["t"].split(" "))],
                     "pos int, token string", keep=["id"])
    builtin = K.split_tokens(df.where(F.col("t").isNotNull()), "t", ["id"])
    assert sorted(out.collect()) == sorted(builtin.collect())


def test_fold_matches_sum_even_with_a_hot_key(spark):
    rows = [("hot", i) for i in range(3000)] + [("b", i) for i in range(10)] + [("c", None)]
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(6)
    folded = {r["k"]: r["folded"] for r in X.fold(df, "v", operator.add, key="k").collect()}
    assert folded == {"hot": sum(range(3000)), "b": 45, "c": None}
    assert X.fold(df, "v", max).collect()[0]["folded"] == 2999
    empty = spark.createDataFrame([], "v bigint")
    assert X.fold(empty, "v", operator.add).collect()[0]["folded"] is None


def test_caller_functions_get_declared_types(spark):
    df = spark.createDataFrame([("k", 1), ("k", None), (None, 3), ("n", None)], "k string, x bigint").coalesce(1)
    assert [r["y"] for r in X.map_column(df, str, ["x"], "y", "string").collect()] == ["1", None, "3", None]
    assert [r["t"] for r in X.flat_map(df, lambda r: [(repr(r["x"]),)], "t string").collect()] == ["1", "None", "3", "None"]
    longest = X.fold(df.selectExpr("k", "x").union(df), "x", lambda a, b: int(f"{a}{b}") if a < b else a, "k")
    assert {r["k"]: r["folded"] for r in longest.collect()} == {"k": 1, None: 3, "n": None}
