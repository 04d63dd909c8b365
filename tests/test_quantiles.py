"""Exact distributed quantile against brute force, and the approximate sketch's rank band."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from tidemark.operators.quantiles import approx_quantile, exact_quantile
from tidemark.session import new_run_dir


def brute(values, q: Fraction):
    vals = sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))
    if not vals:
        return None
    k = max(1, -((-q.numerator * len(vals)) // q.denominator))
    return vals[k - 1]


def test_lower_median_of_four(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 8.0), ("a", None), ("a", float("nan"))],
                               "g string, v double")
    row = exact_quantile(df, ["g"], "v", Fraction(1, 2)).collect()[0]
    assert row["quantile"] == 2.0 and row["n"] == 4


def test_matches_brute_force_with_skewed_group(spark):
    rng = random.Random(7)
    rows = []
    # One hot group holds a third of the rows; values include repeats and wide ranges.
    for g, n in [("hot", 3000), ("b", 1000), ("c", 10), ("d", 1), ("e", 2)]:
        for _ in range(n):
            rows.append((g, rng.choice([rng.random() * 1e6, float(rng.randint(0, 50)), rng.gauss(0, 1e-6)])))
    rows += [("f", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    for q in (Fraction(3, 4), Fraction(1, 2), Fraction(1, 100), Fraction(1, 1)):
        got = {r["g"]: r["quantile"] for r in exact_quantile(df, ["g"], "v", q).collect()}
        for g in {"hot", "b", "c", "d", "e"}:
            assert got[g] == brute([v for gg, v in rows if gg == g], q), (g, q)
        assert "f" not in got


def test_integer_column_keeps_type(spark):
    df = spark.createDataFrame([("x", v) for v in [10, 20, 30, 40]], "g string, v bigint")
    out = exact_quantile(df, ["g"], "v", Fraction(3, 4), out="t")
    assert dict(out.dtypes)["t"] == "bigint"
    assert out.collect()[0]["t"] == 30


def test_unchanged_after_repartition(spark):
    rng = random.Random(3)
    rows = [("k", float(rng.randint(0, 10**6))) for _ in range(5000)]
    df = spark.createDataFrame(rows, "g string, v double")
    a = exact_quantile(df, ["g"], "v", Fraction(3, 4)).collect()[0]["quantile"]
    b = exact_quantile(df.repartition(13), ["g"], "v", Fraction(3, 4)).collect()[0]["quantile"]
    assert a == b == brute([v for _, v in rows], Fraction(3, 4))


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_approx_within_rank_band(spark, parts):
    df = spark.createDataFrame([("g", i) for i in range(1, 1001)], "g string, v bigint").repartition(parts)
    row = approx_quantile(df, ["g"], "v", 0.75, 0.05, out="p").collect()[0]
    assert 700 <= row["p"] <= 800 and row["n"] == 1000


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "g string, v double")
    assert exact_quantile(df, ["g"], "v", 0.75).count() == 0
    assert approx_quantile(df, ["g"], "v", 0.75).count() == 0


def test_null_group_large_integers_and_many_groups(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([(None, big), (None, big + 2), ("a", big), ("a", -big)], "g string, v bigint")
    assert {r["g"]: (r["n"], r["quantile"]) for r in exact_quantile(df, ["g"], "v", Fraction(1, 2)).collect()} == {None: (2, big), "a": (2, -big)}
    many = spark.range(75_000).selectExpr("id div 3 as g", "id as v")
    wrong = exact_quantile(many, ["g"], "v", Fraction(1, 2)).where("quantile <> 3 * g + 1 or n <> 3")
    assert wrong.count() == 0 and exact_quantile(many, ["g"], "v", 0.5).count() == 25_000


def test_bracket_is_exact_on_a_large_group(spark):
    df = spark.range(300_000).selectExpr("'g' as g", "cast(id * 7919 % 300007 as double) as v")
    values = sorted(i * 7919 % 300007 for i in range(300_000))
    for q in (Fraction(1, 100), Fraction(3, 4), Fraction(1, 1)):
        assert exact_quantile(df, ["g"], "v", q).first()["quantile"] == values[-(-q.numerator * 300_000 // q.denominator) - 1]


def test_values_are_not_shuffled_to_meet_their_group(spark):
    """With a broadcast limit between the two sizes, only the small side moves."""
    from tidemark.operators.impute import impute

    path = new_run_dir(spark, "values")
    spark.range(300_000).selectExpr("id % 3 as g", "id as other", "if(id % 7 = 0, null, rand(1)) as v").write.parquet(path)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        for found in (exact_quantile(spark.read.parquet(path), ["g"], "v", 0.5), impute(spark.read.parquet(path), "g", ["v"], "mean")):
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
            assert found.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
