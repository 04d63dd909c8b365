"""Property and differential checks: dates vs a Python rule, quantiles vs brute
force, imputation vs pyspark.ml's Imputer, keyed join vs the RDD API."""

from __future__ import annotations

import datetime as dt
import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions.dates import lenient_trade_date
from tidemark.operators import keyed as K
from tidemark.operators import power
from tidemark.operators.impute import impute
from tidemark.operators.quantiles import exact_quantile

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_trade_date(text):
    if text is None:
        return None
    head = text.strip(" \t\n\r\f\v")[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return None
    try:
        return dt.date(int(head[:4]), int(head[5:7]), int(head[8:10]))
    except ValueError:
        return None


date_texts = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, tail, pad: " " * pad + f"{y:04d}-{m:02d}-{d:02d}" + tail + " " * pad,
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", " 00:00:00", "T00:00:00-05:00", "x"]), st.integers(0, 2)),
    st.text(alphabet="0123456789-/ :Tn/a#", max_size=14),
)


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=30))
def test_lenient_date_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(lenient_trade_date("d")).collect()]
    assert got == [python_trade_date(t) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(-50, 50)), min_size=1, max_size=60),
       st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1, 10), Fraction(1, 1)]))
def test_exact_quantile_property(spark, rows, q):
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r["g"]: r["quantile"] for r in exact_quantile(df, ["g"], "v", q).collect()}
    for g in {g for g, _ in rows}:
        vals = sorted(v for gg, v in rows if gg == g)
        k = max(1, -((-q.numerator * len(vals)) // q.denominator))
        assert got[g] == vals[k - 1]


def test_grouped_median_matches_ml_imputer_per_group(spark):
    from pyspark.ml.feature import Imputer

    rows = [("a", float(v)) for v in [1, 2, 4, 8, 16]] + [("a", None)] + \
           [("b", float(v)) for v in [3, 3, 5, 100]] + [("b", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    ours = {r["g"]: r["x"] for r in impute(df, "g", ["x"], "median").collect() if r["x"] is not None}
    for g in ("a", "b"):
        part = df.where(df.g == g)
        model = Imputer(inputCols=["x"], outputCols=["x_ml"], strategy="median", relativeError=0.0).fit(part)
        filled = [r["x_ml"] for r in model.transform(part).collect()]
        ours_g = sorted(r["x"] for r in impute(part, "g", ["x"], "median").collect())
        assert ours_g == sorted(filled)
    assert ours


def test_join_matches_rdd_join(spark):
    left = [("a", 1), ("a", 2), (None, 3), ("b", 4), ("c", 5)]
    right = [("a", 10), ("a", 20), ("a", 30), (None, 40), ("b", 50)]
    sc = spark.sparkContext
    want = sorted(sc.parallelize(left).join(sc.parallelize(right)).collect(), key=str)
    l_df = spark.createDataFrame(left, "k string, v int")
    r_df = spark.createDataFrame(right, "k string, w int")
    got = sorted(((r["k"], (r["v"], r["w"])) for r in K.join_by_key(l_df, r_df, "k").select("l.k", "v", "w").collect()),
                 key=str)
    assert got == want


def test_names_given_group_by_group_equal_one_list(spark):
    """Made-up names that collide through case, replaced letters and numbers at the end."""
    names = ["a", "A", "a_2", "a_2_2", "A 2", "a-2", "a_3", "é", "ü", "__", "日本", "_2", "_", "timestamp", "Time stamp", "TIMESTAMP", "timestamp_2",
             "Wind onshore", "Wind-onshore", "wind_onshore_2", "a_02", "", "2", "_3", "😀"]
    found = power.named_columns(spark.createDataFrame([(n,) for n in [*names, *names[:5], None]], "name string").repartition(5))
    assert sorted(map(tuple, found.collect())) == sorted(power.column_names(names))
