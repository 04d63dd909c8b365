"""Price-bar operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tidemark.functions.dates import lenient_trade_date
from tidemark.functions.numeric import intraday_return
from tidemark.operators import bars as B
from tidemark.operators import timeseries as T
from tidemark.operators.impute import impute
from tidemark.plans.bars import volume_threshold

RAW_DDL = ("instrument_id bigint, product string, Date string, open double, high double, low double, "
           "close double, volume bigint, source_file string, loaded_at timestamp")
T0 = dt.datetime(2024, 1, 1)


def bar(iid=1, product="CRUDE", date="2024-01-02", o=1.0, h=2.0, lo=0.5, c=1.5, v=10, src="f.csv", at=T0):
    return (iid, product, date, o, h, lo, c, v, src, at)


def test_lenient_dates(spark):
    texts = ["2024-02-29", "2024-02-29 00:00:00", "2024-02-29T00:00:00-05:00", "  2024-02-29  ",
             "02/29/2024", "2023-02-30", "n/a", "", None, "#VALUE!"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(lenient_trade_date("d")).collect()]
    leap = dt.date(2024, 2, 29)
    assert got == [leap, leap, leap, leap, None, None, None, None, None, None]


def test_intraday_return(spark):
    df = spark.createDataFrame([(50.0, 51.0), (0.0, 5.0), (None, 1.0), (float("nan"), 1.0)], "o double, c double")
    got = [r[0] for r in df.select(intraday_return("o", "c")).collect()]
    assert got[0] == 0.02 and got[1] is None and got[2] is None and math.isnan(got[3])


def test_latest_delivery_wins_whatever_the_order(spark):
    rows = [
        bar(c=1.0, at=T0, src="landing/bars/a.csv"),
        bar(c=2.0, at=T0 + dt.timedelta(days=3), src="landing/bars/corrections/a.csv"),
        bar(c=1.0, at=T0, src="landing/bars/a.csv"),                  # exact repeat
        bar(date="bad", c=9.0, at=T0 + dt.timedelta(days=9)),          # rejected: date
        bar(h=1.0, lo=2.0, c=8.0, at=T0 + dt.timedelta(days=9)),       # rejected: high < low
        bar(o=float("nan"), c=3.0, date="2024-01-03"),
    ]
    raw = spark.createDataFrame(rows, RAW_DDL)
    clean = {(r["trade_date"]): r for r in B.clean_bars(raw.orderBy(F.rand(1))).collect()}
    assert clean[dt.date(2024, 1, 2)]["close"] == 2.0
    assert clean[dt.date(2024, 1, 3)]["open"] is None
    reasons = sorted(r["reason"] for r in B.rejected_rows(raw).collect())
    assert reasons == ["bad_date", "inverted"]


def test_threshold_from_baseline_serves_all_products(spark):
    rows = [bar(product="CRUDE", v=v) for v in (10, 20, 30, 40)] + [bar(product="GAS", v=v) for v in (1, 30, 31)]
    raw = spark.createDataFrame(rows, RAW_DDL)
    t = volume_threshold(raw, "CRUDE", exact=True)
    assert t == 30
    kept = sorted(r["volume"] for r in B.above_volume(raw, t).collect())
    assert kept == [31, 40]
    assert volume_threshold(raw, "NONE", exact=True) is None
    assert B.above_volume(raw, None).count() == 0


def test_seven_row_average_spans_gaps(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in (0, 1, 2, 10, 11, 30, 31, 60)]
    df = spark.createDataFrame([(1, d, float(i + 1)) for i, d in enumerate(days)],
                               "instrument_id bigint, trade_date date, close double")
    got = [r["7D_MA_Close"] for r in T.moving_average(df).orderBy("trade_date").collect()]
    assert got == [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0]


def test_impute_median_mean_and_all_missing_group(spark):
    vals = [1.0, 2.0, 4.0, 8.0, None, float("nan")]
    rows = [bar(product="A", o=v, c=v, v=None if v is None or math.isnan(v) else int(v)) for v in vals]
    rows += [bar(product="B", o=None, c=None, v=None)]
    raw = spark.createDataFrame(rows, RAW_DDL)
    med = impute(raw, "product", ["open", "close", "volume"], "median").collect()
    mean = impute(raw, "product", ["open", "close", "volume"], "mean").collect()
    a_med = sorted(r["open"] for r in med if r["product"] == "A")
    assert a_med == [1.0, 2.0, 2.0, 2.0, 4.0, 8.0]
    a_mean = sorted(r["open"] for r in mean if r["product"] == "A")
    assert a_mean == [1.0, 2.0, 3.75, 3.75, 4.0, 8.0]
    assert sorted(r["volume"] for r in mean if r["product"] == "A") == [1, 2, 3, 3, 4, 8]
    b = [r for r in med if r["product"] == "B"][0]
    assert b["open"] is None and b["volume"] is None


def test_gaps_and_log_returns(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 8)]
    df = spark.createDataFrame([(1, d, c) for d, c in zip(days, [1.0, 2.0, None])],
                               "instrument_id bigint, trade_date date, close double")
    g = T.gaps(df, 4).collect()
    assert [(r["prev_date"], r["trade_date"], r["gap_days"]) for r in g] == [(days[1], days[2], 6)]
    lr = [r["log_return"] for r in T.with_log_return(df).orderBy("trade_date").collect()]
    assert lr[0] is None and abs(lr[1] - math.log(2.0)) < 1e-12 and lr[2] is None


def test_impute_mode_and_renamed_outputs(spark):
    vals = [1.0, 2.0, 2.0, 4.0, 4.0, None]
    raw = spark.createDataFrame([bar(product="A", o=v, c=v, v=None if v is None else int(v)) for v in vals], RAW_DDL)
    out = impute(raw, "product", ["open", "volume"], "mode", outputs=["open_filled", "volume_filled"]).collect()
    assert sorted(r["open_filled"] for r in out) == [1.0, 2.0, 2.0, 2.0, 4.0, 4.0]
    assert sorted(r["volume_filled"] for r in out) == [1, 2, 2, 2, 4, 4]
    assert sum(r["open"] is None for r in out) == 1
