"""Contract changes, drawdowns, curves, known prices, catch-up plans and split windows on small rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import curves as C
from tidemark.operators import power as P
from tidemark.operators import timeseries as T
from tidemark.operators import users as U
from tidemark.plans.markets import generation_prices
from tidemark.plans.power import refetch_plan

BARS = "product string, trade_date date, instrument_id bigint, close double"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def bars(spark, rows):
    return spark.createDataFrame([(p, day(d), i, c) for p, d, i, c in rows], BARS)


def test_index_moves_with_prices_and_not_with_the_contract(spark):
    active = [("A", "2024-01-01", 1, 10.0), ("A", "2024-01-02", 1, 11.0), ("A", "2024-01-03", 2, 55.0), ("A", "2024-01-04", 2, None),
              ("A", "2024-01-05", 2, 66.0), ("A", "2024-01-08", 3, 7.0), ("B", "2024-01-02", 9, 3.0)]
    other = [("A", "2024-01-02", 2, 50.0), ("A", "2024-01-05", 3, 0.0)]
    rows = C.return_index(bars(spark, active), bars(spark, active + other)).orderBy("product", "trade_date").collect()
    assert [(r["product"], r["trade_date"].day, round(r["factor"], 9), round(r["index_value"], 9)) for r in rows] == [
        ("A", 1, 1.0, 100.0), ("A", 2, 1.1, 110.0), ("A", 3, 1.1, 121.0), ("A", 5, 1.2, 145.2), ("A", 8, 1.0, 145.2), ("B", 2, 1.0, 100.0)]


def test_drawdowns_start_after_the_high_and_may_stay_open(spark):
    values = [100, 90, 80, 80 * (1 + 1e-12), 100, 100 * (1 - 1e-12), 120, 60]
    index = spark.createDataFrame([("A", day(f"2024-01-0{i}"), float(v)) for i, v in enumerate(values, 1)],
                                  "product string, trade_date date, index_value double")
    rows = C.drawdowns(index.unionByName(index.where("index_value >= 100").withColumn("product", F.lit("flat")).limit(1))).collect()
    assert sorted((r["product"], r["peak_date"].day, r["trough_date"].day, r["recovery_date"] and r["recovery_date"].day, r["days"],
                   round(r["drawdown"], 9)) for r in rows) == [("A", 1, 3, 5, 3, -0.2), ("A", 7, 8, None, 1, -0.5)]


def test_curve_skips_expired_and_missing_months(spark):
    months = spark.createDataFrame([(i, day(m)) for i, m in enumerate(["2024-01-01", "2024-02-01", "2024-04-01", "2024-04-01", "2024-05-01"])],
                                   "instrument_id bigint, contract_month date")
    clean = bars(spark, [("A", "2024-01-15", 0, 9.0), ("A", "2024-01-15", 1, 10.0), ("A", "2024-01-15", 2, 12.0), ("A", "2024-01-15", 3, 14.0),
                         ("A", "2024-01-15", 4, 99.0), ("A", "2024-02-01", 1, 1.0), ("A", "2024-02-01", 2, 2.0), ("A", "2024-02-01", 77, 3.0)])
    rows = C.term_structure(clean, months).collect()
    assert [tuple(r) for r in rows] == [("A", day("2024-01-15"), day("2024-02-01"), day("2024-04-01"), 10.0, 13.0, 3.0)]


def test_a_price_counts_from_its_day_on_however_old_it_gets(spark):
    daily = spark.createDataFrame([("de", day(d), s, 1.0) for d in ("2024-01-01", "2024-01-02", "2024-06-30", "2024-07-01", "2025-01-01")
                                   for s in ("gas", "coal")], "country string, day date, series string, mean_value double")
    active = bars(spark, [("G", "2024-01-02", 1, 5.0), ("G", "2024-07-01", 2, 6.0), ("G", "2024-07-02", 2, None), ("G", "2026-01-01", 2, 8.0),
                          ("K", "2025-06-01", 3, 7.0), ("other", "2024-01-01", 4, 1.0)])
    rows = generation_prices(daily, active, {"gas": "G", "coal": "K"}).collect()
    found = {(str(r["day"]), r["series"]): (r["price_date"] and str(r["price_date"]), r["close"]) for r in rows}
    assert len(rows) == 10 and all(found[d, "coal"] == (None, None) for d, s in found)
    assert [found[d, "gas"] for d in ("2024-01-01", "2024-01-02", "2024-06-30", "2024-07-01", "2025-01-01")] == [
        (None, None), ("2024-01-02", 5.0), ("2024-01-02", 5.0), ("2024-07-01", 6.0), ("2024-07-01", 6.0)]
    assert generation_prices(daily.limit(0), active, {"gas": "G"}).count() == 0


@pytest.mark.parametrize("stretch", ["month", "quarter", "year"])
def test_split_windows_give_the_same_averages(spark, stretch):
    pick = random.Random(7)
    # Made-up series: days apart, years apart, several rows on one day, repeated rows and missing values.
    rows = [(s, day("2015-01-01") + dt.timedelta(days=pick.choice([0, 1, 30, 700, 3000]) + pick.randint(0, 40)), pick.randint(0, 3),
             pick.choice([None, *map(float, range(20))]), i) for s in range(4) for i in range(120)]
    df = spark.createDataFrame(rows + rows[:5], "k int, d date, n int, close double, tag int").repartition(3)
    order = ["d", "n", "close"]
    whole = T.moving_average(df, "close", 7, ["k"], order, "ma", None)
    split = T.moving_average(df, "close", 7, ["k"], order, "ma", None, stretch)
    assert split.columns == whole.columns
    columns = ["k", *order, "ma"]
    assert sorted(map(str, split.select(columns).collect())) == sorted(map(str, whole.select(columns).collect()))


def test_four_quarter_hours_weigh_as_much_as_an_hour(spark):
    start = dt.datetime(2024, 1, 31, 22, tzinfo=dt.timezone.utc)
    rows = [("de", "Wind", start, 10.0), *[("de", "Wind", start + dt.timedelta(minutes=60 + 15 * i), v) for i, v in enumerate([1.0, None, 3.0, 5.0])],
            ("de", "Wind", start + dt.timedelta(hours=2), -4.0), ("de", "Wind", start + dt.timedelta(hours=3), None),
            ("de", "Renewable Share", start, 50.0), ("de", "Empty", start, None)]
    latest = spark.createDataFrame(rows, "country string, series string, ts timestamp, value double")
    assert sorted(tuple(r) for r in P.monthly_energy(latest).collect()) == [
        ("de", day("2024-01-01"), "Wind", 2, 13.0), ("de", day("2024-02-01"), "Wind", 1, -4.0)]


def test_only_short_gaps_between_hours_are_filled(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    latest = spark.createDataFrame([("de", "Wind", start + dt.timedelta(hours=h), v) for h, v in [(1, 10.0), (4, 40.0), (8, 80.0), (13, 0.0)]],
                                   "country string, series string, ts timestamp, value double")
    rows = sorted((int(r["hour"].timestamp() - start.timestamp()) // 3600, r["value"], r["filled"]) for r in P.hourly_series(latest).collect())
    assert rows == [(1, 10.0, False), (2, 20.0, True), (3, 30.0, True), (4, 40.0, False), (5, 50.0, True), (6, 60.0, True), (7, 70.0, True),
                    (8, 80.0, False), (13, 0.0, False)]


def test_catch_up_requests_hold_exactly_the_uncovered_days(spark):
    asked = [(1, "public_power", "de", "2024-01-02", "2024-01-04"), (2, "public_power", "de", "2024-01-06", "2024-01-07"),
             (3, "total_power", "de", "2024-01-01", "2024-01-02"), (4, "public_power", "fr", "2024-01-01", "2024-01-08"),
             (5, "public_power", "at", "2024-01-07", "2024-01-08"), (6, "public_power", "de", "2024-01-03", "2024-01-04")]
    requests = spark.createDataFrame(asked, "request_id bigint, endpoint string, country string, start_date string, end_date string")
    # Made-up answers: request 5 only got an error page.
    good = '{"unix_seconds": [0], "production_types": [{"name": "Solar", "data": [1]}]}'
    responses = spark.createDataFrame([(i, i, 503 if i == 5 else 200, "application/json", "<html>" if i == 5 else good) for i in (1, 1, 2, 3, 4, 5, 6)],
                                      "response_id bigint, request_id bigint, status int, content_type string, body string")
    rows = sorted((r["country"], r["start"], r["end"], r["days"]) for r in refetch_plan(requests, responses).collect())
    assert rows == [("at", "2024-01-01", "2024-01-08", 7), ("de", "2024-01-01", "2024-01-02", 1), ("de", "2024-01-04", "2024-01-06", 2),
                    ("de", "2024-01-07", "2024-01-08", 1)]


def test_history_does_not_depend_on_arrival_or_on_where_it_is_split(spark):
    pick = random.Random(3)
    t0 = dt.datetime(2025, 1, 1)
    # A made-up feed with one very busy user, copies, late arrivals and operations that are not known.
    changes = [(i, pick.choice([1, 1, 1, 2, 3, 50]), pick.choice(["insert", " UPDATE", "delete", "upsert", "merge"]), f"n{i}", f"e{i}",
                i // 2, t0 + dt.timedelta(hours=i)) for i in range(400)]
    changes += pick.sample(changes, 40)
    pick.shuffle(changes)
    users = spark.createDataFrame([(u, f"u{u}", None, t0 - dt.timedelta(days=u)) for u in (1, 2, 9)],
                                  "user_id bigint, name string, email string, created_at timestamp")
    feed = spark.createDataFrame(changes, "change_id bigint, user_id bigint, op string, name string, email string, seq bigint, changed_at timestamp")
    whole = sorted(map(tuple, U.user_history(users, feed).collect()), key=str)
    assert whole == sorted(map(tuple, U.user_history(users, feed.orderBy("name"), stretch=7).collect()), key=str)
    entries: dict[int, list] = {u: [(f"u{u}", None, t0 - dt.timedelta(days=u), False)] for u in (1, 2, 9)}
    for _, user, op, name, email, _, at in sorted(set(changes), key=lambda c: (c[5], c[0])):
        if op != "merge":
            entries.setdefault(user, []).append((name, email, at, op == "delete"))
    expected = []
    for user, own in entries.items():
        kept = [(name, email, at, after[2]) for (name, email, at, gone), after in zip(own, [*own[1:], (None, None, None)]) if not gone]
        expected += [(user, n, *row) for n, row in enumerate(kept, 1)]
    assert whole == sorted(expected, key=str)
    now = {(r["user_id"], r["name"], r["email"]) for r in U.apply_changes(users, feed).collect()}
    assert now == {(r[0], r[2], r[3]) for r in whole if r[5] is None}
