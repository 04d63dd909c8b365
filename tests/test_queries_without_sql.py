"""Queries with no SQL statement of their result, checked on the sf0.01 tables
against brute force, round trips or their accuracy bounds."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidemark.functions.dates import lenient_trade_date
from tidemark.plans import bars, members, power, udfs
from tidemark.sources.tables import read_table


def _rank_band_ok(values, v, lo_frac, hi_frac):
    """``v`` sits at a 1-based rank within [lo_frac * n, hi_frac * n], rounded outward to whole ranks.

    For small n a narrow band can hold no whole rank (n = 23 and 49-51% give
    11.27..11.73), so the nearest whole ranks on either side are allowed.
    """
    vals = sorted(values)
    n = len(vals)
    lo, hi = math.floor(lo_frac * n), math.ceil(hi_frac * n)
    positions = [i + 1 for i, x in enumerate(vals) if x == v]
    return any(lo <= k <= hi for k in positions)


def test_volume_quantile_approx_within_band(spark, mid_dir):
    raw = read_table(spark, mid_dir, "fuel_bars").select("product", "volume").where(F.col("volume").isNotNull())
    by = defaultdict(list)
    for r in raw.collect():
        by[r["product"]].append(r["volume"])
    out = {r["product"]: r for r in bars.volume_quantile_approx(spark, mid_dir).collect()}
    assert set(out) == set(by)
    for p, r in out.items():
        assert r["n"] == len(by[p])
        assert _rank_band_ok(by[p], r["volume_p75"], 0.70, 0.80), p


def test_series_median_approx_within_band(spark, mid_dir):
    latest = power.latest_readings(spark, mid_dir).where(F.col("value").isNotNull()).collect()
    by = defaultdict(list)
    for r in latest:
        by[(r["country"], r["series"])].append(r["value"])
    out = power.power_series_median_approx(spark, mid_dir).collect()
    assert len(out) == len(by)
    for r in out:
        vals = by[(r["country"], r["series"])]
        assert r["n"] == len(vals)
        assert _rank_band_ok(vals, r["median"], 0.49, 0.51), (r["country"], r["series"])


def test_instruments_per_month_within_bounds(spark, mid_dir):
    raw = read_table(spark, mid_dir, "fuel_bars").select(
        "product", "instrument_id", lenient_trade_date("Date").alias("d")).where(F.col("d").isNotNull())
    exact = defaultdict(set)
    for r in raw.collect():
        exact[(r["product"], r["d"].replace(day=1))].add(r["instrument_id"])
    out = {(r["product"], r["month"]): r["instruments"] for r in bars.instruments_per_month_approx(spark, mid_dir).collect()}
    assert set(out) == set(exact)
    for k, est in out.items():
        true = len(exact[k])
        assert abs(est - true) <= (0.05 if true <= 100 else 0.20) * true, k


def test_group_by_key_closes_brute_force(spark, mid_dir):
    raw = read_table(spark, mid_dir, "fuel_bars").select("instrument_id", "loaded_at", "Date", "close").collect()

    def key(r):
        c = r["close"]
        close_key = (0, 0.0) if c is None else ((2, 0.0) if math.isnan(c) else (1, c))
        return (r["loaded_at"] is not None, r["loaded_at"], r["Date"] is not None, r["Date"] or "", close_key)

    by = defaultdict(list)
    for r in raw:
        by[r["instrument_id"]].append(r)
    out = {r["instrument_id"]: r for r in bars.group_by_key_closes(spark, mid_dir).collect()}
    assert set(out) == set(by)
    for iid, rows in by.items():
        want = [r["close"] for r in sorted(rows, key=key)]
        got = out[iid]["closes"]
        assert out[iid]["n"] == len(want)
        assert [("nan" if x is not None and math.isnan(x) else x) for x in got] == \
               [("nan" if x is not None and math.isnan(x) else x) for x in want]


def test_preview_rows_come_from_the_input(spark, mid_dir):
    raw = Counter(tuple(r) for r in read_table(spark, mid_dir, "fuel_bars").collect())
    prev = Counter(tuple(r) for r in bars.bar_preview(spark, mid_dir).collect())
    assert sum(prev.values()) == min(5, sum(raw.values()))
    assert all(raw[k] >= v for k, v in prev.items())


def test_member_encode_round_trips(spark, mid_dir):
    decoded = {r["doc_id"]: r for r in members.member_json_decode(spark, mid_dir).collect()}
    encoded = members.member_json_encode(spark, mid_dir).collect()
    assert len(encoded) == len(decoded)
    for r in encoded:
        obj, d = json.loads(r["json"]), decoded[r["doc_id"]]
        assert set(obj) == {"id", "name", "age", "is_student", "is_member", "courses", "hobbies", "address"}
        assert obj["address"] == {"city": d["city"], "zip": d["zip"]}
        assert (obj["id"], obj["name"], obj["age"], obj["courses"], obj["hobbies"]) == \
               (d["id"], d["name"], d["age"], d["courses"], d["hobbies"])


def test_pretty_json_keeps_each_body(spark, mid_dir):
    bodies = {r["response_id"]: r["body"] for r in read_table(spark, mid_dir, "power_responses").collect()}
    out = power.power_json_pretty(spark, mid_dir).collect()
    assert out
    for r in out:
        assert json.loads(r["pretty"]) == json.loads(bodies[r["response_id"]])
        assert r["pretty"].startswith("{\n  \"")


def test_wide_table_holds_every_latest_reading(spark, mid_dir):
    latest = power.latest_readings(spark, mid_dir).collect()
    names = {n: c for n, _, c in power.P.column_names([r["series"] for r in latest])}
    wide = {(r["country"], r["timestamp"]): r.asDict() for r in power.power_wide_table(spark, mid_dir).collect()}
    assert len(wide) == len({(r["country"], r["ts"]) for r in latest})
    for r in latest:
        assert wide[(r["country"], r["ts"])][names[r["series"]]] == r["value"]


def test_caller_functions_match_builtins(spark, mid_dir):
    def key(t):
        return tuple(str(x) for x in t)

    mapped = sorted((tuple(r) for r in udfs.udf_map_filter(spark, mid_dir).collect()), key=key)
    even = bars.filter_even_volume(spark, mid_dir).select("instrument_id", "Date", "volume",
                                                             (F.col("volume") * 2).alias("m"))
    assert mapped == sorted((tuple(r) for r in even.collect()), key=key)
    folded = {r["product"]: r["folded"] for r in udfs.udaf_reduce(spark, mid_dir).collect()}
    sums = {r["product"]: r["total_volume"] for r in bars.reduce_by_key_volume(spark, mid_dir).collect()}
    assert folded == sums
    from tidemark.plans import users
    flat = sorted((tuple(r) for r in udfs.udtf_flat_map(spark, mid_dir).collect()), key=key)
    assert flat == sorted((tuple(r) for r in users.flat_map_name_tokens(spark, mid_dir).collect()), key=key)


def test_clean_series_names_follow_the_rules(spark, mid_dir):
    import re as _re

    from tests.oracle import duck
    from tidemark.plans import power_sql

    names = sorted({r[0] for r in duck(mid_dir).execute(
        f"WITH {power_sql.SERIES_CTE} SELECT DISTINCT name FROM series WHERE name IS NOT NULL").fetchall()})
    taken, want = {"timestamp"}, {}
    for n in names:
        clean = _re.sub(r"[^A-Za-z0-9_]", "_", n)
        col, k = clean, 2
        while col.lower() in taken:
            col, k = f"{clean}_{k}", k + 1
        taken.add(col.lower())
        want[n] = (clean, col)
    got = {r["name"]: (r["clean_name"], r["column_name"]) for r in power.power_clean_series_names(spark, mid_dir).collect()}
    assert got == want


def test_schema_report_matches_the_file(spark, mid_dir):
    import pyarrow.parquet as pq

    arrow = pq.read_schema(f"{mid_dir}/fuel_bars.parquet")
    names = {"int64": "bigint", "string": "string", "large_string": "string", "double": "double"}
    got = [(r["position"], r["name"], r["type"]) for r in bars.schema_report(spark, mid_dir).orderBy("position").collect()]
    want = [(i + 1, f.name, "timestamp" if str(f.type).startswith("timestamp") else names[str(f.type)])
            for i, f in enumerate(arrow)]
    assert got == want
