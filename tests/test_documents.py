"""JSON checks, member documents and power payloads on small made-up rows.

All payloads below are made up for the tests, including the deliberately
broken ones.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators import members as M
from tidemark.operators import power as P

T0 = dt.datetime(2024, 1, 1)


def test_shapes_and_objects(spark):
    texts = [' {"a": 1} ', "[1, 2]", '"s"', "3.5", "true", "null", "", "{x", '{"a": 1}xyz', None, "<html>"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    shapes = [r[0] for r in df.select(J.json_shape("t")).collect()]
    assert shapes == ["object", "array", "string", "number", "boolean", "null", "invalid", "invalid",
                      "invalid", "invalid", "invalid"]
    objects = [r[0] is not None for r in df.select(J.json_object("t")).collect()]
    assert objects == [True] + [False] * 10


def test_member_decode_types_and_quarantine(spark):
    docs = [
        (1, "enrolment", json.dumps({"id": 7, "name": "Zoë", "age": "30", "is_student": True,
                                     "courses": [" Math", 3, None], "address": {"city": "Ærø", "zip": "01234"}}), T0),
        (2, "club", '  {"id": 8, "name": null, "age": 41.0, "is_member": "yes", "hobbies": "x"}  ', T0),
        (3, "club", "{x", T0), (4, "club", "   ", T0), (5, "club", None, T0), (6, "club", "[1]", T0),
    ]
    df = spark.createDataFrame(docs, "doc_id bigint, channel string, payload string, received_at timestamp")
    dec = {r["doc_id"]: r for r in M.decode(df).collect()}
    assert set(dec) == {1, 2}
    a = dec[1]
    assert (a["id"], a["name"], a["age"], a["is_student"], a["courses"], a["city"], a["zip"]) == \
        (7, "Zoë", None, True, [" Math", None, None], "Ærø", "01234")
    b = dec[2]
    assert (b["name"], b["age"], b["is_member"], b["hobbies"]) == (None, None, None, None)
    q = {r["doc_id"]: (r["reason"], r["excerpt"]) for r in M.quarantine(df).collect()}
    assert q == {3: ("invalid", "{x"), 4: ("empty", "   "), 5: ("null", None), 6: ("invalid", "[1]")}
    enc = {r["doc_id"]: json.loads(r["json"]) for r in M.encode(M.decode(df)).collect()}
    assert enc[2]["name"] is None and "name" in enc[2] and enc[1]["address"] == {"city": "Ærø", "zip": "01234"}


def test_latest_profile_null_replaces_older_value(spark):
    rows = [(1, 5, "A", None, None, None, T0), (2, 5, None, None, None, None, T0 + dt.timedelta(hours=1)),
            (3, None, "X", None, None, None, T0)]
    df = spark.createDataFrame(rows, "doc_id bigint, id bigint, name string, age bigint, city string, "
                                     "zip string, received_at timestamp")
    out = M.latest_profiles(df).collect()
    assert [(r["id"], r["doc_id"], r["name"]) for r in out] == [(5, 2, None)]


def _response(rid, status=200, ctype="application/json", body=None, endpoint="public_power"):
    return (rid, rid, status, ctype, body, T0, endpoint, "de")


RESP_DDL = ("response_id bigint, request_id bigint, status int, content_type string, body string, "
            "fetched_at timestamp, endpoint string, country string")


def _tables(df):
    """Responses and the requests they answer."""
    return df.drop("endpoint", "country"), df.select("request_id", "endpoint", "country")


def test_text_is_one_json_value_exactly(spark):
    J.allow_repeated_keys(spark)
    texts = {'{"a":1}': "object", ' {"a":1,"a":2}\n': "object", '{"a":1} {"b":2}': "invalid", '{"a":1},{"b":2}': "invalid", "[1] [2]": "invalid",
             '{"a":1}}': "invalid", '{"a":1}] [{"b":2}': "invalid", '{"a"': "invalid", "[1, 2]": "array", '"x"': "string", "null": "null", "1 2": "invalid", "": "invalid"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", J.json_shape("t").alias("s"), J.json_object("t").isNotNull().alias("o"), J.object_keys("t").alias("k")).collect()
    assert {r["t"]: r["s"] for r in rows} == texts
    assert all(r["o"] == (texts[r["t"]] == "object") for r in rows)
    assert {tuple(r["k"]) for r in rows if r["k"] is not None} == {("a",)}


def test_bodies_are_not_shuffled(spark):
    df = spark.createDataFrame([_response(1, body="{}")], RESP_DDL)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for plan in (P.usable_production(*_tables(df)), P.length_check(*_tables(df)), P.triage(*_tables(df)).drop("excerpt")):
            text = plan._jdf.queryExecution().optimizedPlan().toString()
            join = text[text.index("Join"):].split("\n")
            # What the join's left side hands over is its topmost projection.
            assert "body#" not in next(line for line in join[1:] if "Project" in line)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_triage_order_of_checks(spark):
    good = json.dumps({"unix_seconds": [0, 3600], "production_types": [{"name": "Wind onshore", "data": [1.5, None]}]})
    short = json.dumps({"unix_seconds": [0, 3600], "production_types": [{"name": "Solar", "data": [1.0]}]})
    rows = [
        _response(1, body=good), _response(2, status=500, body="<html>"), _response(3, ctype="text/html", body=good),
        _response(4, ctype=None, body=good), _response(5, body=good[:20]), _response(6, body=short),
        _response(7, body=json.dumps({"data": []})), _response(8, endpoint="signal", body=json.dumps({"data": []})),
        _response(9, ctype="application/json; charset=utf-8", body=good),
    ]
    df = spark.createDataFrame(rows, RESP_DDL)
    got = {r["response_id"]: (r["verdict"], r["excerpt"] is None) for r in P.triage(*_tables(df)).collect()}
    assert got == {1: ("ok", True), 2: ("bad_status", False), 3: ("not_json", False), 4: ("not_json", False),
                   5: ("malformed", False), 6: ("length_mismatch", False), 7: ("bad_shape", False),
                   8: ("ok", True), 9: ("ok", True)}


def test_long_readings_align_by_position(spark):
    body = json.dumps({"unix_seconds": [1672531200, 1672531200, 1672532100],
                       "production_types": [{"name": "Coal / lignite", "data": [3.0, None, 4.0]}]})
    df = spark.createDataFrame([_response(1, body=body)], RESP_DDL)
    rows = P.long_readings(P.usable_production(*_tables(df)), ["response_id"]).orderBy("pos").collect()
    assert [(r["pos"], r["ts"], r["value"]) for r in rows] == [
        (1, dt.datetime(2023, 1, 1), 3.0), (2, dt.datetime(2023, 1, 1), None), (3, dt.datetime(2023, 1, 1, 0, 15), 4.0)]


def test_column_names_never_collide():
    got = {n: c for n, _, c in P.column_names(["a b", "a-b", "A_B", "timestamp", "Solar", "solar"])}
    assert got == {"A_B": "A_B", "Solar": "Solar", "a b": "a_b_2", "a-b": "a_b_3", "solar": "solar_2",
                   "timestamp": "timestamp_2"}
    assert len({c.lower() for c in got.values()} | {"timestamp"}) == 7


def test_pretty_keeps_value(spark):
    body = '{"a": [1, {"b": null}], "é": "x"}'
    df = spark.createDataFrame([(body,)], "b string")
    pretty = df.select(J.json_pretty(F.col("b"))).collect()[0][0]
    assert json.loads(pretty) == json.loads(body) and '\n  "a": [' in pretty


def test_strict_triage_fails_on_a_bad_response(spark):
    import pytest

    df = spark.createDataFrame([_response(1, status=500, body="<html>")], RESP_DDL)
    with pytest.raises(Exception, match="failed validation"):
        P.require_ok(P.triage(*_tables(df))).collect()
    good = json.dumps({"unix_seconds": [0], "production_types": [{"name": "a", "data": [1.0]}]})
    assert P.require_ok(P.triage(*_tables(spark.createDataFrame([_response(2, body=good)], RESP_DDL)))).count() == 1
