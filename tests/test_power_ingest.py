"""One ingestion run: readings saved, bad answers set aside, missing ones listed, and restarts."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from tidemark.plans.power_ingest import ingest_planned, power_fetch_to_table
from tidemark.session import fresh_database

# Made-up answers, by country.
BODY = {"unix_seconds": [0, 900], "production_types": [{"name": "Solar", "data": [1.5, None]}, {"name": "Solar", "data": [2, 3]}]}
ANSWERS = {
    "ok": (200, "application/json; charset=utf-8", f" {json.dumps(BODY)}\n"),
    "down": (503, "text/html", "<html>"),
    "page": (200, "text/html", "<html>"),
    "none": (200, None, json.dumps(BODY)),
    "cut": (200, "application/json", json.dumps(BODY)[:-3]),
    "two": (200, "application/json", json.dumps(BODY) + "{}"),
    "shape": (200, "application/json", json.dumps({"unix_seconds": [0]})),
    "short": (200, "application/json", json.dumps({**BODY, "unix_seconds": [0]})),
}


def served_from(log: str, answering: set[str]):
    """A transport that answers for some countries and notes every request in a file."""
    def send(url: str, timeout: float) -> tuple:
        with open(log, "a") as file:
            file.write(url + "\n")
        if url not in answering:
            raise TimeoutError("no answer")
        return ANSWERS[url]
    return send


@pytest.fixture
def plan(spark):
    return spark.createDataFrame([(c, "2024-01-01", "2024-01-02", c) for c in [*ANSWERS, "late"]],
                                 "country string, start string, end string, url string")


def test_run_saves_readings_and_accounts_for_every_request(spark, plan):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{fresh_database(spark, 'p')}.readings"
    readings = ingest_planned(plan, f"{folder}/answers", table, transport=served_from(f"{folder}/log", set(ANSWERS)))
    rows = sorted((r["country"], r["series_pos"], r["series"], r["pos"], r["ts"].timestamp(), r["value"]) for r in readings.collect())
    assert [r[:5] for r in rows] == [("ok", s, "Solar", p, 900.0 * (p - 1)) for s in (1, 2) for p in (1, 2)]
    assert [r[5] for r in rows] == [1.5, None, 2.0, 3.0]
    reasons = {r["country"]: r["reason"] for r in spark.table(f"{table}_rejected").collect()}
    assert reasons == {"down": "bad_status", "page": "not_json", "none": "not_json", "cut": "malformed", "two": "malformed",
                       "shape": "bad_shape", "short": "length_mismatch"}
    assert [r["country"] for r in spark.table(f"{table}_unanswered").collect()] == ["late"]


def test_a_restarted_run_only_sends_what_has_no_answer(spark, plan):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{fresh_database(spark, 'p')}.readings"
    first = ingest_planned(plan, f"{folder}/answers", table, transport=served_from(f"{folder}/first", {"down", "cut"}))
    assert first.count() == 0 and spark.table(f"{table}_unanswered").count() == 7
    again = ingest_planned(plan, f"{folder}/answers", table, transport=served_from(f"{folder}/second", set(ANSWERS)))
    assert again.count() == 4 and [r["country"] for r in spark.table(f"{table}_unanswered").collect()] == ["late"]
    with open(f"{folder}/second") as file:
        assert sorted(file.read().split()) == sorted({*ANSWERS, "late"} - {"down", "cut"})
    ingest_planned(plan.where("country <> 'late'"), f"{folder}/answers", table, transport=served_from(f"{folder}/third", set()))
    assert not os.path.exists(f"{folder}/third") and spark.table(table).count() == 4


def test_whole_period_is_planned(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{fresh_database(spark, 'p')}.readings"

    def send(url, timeout):
        return 200, "application/json", json.dumps(BODY)

    readings = power_fetch_to_table(spark, small_dir, f"{folder}/answers", table, transport=send)
    requests = spark.read.parquet(f"{small_dir}/power_requests.parquet")
    countries = requests.select("country").distinct().count()
    days = requests.selectExpr("datediff(max(end_date), min(start_date))").first()[0]
    assert readings.count() == countries * days * 4
    assert spark.table(f"{table}_unanswered").count() == spark.table(f"{table}_rejected").count() == 0
