"""Batch jobs over logged power-API requests and responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators import power as P
from tidemark.operators.forecast import last_day_forecasts, next_day_forecasts, with_days
from tidemark.operators.quantiles import approx_quantile
from tidemark.plans.catalog import merge_table, save_result
from tidemark.session import fresh_database, new_run_dir
from tidemark.sources.tables import read_table, written

# Where planned requests are sent.
API_BASE_URL = "https://api.energy-feed.example"
PLAN_ENDPOINT = "public_power"


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    J.allow_repeated_keys(spark)
    return read_table(spark, data_dir, "power_responses")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "power_requests")


def usable_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.usable_production(responses(spark, data_dir), requests(spark, data_dir))


# --- planning and monitoring -------------------------------------------------

def request_plan(requests: DataFrame, base_url: str = API_BASE_URL, endpoint: str = PLAN_ENDPOINT) -> DataFrame:
    """One request per country and day over the period the log covers.

    The period bounds are two scalars; each country row expands to its days
    with a generator, so no join between countries and days is needed.
    """
    bounds = requests.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return requests.sparkSession.createDataFrame([], "country string, start string, end string, url string")
    lo = dt.date.fromisoformat(bounds["lo"])
    last = dt.date.fromisoformat(bounds["hi"]) - dt.timedelta(days=1)
    countries = requests.select("country").distinct()
    if last < lo:
        return countries.limit(0).select("country", *[F.lit(None).cast("string").alias(c) for c in ["start", "end", "url"]])
    days = F.explode(F.sequence(F.lit(lo), F.lit(last), F.expr("INTERVAL 1 DAY")))
    planned = countries.select("country", days.alias("_d"))
    start = F.date_format("_d", "yyyy-MM-dd")
    end = F.date_format(F.date_add("_d", 1), "yyyy-MM-dd")
    return planned.select("country", start.alias("start"), end.alias("end"), request_url(start, end, base_url, endpoint).alias("url"))


def request_url(start: Column, end: Column, base_url: str = API_BASE_URL, endpoint: str = PLAN_ENDPOINT) -> Column:
    """URL asking for the row's ``country`` from ``start`` until before ``end``."""
    return F.concat(F.lit(f"{base_url}/{endpoint}?country="), F.url_encode("country"), F.lit("&start="), start, F.lit("&end="), end)


def refetch_plan(requests: DataFrame, responses: DataFrame, endpoint: str = PLAN_ENDPOINT) -> DataFrame:
    """One request per unbroken run of days that no usable answer covers, within the planned period.

    Each answered request covers the days from its start until before its end.
    """
    answered = P.judged(responses).where(F.col("_production") == "ok").select("request_id").distinct()
    first, until = F.col("start_date").cast("date"), F.col("end_date").cast("date")
    days = F.explode(F.sequence(first, F.date_sub(until, 1), F.expr("INTERVAL 1 DAY")))
    covered = requests.where((F.col("endpoint") == endpoint) & (first < until)).join(answered, "request_id", "left_semi").select(
        "country", days.alias("day")).distinct()
    planned = request_plan(requests, endpoint=endpoint).select("country", F.col("start").cast("date").alias("day"))
    runs = P.unbroken_runs(planned.join(covered, ["country", "day"], "left_anti"), "country", "day")
    start, end = F.col("first").cast("string"), F.date_add("last", 1).cast("string")
    return runs.select("country", start.alias("start"), end.alias("end"), (F.datediff("last", "first") + 1).alias("days"),
                       request_url(start, end, endpoint=endpoint).alias("url"))


def power_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that catch up on the days still without usable power data."""
    return refetch_plan(requests(spark, data_dir), responses(spark, data_dir))


def power_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One planned request per country and day over the period the request log covers."""
    return request_plan(read_table(spark, data_dir, "power_requests"))


def power_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per planned request: attempts, final status and whether a usable response arrived."""
    req = read_table(spark, data_dir, "power_requests").select("request_id", "endpoint", "country")
    resp = responses(spark, data_dir)
    usable = (F.col("status") == 200) & P.is_json_content() & J.json_object("body").isNotNull()
    per_request = resp.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "response_id", "status")).alias("_last"),
        F.max(usable).alias("_usable"),
    )
    j = req.join(per_request, on="request_id", how="left")
    return j.select(
        "request_id", "endpoint", "country",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("_last.status").alias("final_status"),
        F.coalesce(F.col("_usable"), F.lit(False)).alias("usable"),
    )


# --- validation and profiling ---------------------------------------------------

def power_response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per response; rejected ones are also written to a quarantine folder."""
    verdicts = P.triage(responses(spark, data_dir), requests(spark, data_dir))
    run = new_run_dir(spark, "power_triage")
    verdicts.write.parquet(f"{run}/verdicts")
    back = spark.read.parquet(f"{run}/verdicts")
    back.where(F.col("verdict") != "ok").write.parquet(f"{run}/quarantine")
    return back


def power_payload_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each response body is a JSON object, array, scalar or not JSON at all."""
    return responses(spark, data_dir).select("response_id", J.json_shape("body").alias("shape"))


def power_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many JSON-object response bodies carry each top-level key."""
    keys = responses(spark, data_dir).select(F.explode(J.object_keys("body")).alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("responses"))


def checked_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status 200, JSON content type and a body holding one JSON object (``doc``)."""
    return P.checked_object(responses(spark, data_dir)).where(F.col("doc").isNotNull())


def power_field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boolean deprecated flag of each checked response, null when absent or not boolean."""
    c = checked_responses(spark, data_dir)
    return c.select("response_id", J.typed_field(F.col("doc"), "$.deprecated", "boolean", "boolean").alias("deprecated"))


def power_json_pretty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each checked body re-serialised as indented JSON for inspection."""
    c = checked_responses(spark, data_dir)
    return c.select("response_id", J.json_pretty(J.strip_ws("body")).alias("pretty"))


def power_signal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows from the records under the top-level data array of each checked response."""
    return P.signal_records(checked_responses(spark, data_dir))


def power_series_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per production response: axis length, series count, series of the wrong length."""
    return P.length_check(responses(spark, data_dir), requests(spark, data_dir))


def power_array_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis length, series count, first timestamp and first series name per usable response."""
    return P.array_profile(usable_production(spark, data_dir))


# --- reshaping ----------------------------------------------------------------------

def power_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series of each usable production response, written as a table."""
    rows = P.series_rows(usable_production(spark, data_dir), ["response_id"]).drop("_axis")
    run = new_run_dir(spark, "power_series")
    rows.write.parquet(f"{run}/series")
    return spark.read.parquet(f"{run}/series")


def power_long_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable production response, series and time step, with timestamp and value."""
    return P.long_readings(usable_production(spark, data_dir), ["response_id", "country"])


def power_clean_series_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe unique column name for every distinct raw series name."""
    return P.named_columns(P.series_rows(usable_production(spark, data_dir), []))


def readings_with_fetch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = usable_production(spark, data_dir)
    return P.long_readings(usable, ["response_id", "country", "fetched_at"])


def merge_readings(readings: DataFrame, table: str) -> DataFrame:
    """Upsert readings into a table of latest readings; merging them again changes nothing."""
    return merge_table(readings.select(*P.READING_KEY, *P.READING_ORDER, "value"), table, P.newest_readings)


def power_latest_readings_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Latest reading per country, series and time, merged into a table (a new one unless named)."""
    merged = merge_readings(readings_with_fetch_time(spark, data_dir), table or f"{fresh_database(spark, 'power')}.latest_readings")
    return merged.select(*P.LATEST_COLUMNS)


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest readings computed in one plan (no stored table)."""
    return P.latest_readings(readings_with_fetch_time(spark, data_dir))


def power_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count, mean, minimum and maximum per country and series over the latest readings."""
    return P.daily_stats(latest_readings(spark, data_dir))


def power_monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy in megawatt-hours per country and series, from readings of any step."""
    return P.monthly_energy(latest_readings(spark, data_dir))


def power_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly values per country and series, with gaps of up to three hours filled from their neighbours."""
    return P.hourly_series(latest_readings(spark, data_dir))


def power_day_ahead_forecast(spark: SparkSession, data_dir: str, table: str | None = None, provider: str = "parquet") -> DataFrame:
    """The last known day of every series beside its forecast from the hours before.

    Forecasts for the day after that are saved as ``table``, replacing it, or
    in a new database if none is named.
    """
    measured = power_hourly_series(spark, data_dir).where(~F.col("filled")).drop("filled")
    days = written(with_days(measured), "hourly_days")  # parsing the responses is the expensive part
    save_result(next_day_forecasts(days), "power_forecast", table, provider)
    return last_day_forecasts(days)


def power_series_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median (rank error 0.01) per country and series over the latest readings."""
    latest = latest_readings(spark, data_dir)
    return approx_quantile(latest, ["country", "series"], "value", 0.5, rank_error=0.01, out="median")


def wide_table(readings: DataFrame, table: str | None = None, provider: str = "parquet") -> DataFrame:
    """Latest readings as a saved table: one row per country and time, one column per series.

    The latest readings are written once; the series names and the columns
    both read them.  Column names come from the same cleaning as
    ``power_clean_series_names`` (safe, unique, never ``country`` or
    ``timestamp``), so no series is lost.  The result is saved as ``table``,
    replacing it, or in a new database if none is given.
    """
    latest = written(P.latest_readings(readings), "power_wide")
    names = [r["series"] for r in latest.select("series").where(F.col("series").isNotNull()).distinct().collect()]
    columns = {name: col for name, _clean, col in P.column_names(names, reserved=("country", "timestamp"))}
    keyed = latest.groupBy("country", F.col("ts").alias("timestamp"))
    # With the names given, Spark aggregates each reading once and places it by its series.
    wide = keyed.pivot("series", list(columns)).agg(F.max("value")) if columns else keyed.count().drop("count")
    wide = wide.toDF("country", "timestamp", *columns.values())
    return save_result(wide, "latest_power_by_series", table, provider)


def power_wide_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Wide table of latest readings: one row per country and time, one column per series."""
    return wide_table(readings_with_fetch_time(spark, data_dir), table)
