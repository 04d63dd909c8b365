"""Power-production API responses: validation, reshaping and readings.

A production body is ``{"unix_seconds": [...], "production_types": [{"name",
"data": [...]}, ...]}`` -- one time axis and parallel value arrays aligned by
position.  A signal body is ``{"data": [{"unix_seconds", "signal", "share"}]}``.
Every step is a column expression over a table of responses, so many
documents are checked and reshaped in parallel with no Python worker.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.dates import utc_day_of_epoch_seconds
from tidemark.functions.names import SAFE_NAME_CLASS, clean_name
from tidemark.operators.projection import computed_once
from tidemark.operators.upsert import keep_greatest
from tidemark.workers import ship_by_value

ship_by_value()

PRODUCTION_ENDPOINTS = ["public_power", "total_power"]
SIGNAL_ENDPOINT = "signal"
JSON_CONTENT_TYPE = "application/json"
EXCERPT_CHARS = 1000
READING_KEY = ["country", "series", "ts"]
READING_ORDER = ["fetched_at", "response_id", "series_pos", "pos"]
LATEST_COLUMNS = ["country", "series", "ts", "value", "response_id", "fetched_at"]


def with_endpoint(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Attach ``endpoint`` and ``country`` of each response's request (left join on request_id).

    Call it on checked and reduced rows: raw bodies should not be shuffled.
    """
    req = requests.select("request_id", "endpoint", "country")
    return responses.join(req, on="request_id", how="left")


def is_json_content(content_type: Column | str = "content_type") -> Column:
    ct = F.col(content_type) if isinstance(content_type, str) else content_type
    return F.coalesce(ct, F.lit("")).contains(JSON_CONTENT_TYPE)


def checked_object(df: DataFrame) -> DataFrame:
    """Add ``doc``: the body as a JSON object when status is 200 and the content type is JSON."""
    ok = (F.col("status") == 200) & is_json_content()
    return computed_once(df, {"doc": F.when(ok, J.json_object("body"))})


def with_parsed(df: DataFrame) -> DataFrame:
    """Parse each body once and derive the pieces every check needs.

    ``doc`` (the body as a JSON object), ``_axis`` and ``_series`` (the
    production arrays), ``_data`` (the series' value arrays) and ``_signal``
    (the signal records) are computed once per row, not inside each check or
    per series.
    """
    parsed = computed_once(df, {"doc": J.json_object("body")})
    doc = F.col("doc")
    series = J.array_field(doc, "$.production_types")
    return computed_once(parsed, {
        "_axis": J.array_field(doc, "$.unix_seconds"),
        "_series": series,
        "_signal": J.array_field(doc, "$.data"),
        "_data": F.transform(series, lambda s: J.array_field(s, "$.data")),
    })


def _bad_series(data: Column, axis_len: Column) -> Column:
    return F.filter(data, lambda d: F.coalesce(F.size(d) != axis_len, F.lit(True)))


def bad_series_count() -> Column:
    """Series of a parsed response whose data is missing, not an array or of another length."""
    return F.size(_bad_series(F.col("_data"), F.size("_axis")))


def judged(responses: DataFrame) -> DataFrame:
    """Parse each response and judge it as a production answer, a signal answer or any other.

    Adds ``_production``, ``_signals`` and ``_other``: the first failing check
    under each reading, or ``ok``.  The request's endpoint tells which counts.
    """
    common = (F.when(F.col("status") != 200, F.lit("bad_status")).when(~is_json_content(), F.lit("not_json"))
              .when(F.col("doc").isNull(), F.lit("malformed")))
    shaped = F.col("_axis").isNotNull() & F.col("_series").isNotNull()
    production = F.when(~shaped, F.lit("bad_shape")).when(~F.coalesce(bad_series_count() == 0, F.lit(False)), F.lit("length_mismatch"))
    ok = F.lit("ok")
    return with_parsed(responses).withColumns({
        "_production": F.coalesce(common, production, ok),
        "_signals": F.coalesce(common, F.when(F.col("_signal").isNull(), F.lit("bad_shape")), ok),
        "_other": F.coalesce(common, ok),
    })


def require(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Strict mode: fail the job on the first row where ``condition`` is not true.

    The check sits in a filter, so it runs whenever the rows are read;
    a check in a projected column could be pruned away unread.
    """
    return df.where(F.assert_true(F.coalesce(condition, F.lit(False)), F.lit(message)).isNull())


def require_ok(verdicts: DataFrame) -> DataFrame:
    """Strict triage: every response must be usable, else the job fails."""
    return require(verdicts, F.col("verdict") == "ok", "a power API response failed validation")


def triage(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """One verdict per response, with a body excerpt for rejected ones."""
    flags = judged(responses).select("response_id", "request_id", "status", "_production", "_signals", "_other",
                                     F.substring("body", 1, EXCERPT_CHARS).alias("excerpt"))
    verdict = (F.when(F.col("endpoint").isin(PRODUCTION_ENDPOINTS), F.col("_production"))
               .when(F.col("endpoint") == SIGNAL_ENDPOINT, F.col("_signals")).otherwise(F.col("_other")))
    return with_endpoint(flags, requests).withColumn("verdict", verdict).select(
        "response_id", "request_id", "endpoint", "country", "status", "verdict",
        F.when(F.col("verdict") != "ok", F.col("excerpt")).alias("excerpt"))


def parsed_production(judged_responses: DataFrame, keep: list[str]) -> DataFrame:
    """Judged responses that are usable production answers: ``keep`` and the parsed arrays."""
    axis = F.transform("_axis", lambda x: F.try_variant_get(x, "$", "bigint"))
    return judged_responses.where(F.col("_production") == "ok").select(*keep, "_series", axis.alias("_axis"))


def usable_production(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Usable production responses as parsed arrays: ok verdict on a production endpoint."""
    good = parsed_production(judged(responses), ["response_id", "request_id", "fetched_at"])
    return with_endpoint(good, requests).where(F.col("endpoint").isin(PRODUCTION_ENDPOINTS))


def series_rows(usable: DataFrame, keep: list[str]) -> DataFrame:
    """One row per series of each response: ``series_pos`` (1-based), ``name``, ``data``."""
    exploded = usable.select(*keep, F.col("_axis"), F.posexplode("_series").alias("_sp", "_s"))
    return exploded.select(
        *keep,
        (F.col("_sp") + 1).cast("int").alias("series_pos"),
        F.try_variant_get(F.col("_s"), "$.name", "string").alias("name"),
        F.try_variant_get(F.col("_s"), "$.data", "array<double>").alias("data"),
        "_axis",
    )


def long_readings(usable: DataFrame, keep: list[str]) -> DataFrame:
    """One row per response, series and axis position, with its UTC timestamp and value."""
    s = series_rows(usable, keep)
    ex = s.select(*keep, "series_pos", F.col("name").alias("series"), "_axis",
                  F.posexplode("data").alias("_p", "value"))
    return ex.select(
        *keep, "series_pos", "series",
        (F.col("_p") + 1).cast("int").alias("pos"),
        F.timestamp_seconds(F.get(F.col("_axis"), F.col("_p"))).alias("ts"),
        "value",
    )


def array_profile(usable: DataFrame) -> DataFrame:
    return usable.select(
        "response_id",
        F.size("_axis").alias("axis_length"),
        F.size("_series").alias("series_count"),
        F.get(F.col("_axis"), 0).alias("first_unix_seconds"),
        F.try_variant_get(F.get(F.col("_series"), 0), "$.name", "string").alias("first_series"),
    )


def length_check(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Per production response with both arrays: axis length, series count, bad series, verdict."""
    ok = (F.col("status") == 200) & is_json_content() & F.col("_axis").isNotNull() & F.col("_series").isNotNull()
    sizes = with_parsed(responses).where(ok).select(
        "response_id", "request_id", F.size("_axis").alias("axis_length"), F.size("_series").alias("series_count"),
        bad_series_count().alias("bad_series"))
    return with_endpoint(sizes, requests).where(F.col("endpoint").isin(PRODUCTION_ENDPOINTS)).select(
        "response_id", "axis_length", "series_count", "bad_series", (F.col("bad_series") == 0).alias("passed"))


def signal_records(checked: DataFrame) -> DataFrame:
    """One row per element of the top-level ``data`` array of each checked object."""
    data = J.array_field(F.col("doc"), "$.data")
    ex = checked.withColumn("_recs", data).where(F.col("_recs").isNotNull()).select(
        "response_id", F.posexplode("_recs").alias("_p", "_r"))
    r = F.col("_r")
    secs = J.typed_field(r, "$.unix_seconds", "integer", "bigint")
    return ex.select(
        "response_id",
        (F.col("_p") + 1).cast("int").alias("rec_pos"),
        secs.alias("unix_seconds"),
        F.timestamp_seconds(secs).alias("ts"),
        J.typed_field(r, "$.signal", "integer", "int").alias("signal"),
        J.typed_field(r, "$.share", "number", "double").alias("share"),
    )


def newest_readings(readings: DataFrame) -> DataFrame:
    """Per (country, series, ts) the reading of the greatest (fetched_at, response_id, series_pos, pos)."""
    return keep_greatest(readings, READING_KEY, READING_ORDER)


def latest_readings(readings: DataFrame) -> DataFrame:
    return newest_readings(readings.select(*READING_KEY, *READING_ORDER, "value")).select(*LATEST_COLUMNS)


def daily_stats(latest: DataFrame) -> DataFrame:
    day = utc_day_of_epoch_seconds(F.unix_seconds("ts"))
    return latest.groupBy("country", day.alias("day"), "series").agg(
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def hourly_means(latest: DataFrame) -> DataFrame:
    """Mean of the non-null values per country, series and UTC clock hour, so that readings of any step weigh alike."""
    hour = F.floor(F.unix_seconds("ts") / 3600)
    return latest.where(F.col("value").isNotNull()).groupBy("country", "series", hour.alias("hour_no")).agg(F.avg("value").alias("value"))


def monthly_energy(latest: DataFrame) -> DataFrame:
    """Energy in megawatt-hours per country, series and UTC month: the sum of the hourly mean powers.

    Series of percentages (``share`` in the name) are left out; hours without
    a value add nothing.
    """
    power = hourly_means(latest.where(~F.lower("series").contains("share")))
    month = F.trunc(utc_day_of_epoch_seconds(F.col("hour_no") * 3600), "month")
    return power.groupBy("country", month.alias("month"), "series").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("value").alias("energy_mwh"))


def hourly_series(latest: DataFrame, longest_gap: int = 3) -> DataFrame:
    """Hourly values per country and series, with gaps of up to ``longest_gap`` hours filled along a straight line.

    Longer gaps stay open, and nothing is added before the first or after the
    last measured hour.
    """
    ahead = Window.partitionBy("country", "series").orderBy("hour_no")
    measured = hourly_means(latest).withColumns({"_next": F.lead("hour_no").over(ahead), "_to": F.lead("value").over(ahead)})
    steps = F.col("_next") - F.col("hour_no")
    last = F.when(steps.between(2, longest_gap + 1), steps - 1).otherwise(F.lit(0))
    step = F.col("_step")
    return measured.withColumn("_step", F.explode(F.sequence(F.lit(0).cast("bigint"), last))).select(
        "country", "series", F.timestamp_seconds((F.col("hour_no") + step) * 3600).alias("hour"),
        F.when(step == 0, F.col("value")).otherwise(
            F.col("value") + (F.col("_to") - F.col("value")) * step / steps).alias("value"),
        (step > 0).alias("filled"))


def unbroken_runs(days: DataFrame, key: str, day: str) -> DataFrame:
    """The longest runs of consecutive days per key: ``key``, ``first`` and ``last``."""
    number = F.row_number().over(Window.partitionBy(key).orderBy(day))
    return days.withColumn("_run", F.date_sub(day, number)).groupBy(key, "_run").agg(
        F.min(day).alias("first"), F.max(day).alias("last")).drop("_run")


def column_names(raw_names: list[str], reserved: tuple[str, ...] = ("timestamp",)) -> list[tuple[str, str, str]]:
    """Safe, unique column names for raw series names: ``(name, clean_name, column_name)``.

    Reserved names are taken first; raw names follow in code-point order and
    get their cleaned form unless it is taken (ignoring case), in which case
    ``_k`` is added with the smallest free ``k >= 2``.  No series is lost.
    """
    taken = {r.lower() for r in reserved}
    out = []
    for name in sorted(set(raw_names)):
        c = clean_name(name)
        col = c
        if col.lower() in taken:
            k = 2
            while f"{c}_{k}".lower() in taken:
                k += 1
            col = f"{c}_{k}"
        taken.add(col.lower())
        out.append((name, c, col))
    return out


def named_columns(names: DataFrame) -> DataFrame:
    """``column_names`` of all distinct ``name`` values, worked out on the executors.

    Two names can only get in each other's way if their cleaned forms are
    equal but for case and numbers at the end, so each such group is named by
    itself.
    """
    clean = F.regexp_replace("name", f"[^{SAFE_NAME_CLASS}]", "_")
    stem = F.regexp_replace(F.lower(clean), "(_[0-9]+)+$", "")

    def per_group(group: pa.Table) -> pa.Table:
        return pa.table(list(map(pa.array, zip(*column_names(group["name"].to_pylist())))), ["name", "clean_name", "column_name"])

    distinct = names.select("name").where(F.col("name").isNotNull()).distinct()
    return distinct.groupBy(stem).applyInArrow(per_group, "name string, clean_name string, column_name string")
