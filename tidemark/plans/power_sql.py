"""DuckDB SQL stating what the power-API queries return."""

PRODUCTION = "('public_power', 'total_power')"

IS_OBJECT = "(CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"
JSON_CONTENT = "contains(coalesce(content_type, ''), 'application/json')"

JOINED_CTE = f"""
j AS (
  SELECT r.*, q.endpoint, q.country FROM power_responses r LEFT JOIN power_requests q USING (request_id)
),
k AS (
  SELECT *, {JSON_CONTENT} AS jct, {IS_OBJECT} AS obj FROM j
),
d AS (
  SELECT *, CASE WHEN obj THEN CAST(body AS JSON) END AS doc FROM k
),
v AS (
  SELECT *,
    CASE WHEN status <> 200 THEN 'bad_status'
         WHEN NOT jct THEN 'not_json'
         WHEN NOT obj THEN 'malformed'
         WHEN endpoint IN {PRODUCTION} AND (coalesce(json_type(doc, '$.unix_seconds'), '') <> 'ARRAY'
                                          OR coalesce(json_type(doc, '$.production_types'), '') <> 'ARRAY')
           THEN 'bad_shape'
         WHEN endpoint = 'signal' AND coalesce(json_type(doc, '$.data'), '') <> 'ARRAY' THEN 'bad_shape'
         WHEN endpoint IN {PRODUCTION} AND len(list_filter(
                CAST(json_extract(doc, '$.production_types') AS JSON[]),
                lambda s: coalesce(json_type(s, '$.data'), '') <> 'ARRAY'
                          OR json_array_length(s, '$.data') <> json_array_length(doc, '$.unix_seconds'))) > 0
           THEN 'length_mismatch'
         ELSE 'ok' END AS verdict
  FROM d
),
usable AS (SELECT * FROM v WHERE verdict = 'ok' AND endpoint IN {PRODUCTION})"""

TRIAGE_SQL = f"""WITH {JOINED_CTE}
SELECT response_id, request_id, endpoint, country, status, verdict,
       CASE WHEN verdict <> 'ok' THEN substr(body, 1, 1000) END AS excerpt
FROM v"""

PAYLOAD_SHAPE_SQL = """
SELECT response_id,
  CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid'
       ELSE CASE json_type(body) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                                 WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                                 WHEN 'NULL' THEN 'null' ELSE 'number' END END AS shape
FROM power_responses"""

PAYLOAD_KEYS_SQL = f"""
SELECT key, count(*)::BIGINT AS responses FROM (
  SELECT unnest(list_distinct(json_keys(CASE WHEN {IS_OBJECT} THEN body END))) AS key FROM power_responses
) GROUP BY key"""

CHECKED_CTE = f"""
c AS (
  SELECT *, CAST(body AS JSON) AS doc FROM (
    SELECT * FROM power_responses WHERE status = 200 AND {JSON_CONTENT} AND {IS_OBJECT}
  )
)"""

DEPRECATED_FLAG_SQL = f"""WITH {CHECKED_CTE}
SELECT response_id,
       CASE WHEN json_type(doc, '$.deprecated') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.deprecated') AS BOOLEAN) END
         AS deprecated
FROM c"""

SIGNAL_RECORDS_SQL = f"""WITH {CHECKED_CTE},
recs AS (
  SELECT response_id, CAST(json_extract(doc, '$.data') AS JSON[]) AS arr FROM c
  WHERE json_type(doc, '$.data') = 'ARRAY'
),
e AS (
  SELECT response_id, i, arr[i] AS r FROM recs, LATERAL (SELECT unnest(generate_series(1, len(recs.arr))) AS i)
),
t AS (
  SELECT response_id, i,
    CASE WHEN json_type(r, '$.unix_seconds') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r, '$.unix_seconds') AS BIGINT) END AS secs,
    CASE WHEN json_type(r, '$.signal') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r, '$.signal') AS INTEGER) END AS signal,
    CASE WHEN json_type(r, '$.share') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(r, '$.share') AS DOUBLE) END AS share
  FROM e
)
SELECT response_id, CAST(i AS INTEGER) AS rec_pos, secs AS unix_seconds,
       CAST(to_timestamp(secs) AS TIMESTAMP) AS ts, signal, share
FROM t"""

LENGTH_CHECK_SQL = f"""WITH {JOINED_CTE}
SELECT response_id,
       CAST(json_array_length(doc, '$.unix_seconds') AS INTEGER) AS axis_length,
       CAST(json_array_length(doc, '$.production_types') AS INTEGER) AS series_count,
       CAST(len(list_filter(CAST(json_extract(doc, '$.production_types') AS JSON[]),
            lambda s: coalesce(json_type(s, '$.data'), '') <> 'ARRAY'
                      OR json_array_length(s, '$.data') <> json_array_length(doc, '$.unix_seconds'))) AS INTEGER)
         AS bad_series,
       bad_series = 0 AS passed
FROM v
WHERE status = 200 AND jct AND obj AND endpoint IN {PRODUCTION}
  AND json_type(doc, '$.unix_seconds') = 'ARRAY' AND json_type(doc, '$.production_types') = 'ARRAY'"""

ARRAY_PROFILE_SQL = f"""WITH {JOINED_CTE}
SELECT response_id,
       CAST(json_array_length(doc, '$.unix_seconds') AS INTEGER) AS axis_length,
       CAST(json_array_length(doc, '$.production_types') AS INTEGER) AS series_count,
       CAST(json_extract(doc, '$.unix_seconds[0]') AS BIGINT) AS first_unix_seconds,
       json_extract_string(doc, '$.production_types[0].name') AS first_series
FROM usable"""

SERIES_CTE = f"""{JOINED_CTE},
pt AS (
  SELECT response_id, country, fetched_at, CAST(json_extract(doc, '$.production_types') AS JSON[]) AS arr,
         CAST(json_extract(doc, '$.unix_seconds') AS BIGINT[]) AS axis
  FROM usable
),
series AS (
  SELECT response_id, country, fetched_at, axis, CAST(i AS INTEGER) AS series_pos,
         json_extract_string(arr[i], '$.name') AS name,
         CAST(json_extract(arr[i], '$.data') AS DOUBLE[]) AS data
  FROM pt, LATERAL (SELECT unnest(generate_series(1, len(pt.arr))) AS i)
),
readings AS (
  SELECT response_id, country, fetched_at, series_pos, name AS series, CAST(p AS INTEGER) AS pos,
         CAST(to_timestamp(axis[p]) AS TIMESTAMP) AS ts, data[p] AS value
  FROM series, LATERAL (SELECT unnest(generate_series(1, len(series.data))) AS p)
)"""

SERIES_TABLE_SQL = f"""WITH {SERIES_CTE}
SELECT response_id, series_pos, name, data FROM series"""

LONG_READINGS_SQL = f"""WITH {SERIES_CTE}
SELECT response_id, country, series_pos, series, pos, ts, value FROM readings"""

LATEST_READINGS_CTE = f"""{SERIES_CTE},
latest AS (
  SELECT country, series, ts, value, response_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY country, series, ts
                                 ORDER BY fetched_at DESC, response_id DESC, series_pos DESC, pos DESC) AS r
    FROM readings
  ) WHERE r = 1
)"""

LATEST_READINGS_SQL = f"WITH {LATEST_READINGS_CTE} SELECT * FROM latest"

DAILY_STATS_SQL = f"""WITH {LATEST_READINGS_CTE}
SELECT country, CAST(ts AS DATE) AS day, series, count(value)::BIGINT AS n_values,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM latest GROUP BY ALL"""

REQUEST_OUTCOMES_SQL = f"""
WITH r AS (
  SELECT request_id, count(*)::BIGINT AS attempts,
         arg_max(status, (fetched_at, response_id)) AS final_status,
         bool_or(status = 200 AND {JSON_CONTENT} AND {IS_OBJECT}) AS usable
  FROM power_responses GROUP BY request_id
)
SELECT q.request_id, q.endpoint, q.country, coalesce(r.attempts, 0)::BIGINT AS attempts,
       r.final_status, coalesce(r.usable, false) AS usable
FROM power_requests q LEFT JOIN r USING (request_id)"""

REQUEST_PLAN_SQL = """
WITH b AS (SELECT CAST(min(start_date) AS DATE) AS lo, CAST(max(end_date) AS DATE) - 1 AS hi FROM power_requests),
c AS (SELECT DISTINCT country FROM power_requests),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT country, strftime(day, '%Y-%m-%d') AS start, strftime(day + 1, '%Y-%m-%d') AS "end",
       'https://api.energy-feed.example/public_power?country=' || country || '&start=' || strftime(day, '%Y-%m-%d')
         || '&end=' || strftime(day + 1, '%Y-%m-%d') AS url
FROM c, d"""

REFETCH_PLAN_SQL = f"""WITH {JOINED_CTE},
b AS (SELECT CAST(min(start_date) AS DATE) AS lo, CAST(max(end_date) AS DATE) - 1 AS hi FROM power_requests),
days AS (
  SELECT country, day FROM (SELECT DISTINCT country FROM power_requests),
    (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
),
covering AS (
  SELECT DISTINCT q.country, CAST(q.start_date AS DATE) AS a, CAST(q.end_date AS DATE) AS z
  FROM power_requests q JOIN usable USING (request_id) WHERE q.endpoint = 'public_power'
),
missing AS (SELECT * FROM days d WHERE NOT EXISTS (SELECT 1 FROM covering c WHERE c.country = d.country AND d.day >= c.a AND d.day < c.z)),
runs AS (
  SELECT country, min(day) AS a, max(day) + 1 AS z FROM (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY country ORDER BY day) AS INTEGER) AS run FROM missing
  ) GROUP BY country, run
)
SELECT country, strftime(a, '%Y-%m-%d') AS start, strftime(z, '%Y-%m-%d') AS "end", CAST(z - a AS INTEGER) AS days,
       'https://api.energy-feed.example/public_power?country=' || country || '&start=' || strftime(a, '%Y-%m-%d')
         || '&end=' || strftime(z, '%Y-%m-%d') AS url
FROM runs"""

HOURS_CTE = f"""{LATEST_READINGS_CTE},
hours AS (
  SELECT country, series, date_trunc('hour', ts) AS hour, avg(value) AS value FROM latest WHERE value IS NOT NULL GROUP BY ALL
)"""

MONTHLY_ENERGY_SQL = f"""WITH {HOURS_CTE}
SELECT country, CAST(date_trunc('month', hour) AS DATE) AS month, series, count(*)::BIGINT AS hours, sum(value) AS energy_mwh
FROM hours WHERE NOT contains(lower(series), 'share') GROUP BY ALL"""

HOURLY_SERIES_SQL = f"""WITH {HOURS_CTE},
n AS (
  SELECT *, lead(hour) OVER w AS next_hour, lead(value) OVER w AS next_value FROM hours
  WINDOW w AS (PARTITION BY country, series ORDER BY hour)
),
g AS (SELECT *, date_diff('hour', hour, next_hour) AS steps FROM n)
SELECT country, series, CAST(hour AS TIMESTAMP) AS hour, value, false AS filled FROM g
UNION ALL
SELECT country, series, CAST(hour + k * INTERVAL 1 HOUR AS TIMESTAMP), value + (next_value - value) * k / steps, true
FROM g, (SELECT unnest([1, 2, 3]) AS k) WHERE steps BETWEEN 2 AND 4 AND k < steps"""
