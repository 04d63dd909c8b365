"""DuckDB SQL stating what the bar queries return, over views named after the tables.

Used by the test suite to check the Spark jobs on real table folders.  Spark
rounds half away from zero on the shortest decimal form of a double, so the
SQL rounds the double's text form the same way.
"""

# Product codes of the product list, in list order (the pivot's columns).
PRODUCT_CODES = (
    "CRUDE", "GASOLINE", "HEATOIL", "DIESEL", "JETFUEL", "NATGAS", "PROPANE", "BUTANE",
    "ETHANOL", "NAPHTHA", "FUELOIL", "LSFO", "SOURCRUDE", "CONDENSATE", "BIODIESEL", "LNG",
    "COAL", "CARBON", "POWERBASE", "POWERPEAK", "ASPHALT", "MTBE", "BENZENE", "XYLENE",
)

TRADE_DATE_EXPR = (
    "CASE WHEN regexp_matches(substr(trim(Date), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "THEN CAST(try_strptime(substr(trim(Date), 1, 10), '%Y-%m-%d') AS DATE) END"
)


def round_half_up(expr: str, places: int) -> str:
    """Round a double half away from zero on its shortest decimal form; NaN stays NaN."""
    return (f"CASE WHEN isnan({expr}) THEN {expr} "
            f"ELSE CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE) END")


CLEAN_BARS_CTE = f"""
dated AS (
  SELECT *, {TRADE_DATE_EXPR} AS trade_date FROM fuel_bars
),
accepted AS (
  SELECT instrument_id, product, trade_date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open, high, low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, source_file, loaded_at
  FROM dated WHERE trade_date IS NOT NULL AND NOT (high < low)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY instrument_id, trade_date
    ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST, close DESC NULLS LAST,
             open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             volume DESC NULLS LAST, product DESC NULLS LAST) AS rn
  FROM accepted
),
clean AS (
  SELECT instrument_id, product, trade_date, open, high, low, close, volume, source_file,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM ranked WHERE rn = 1
)"""

CLEAN_BARS_SQL = f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean"

PARSED_BAR_DATES_SQL = f"SELECT DISTINCT Date, {TRADE_DATE_EXPR} AS trade_date FROM fuel_bars"

BAR_DATE_PARTS_SQL = f"""
SELECT trade_date, CAST(year(trade_date) AS INTEGER) AS Year, CAST(month(trade_date) AS INTEGER) AS Month,
       CAST(day(trade_date) AS INTEGER) AS Day, CAST(dayofweek(trade_date) + 1 AS INTEGER) AS day_of_week
FROM (SELECT DISTINCT {TRADE_DATE_EXPR} AS trade_date FROM fuel_bars) WHERE trade_date IS NOT NULL"""

BAR_RANGE_RETURN_SQL = f"""
SELECT instrument_id, product, Date, open, high, low, close, volume, CAST(loaded_at AS TIMESTAMP) AS loaded_at,
       high - low AS Price_Range,
       CASE WHEN open <> 0 THEN {round_half_up('(close - open) / open', 4)} END AS Daily_Return
FROM fuel_bars"""

WEEKDAY_BARS_SQL = f"""
SELECT * REPLACE (CAST(loaded_at AS TIMESTAMP) AS loaded_at) FROM (
  SELECT *, {TRADE_DATE_EXPR} AS trade_date FROM fuel_bars
) WHERE dayofweek(trade_date) BETWEEN 1 AND 5"""

VOLUME_ARITHMETIC_SQL = "SELECT volume, volume * 2 AS doubled, volume + 10 AS plus_ten FROM fuel_bars"

EVEN_VOLUME_BARS_SQL = "SELECT * REPLACE (CAST(loaded_at AS TIMESTAMP) AS loaded_at) FROM fuel_bars WHERE volume % 2 = 0"

CRUDE_GASOLINE_UNION_SQL = """
SELECT Date, product, close FROM fuel_bars WHERE product = 'CRUDE'
UNION ALL
SELECT Date, product, close FROM fuel_bars WHERE product = 'GASOLINE'"""

BAR_QUALITY_SQL = f"""
WITH d AS (
  SELECT instrument_id, product, Date, open, high, low, close, volume, source_file, loaded_at,
         count(*) AS n
  FROM fuel_bars GROUP BY ALL
)
SELECT source_file, sum(n)::BIGINT AS rows,
       sum(CASE WHEN {TRADE_DATE_EXPR} IS NULL THEN n ELSE 0 END)::BIGINT AS bad_date,
       sum(CASE WHEN open IS NULL OR isnan(open) THEN n ELSE 0 END)::BIGINT AS missing_open,
       sum(CASE WHEN close IS NULL OR isnan(close) THEN n ELSE 0 END)::BIGINT AS missing_close,
       sum(CASE WHEN volume IS NULL THEN n ELSE 0 END)::BIGINT AS missing_volume,
       sum(CASE WHEN high < low THEN n ELSE 0 END)::BIGINT AS inverted,
       sum(n - 1)::BIGINT AS repeated
FROM d GROUP BY source_file"""

BAR_REVISIONS_SQL = f"""
WITH d AS (SELECT *, {TRADE_DATE_EXPR} AS trade_date FROM fuel_bars),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY loaded_at ASC, close DESC NULLS LAST) AS rf,
    row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY loaded_at DESC, close DESC NULLS LAST) AS rl
  FROM d WHERE trade_date IS NOT NULL
)
SELECT instrument_id, trade_date, count(*)::BIGINT AS deliveries,
       max(CASE WHEN rf = 1 THEN close END) AS first_close,
       max(CASE WHEN rl = 1 THEN close END) AS last_close,
       CAST(max(CASE WHEN rf = 1 THEN loaded_at END) AS TIMESTAMP) AS first_loaded_at,
       CAST(max(CASE WHEN rl = 1 THEN loaded_at END) AS TIMESTAMP) AS last_loaded_at
FROM r GROUP BY instrument_id, trade_date
HAVING count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) >= 2"""

BARS_JOIN_INSTRUMENTS_SQL = """
SELECT b.instrument_id, i.symbol, i.hub, b.product, b.Date, b.close
FROM fuel_bars b JOIN fuel_instruments i ON b.instrument_id IS NOT DISTINCT FROM i.instrument_id"""

TOTAL_VOLUME_SQL = "SELECT sum(volume)::BIGINT AS total_volume, count(*)::BIGINT AS rows FROM fuel_bars"

VOLUME_BY_PRODUCT_SQL = "SELECT product, sum(volume)::BIGINT AS total_volume FROM fuel_bars GROUP BY product"


def discrete_quantile_cte(name: str, source: str, group: str, value: str, num: int, den: int) -> str:
    """CTE ``name(group, n, q)``: smallest value with at least num/den of the group's values at or below it."""
    return f"""
{name} AS (
  SELECT {group}, n, min(v) AS q FROM (
    SELECT {group}, v, count(*) OVER (PARTITION BY {group}) AS n,
           count(*) OVER (PARTITION BY {group} ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le
    FROM (SELECT {group}, {value} AS v FROM {source} WHERE {value} IS NOT NULL AND NOT isnan({value}))
  ) WHERE le * {den} >= n * {num} GROUP BY {group}, n
)"""


VOLUME_P75_SQL = "WITH " + discrete_quantile_cte("q", "fuel_bars", "product", "CAST(volume AS DOUBLE)", 3, 4) + """
SELECT product, n::BIGINT AS n, CAST(q AS BIGINT) AS volume_p75 FROM q"""

CRUDE_THRESHOLD_CTE = discrete_quantile_cte(
    "t", "(SELECT * FROM fuel_bars WHERE product = 'CRUDE')", "product", "CAST(volume AS DOUBLE)", 3, 4)

BARS_ABOVE_CRUDE_P75_SQL = f"""WITH {CRUDE_THRESHOLD_CTE}
SELECT b.* REPLACE (CAST(b.loaded_at AS TIMESTAMP) AS loaded_at) FROM fuel_bars b WHERE b.volume > (SELECT q FROM t)"""


def _impute_sql(fits: str) -> str:
    return f"""{fits}
SELECT b.instrument_id, b.product, b.Date,
       CASE WHEN b.open IS NULL OR isnan(b.open) THEN f.open ELSE b.open END AS open,
       b.high, b.low,
       CASE WHEN b.close IS NULL OR isnan(b.close) THEN f.close ELSE b.close END AS close,
       CASE WHEN b.volume IS NULL THEN f.volume ELSE b.volume END AS volume,
       b.source_file, CAST(b.loaded_at AS TIMESTAMP) AS loaded_at
FROM fuel_bars b LEFT JOIN f ON b.product = f.product"""


MEDIAN_IMPUTED_BARS_SQL = _impute_sql(
    "WITH " + discrete_quantile_cte("mo", "fuel_bars", "product", "open", 1, 2) + ","
    + discrete_quantile_cte("mc", "fuel_bars", "product", "close", 1, 2) + ","
    + discrete_quantile_cte("mv", "fuel_bars", "product", "CAST(volume AS DOUBLE)", 1, 2) + """,
p AS (SELECT DISTINCT product FROM fuel_bars),
f AS (
  SELECT p.product, mo.q AS open, mc.q AS close, CAST(mv.q AS BIGINT) AS volume
  FROM p LEFT JOIN mo USING (product) LEFT JOIN mc USING (product) LEFT JOIN mv USING (product)
)""")

MEAN_IMPUTED_BARS_SQL = _impute_sql("""WITH f AS (
  SELECT product,
         avg(CASE WHEN NOT isnan(open) THEN open END) AS open,
         avg(CASE WHEN NOT isnan(close) THEN close END) AS close,
         CAST(trunc(avg(volume)) AS BIGINT) AS volume
  FROM fuel_bars GROUP BY product
)""")

MOVING_AVERAGE_CLOSE_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT instrument_id, trade_date, close,
  {round_half_up('avg(close) OVER (PARTITION BY instrument_id ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)', 2)} AS "7D_MA_Close"
FROM clean"""

LOG_RETURNS_CTE = f"""{CLEAN_BARS_CTE},
lr AS (
  SELECT instrument_id, trade_date,
         CASE WHEN close > 0 AND prev > 0 THEN ln(close / prev) END AS log_return
  FROM (SELECT *, lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS prev FROM clean)
)"""

ROLLING_VOLATILITY_SQL = f"""WITH {LOG_RETURNS_CTE}
SELECT instrument_id, trade_date, log_return,
       stddev_samp(log_return) OVER (PARTITION BY instrument_id ORDER BY trade_date
                                     ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20
FROM lr"""

PRICE_SPIKES_SQL = f"""WITH {LOG_RETURNS_CTE},
s AS (
  SELECT *, avg(log_return) OVER (PARTITION BY instrument_id) AS m,
            stddev_pop(log_return) OVER (PARTITION BY instrument_id) AS s
  FROM lr
)
SELECT instrument_id, trade_date, log_return, (log_return - m) / s AS z
FROM s WHERE log_return IS NOT NULL AND s > 0 AND abs(log_return - m) > 4 * s"""

BAR_GAPS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT instrument_id, prev_date, trade_date, CAST(trade_date - prev_date AS INTEGER) AS gap_days
FROM (SELECT instrument_id, trade_date, lag(trade_date) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS prev_date
      FROM clean)
WHERE trade_date - prev_date > 4"""

MONTHLY_OHLC_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT instrument_id, CAST(date_trunc('month', trade_date) AS DATE) AS month,
       arg_min_null(open, trade_date) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, trade_date) AS close, sum(volume)::BIGINT AS volume, count(*)::BIGINT AS bars
FROM clean GROUP BY ALL"""

TREND_SLOPE_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT instrument_id, count(*)::BIGINT AS n,
       regr_slope(close, CAST(trade_date - DATE '1970-01-01' AS DOUBLE)) AS slope, avg(close) AS mean_close
FROM clean WHERE close IS NOT NULL GROUP BY instrument_id HAVING count(*) >= 2"""

PRODUCT_DAILY_SUMMARY_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT product, trade_date, count(*)::BIGINT AS instruments, sum(volume)::BIGINT AS total_volume,
       avg(close) AS mean_close, max(high) AS max_high, min(low) AS min_low
FROM clean GROUP BY product, trade_date"""

FRONT_MONTH_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT product, trade_date, instrument_id, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY product, trade_date ORDER BY volume DESC NULLS LAST, instrument_id) AS r
  FROM clean
) WHERE r = 1"""

TOP_INSTRUMENTS_SQL = f"""WITH {CLEAN_BARS_CTE},
t AS (SELECT product, instrument_id, sum(volume)::BIGINT AS total_volume FROM clean
      GROUP BY product, instrument_id HAVING sum(volume) IS NOT NULL)
SELECT product, rank, instrument_id, total_volume FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product ORDER BY total_volume DESC, instrument_id) AS INTEGER) AS rank
  FROM t
) WHERE rank <= 10"""


def exact_mean_2(expr: str) -> str:
    """Mean of a double column rounded half away from zero to 2 places, computed exactly.

    The values are read as decimals from their shortest text form and summed as
    integers of 1e-8; the rounding is integer division.  NaN if a NaN takes part.
    """
    units = f"CAST(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(28, 8)) * 100000000 AS HUGEINT)"
    s = f"sum(CASE WHEN NOT isnan({expr}) THEN {units} END)"
    n = f"count(CASE WHEN NOT isnan({expr}) THEN 1 END)"
    half_up = f"((2 * abs({s}) + CAST(1000000 AS HUGEINT) * {n}) // (CAST(2000000 AS HUGEINT) * {n}))"
    return (f"CASE WHEN bool_or(isnan({expr})) THEN CAST('NaN' AS DOUBLE) WHEN {n} = 0 THEN NULL "
            f"ELSE sign({s}) * CAST({half_up} AS DOUBLE) / 100 END")


def _pivot_columns(source_close: str) -> str:
    return ",\n  ".join(
        f"{exact_mean_2(f'CASE WHEN product = {chr(39)}{p}{chr(39)} THEN {source_close} END')} AS \"{p}\""
        for p in PRODUCT_CODES
    )


CLOSE_PIVOT_BY_PRODUCT_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT trade_date AS Date,
  {_pivot_columns('close')}
FROM clean GROUP BY trade_date"""

PRODUCT_CORRELATION_SQL = f"""WITH {CLEAN_BARS_CTE},
m AS (SELECT product, trade_date, avg(close) AS m FROM clean GROUP BY product, trade_date),
p AS (SELECT DISTINCT product FROM clean),
pairs AS (SELECT a.product AS product_a, b.product AS product_b FROM p a JOIN p b ON a.product < b.product),
stats AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS n, corr(a.m, b.m) AS r
  FROM m a JOIN m b ON a.trade_date = b.trade_date AND a.product < b.product
  WHERE a.m IS NOT NULL AND b.m IS NOT NULL
  GROUP BY 1, 2
)
SELECT pairs.product_a, pairs.product_b, coalesce(stats.n, 0)::BIGINT AS n,
       CASE WHEN stats.n >= 2 AND NOT isnan(stats.r) THEN stats.r END AS correlation
FROM pairs LEFT JOIN stats USING (product_a, product_b)"""

FILTERED_BARS_CTE = f"""{CRUDE_THRESHOLD_CTE},
kept AS (
  SELECT instrument_id, product, trade_date AS Date, open, high, low, close, volume, source_file, loaded_at
  FROM (SELECT *, {TRADE_DATE_EXPR} AS trade_date FROM fuel_bars)
  WHERE volume > (SELECT q FROM t) AND dayofweek(trade_date) BETWEEN 1 AND 5
)"""

FUTURES_FILTERED_SQL = f"""WITH {FILTERED_BARS_CTE}
SELECT instrument_id, product, Date, open, high, low, close, volume, source_file,
       CAST(loaded_at AS TIMESTAMP) AS loaded_at,
       high - low AS Price_Range,
       CASE WHEN open <> 0 THEN {round_half_up('(close - open) / open', 4)} END AS Daily_Return,
       {round_half_up('avg(close) OVER (PARTITION BY instrument_id ORDER BY Date NULLS FIRST, loaded_at NULLS FIRST, source_file NULLS FIRST, close NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, volume NULLS FIRST, product NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)', 2)} AS "7D_MA_Close"
FROM kept"""

FUTURES_CLOSE_PIVOT_SQL = f"""WITH {FILTERED_BARS_CTE}
SELECT Date,
  {_pivot_columns('close')}
FROM kept GROUP BY Date"""

TICKER_CLOSE_PIVOT_SQL = f"""WITH {FILTERED_BARS_CTE},
labelled AS (
  SELECT Date, 'Crude' AS Ticker, close FROM kept WHERE product = 'CRUDE'
  UNION ALL
  SELECT Date, 'Gasoline' AS Ticker, close FROM kept WHERE product = 'GASOLINE'
)
SELECT Date,
  {exact_mean_2("CASE WHEN Ticker = 'Crude' THEN close END")} AS "Crude",
  {exact_mean_2("CASE WHEN Ticker = 'Gasoline' THEN close END")} AS "Gasoline"
FROM labelled GROUP BY Date"""

CLOSES_PER_INSTRUMENT_SQL = """
SELECT instrument_id, count(*)::BIGINT AS n,
       list(close ORDER BY loaded_at ASC NULLS FIRST, Date ASC NULLS FIRST, close ASC NULLS FIRST) AS closes
FROM fuel_bars GROUP BY instrument_id"""

EVEN_VOLUME_DOUBLED_SQL = """
SELECT instrument_id, Date, volume, volume * 2 AS mapped FROM fuel_bars WHERE volume % 2 = 0"""

VOLUME_FOLD_BY_PRODUCT_SQL = "SELECT product, sum(volume)::BIGINT AS folded FROM fuel_bars GROUP BY product"

INSTRUMENT_CHECK_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT coalesce(b.instrument_id, i.instrument_id) AS instrument_id, bool_or(i.instrument_id IS NOT NULL) AS listed, count(b.trade_date)::BIGINT AS bars,
       count(*) FILTER (b.product <> i.product)::BIGINT AS wrong_product, count(*) FILTER (b.trade_date < i.listed_on)::BIGINT AS before_listing,
       count(*) FILTER (b.trade_date > i.expires_on)::BIGINT AS after_expiry
FROM clean b FULL JOIN fuel_instruments i ON b.instrument_id = i.instrument_id GROUP BY 1"""

BACKTEST_SQL = f"""WITH {CLEAN_BARS_CTE},
m AS (
  SELECT *, avg(close) OVER (PARTITION BY instrument_id ORDER BY trade_date ROWS 6 PRECEDING) AS mean,
         lead(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) / close AS growth
  FROM clean WHERE close > 0
)
SELECT instrument_id, count(growth)::BIGINT AS moves, count(*) FILTER (growth IS NOT NULL AND close > mean * (1 + 1e-9))::BIGINT AS held_moves,
       arg_max(close, trade_date) / arg_min(close, trade_date) AS market_growth,
       coalesce(product(growth) FILTER (close > mean * (1 + 1e-9)), 1) AS rule_growth
FROM m GROUP BY instrument_id HAVING count(*) >= 2"""
