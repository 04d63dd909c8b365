"""DuckDB SQL stating what the market jobs return."""

from tidemark.plans.bars_sql import CLEAN_BARS_CTE
from tidemark.plans.power_sql import LATEST_READINGS_CTE

ACTIVE_CTE = f"""{CLEAN_BARS_CTE},
active AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product, trade_date ORDER BY volume DESC NULLS LAST, instrument_id) AS n FROM clean
  ) WHERE n = 1
)"""

INDEX_CTE = f"""{ACTIVE_CTE},
followed AS (
  SELECT product, trade_date, instrument_id, close, lag(trade_date) OVER (PARTITION BY product ORDER BY trade_date) AS before
  FROM active WHERE close > 0
),
factors AS (
  SELECT f.product, f.trade_date, f.instrument_id, CASE WHEN c.close > 0 THEN f.close / c.close ELSE 1.0 END AS factor
  FROM followed f LEFT JOIN clean c ON c.instrument_id = f.instrument_id AND c.trade_date = f.before
),
idx AS (
  SELECT *, 100 * product(factor) OVER (PARTITION BY product ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS index_value FROM factors
)"""

RETURN_INDEX_SQL = f"WITH {INDEX_CTE} SELECT product, trade_date, instrument_id, factor, index_value FROM idx"

DRAWDOWNS_SQL = f"""WITH {INDEX_CTE},
h AS (
  SELECT *, max(index_value) OVER (PARTITION BY product ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high,
         row_number() OVER (PARTITION BY product ORDER BY trade_date) AS n FROM idx
),
u AS (SELECT *, coalesce(index_value < high * (1 - 1e-9), false) AS below FROM h),
r AS (SELECT *, n - row_number() OVER (PARTITION BY product ORDER BY trade_date) AS run FROM u WHERE below),
g AS (
  SELECT product, min(n) AS first, max(n) AS last, min(index_value) AS lowest, max(high) AS high, count(*)::BIGINT AS days
  FROM r GROUP BY product, run
)
SELECT g.product, p.trade_date AS peak_date,
       (SELECT min(t.trade_date) FROM u t WHERE t.product = g.product AND t.n BETWEEN g.first AND g.last AND t.index_value <= g.lowest * (1 + 1e-9)) AS trough_date,
       a.trade_date AS recovery_date, g.days, g.lowest / g.high - 1 AS drawdown
FROM g JOIN u p ON p.product = g.product AND p.n = g.first - 1 LEFT JOIN u a ON a.product = g.product AND a.n = g.last + 1"""

TERM_STRUCTURE_SQL = f"""WITH {CLEAN_BARS_CTE},
m AS (
  SELECT b.product, b.trade_date, i.contract_month, avg(b.close) AS m
  FROM clean b JOIN fuel_instruments i USING (instrument_id)
  WHERE b.close IS NOT NULL AND i.contract_month > b.trade_date GROUP BY ALL
),
n AS (
  SELECT *, row_number() OVER w AS n, lead(contract_month) OVER w AS next_month, lead(m) OVER w AS next_close
  FROM m WINDOW w AS (PARTITION BY product, trade_date ORDER BY contract_month)
)
SELECT product, trade_date, contract_month AS near_month, next_month, m AS near_close, next_close, next_close - m AS spread
FROM n WHERE n = 1 AND next_month IS NOT NULL"""

CRACK_SPREADS_SQL = f"""WITH {ACTIVE_CTE}
SELECT trade_date, c.close AS crude, g.close AS gasoline, h.close AS heatoil, 42 * g.close - c.close AS gasoline_crack,
       (84 * g.close + 42 * h.close - 3 * c.close) / 3 AS crack_321
FROM (SELECT * FROM active WHERE product = 'CRUDE') c JOIN (SELECT * FROM active WHERE product = 'GASOLINE') g USING (trade_date)
JOIN (SELECT * FROM active WHERE product = 'HEATOIL') h USING (trade_date)
WHERE c.close IS NOT NULL AND g.close IS NOT NULL AND h.close IS NOT NULL"""

GENERATION_PRICES_SQL = f"""WITH {LATEST_READINGS_CTE},
{ACTIVE_CTE},
f AS (SELECT * FROM (VALUES ('Fossil gas', 'NATGAS'), ('Fossil hard coal', 'COAL'), ('Fossil oil', 'FUELOIL')) AS t(series, product)),
s AS (SELECT country, CAST(ts AS DATE) AS day, series, avg(value) AS mean_value FROM latest GROUP BY ALL),
p AS (SELECT product, trade_date AS price_date, close FROM active WHERE close IS NOT NULL)
SELECT s.country, s.day, s.series, s.mean_value, f.product, p.price_date, p.close
FROM s JOIN f USING (series) ASOF LEFT JOIN p ON f.product = p.product AND s.day >= p.price_date"""
