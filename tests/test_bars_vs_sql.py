"""Bar queries against the DuckDB SQL that states their results, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.oracle import diff, duck, rows_of_duck, rows_of_spark, same_rows
from tidemark.plans import bars, bars_sql, futures, markets, markets_sql, udfs, users_sql
from tidemark.streaming import jobs

CASES = [
    (bars.fuel_bars_ingest, bars_sql.CLEAN_BARS_SQL),
    (bars.parse_bar_dates, bars_sql.PARSED_BAR_DATES_SQL),
    (bars.bar_date_parts, bars_sql.BAR_DATE_PARTS_SQL),
    (bars.bar_range_return, bars_sql.BAR_RANGE_RETURN_SQL),
    (bars.weekday_bars, bars_sql.WEEKDAY_BARS_SQL),
    (bars.map_arithmetic, bars_sql.VOLUME_ARITHMETIC_SQL),
    (bars.filter_even_volume, bars_sql.EVEN_VOLUME_BARS_SQL),
    (bars.bars_union_by_name, bars_sql.CRUDE_GASOLINE_UNION_SQL),
    (bars.bar_quality_report, bars_sql.BAR_QUALITY_SQL),
    (bars.bar_revisions, bars_sql.BAR_REVISIONS_SQL),
    (bars.join_bars_instruments, bars_sql.BARS_JOIN_INSTRUMENTS_SQL),
    (bars.reduce_sum_volume, bars_sql.TOTAL_VOLUME_SQL),
    (bars.reduce_by_key_volume, bars_sql.VOLUME_BY_PRODUCT_SQL),
    (bars.volume_quantile_exact, bars_sql.VOLUME_P75_SQL),
    (bars.bars_above_threshold, bars_sql.BARS_ABOVE_CRUDE_P75_SQL),
    (bars.impute_median_by_product, bars_sql.MEDIAN_IMPUTED_BARS_SQL),
    (bars.impute_mean_by_product, bars_sql.MEAN_IMPUTED_BARS_SQL),
    (bars.moving_average_close, bars_sql.MOVING_AVERAGE_CLOSE_SQL),
    (bars.moving_average_backtest, bars_sql.BACKTEST_SQL),
    (bars.instrument_bar_check, bars_sql.INSTRUMENT_CHECK_SQL),
    (markets.product_return_index, markets_sql.RETURN_INDEX_SQL),
    (markets.product_drawdowns, markets_sql.DRAWDOWNS_SQL),
    (markets.term_structure_daily, markets_sql.TERM_STRUCTURE_SQL),
    (markets.crack_spread_daily, markets_sql.CRACK_SPREADS_SQL),
    (markets.fuel_generation_prices, markets_sql.GENERATION_PRICES_SQL),
    (bars.rolling_volatility_20, bars_sql.ROLLING_VOLATILITY_SQL),
    (bars.price_spike_flags, bars_sql.PRICE_SPIKES_SQL),
    (bars.bar_gaps, bars_sql.BAR_GAPS_SQL),
    (bars.monthly_ohlc_by_instrument, bars_sql.MONTHLY_OHLC_SQL),
    (bars.close_trend_slope, bars_sql.TREND_SLOPE_SQL),
    (bars.product_daily_summary, bars_sql.PRODUCT_DAILY_SUMMARY_SQL),
    (bars.front_month_continuous, bars_sql.FRONT_MONTH_SQL),
    (bars.top_instruments_by_volume, bars_sql.TOP_INSTRUMENTS_SQL),
    (bars.close_pivot_by_product, bars_sql.CLOSE_PIVOT_BY_PRODUCT_SQL),
    (bars.product_close_correlation, bars_sql.PRODUCT_CORRELATION_SQL),
    (futures.futures_filtered, bars_sql.FUTURES_FILTERED_SQL),
    (futures.futures_close_pivot, bars_sql.FUTURES_CLOSE_PIVOT_SQL),
    (futures.crude_gasoline_ticker_pivot, bars_sql.TICKER_CLOSE_PIVOT_SQL),
    (jobs.fuel_bars_stream_upsert, bars_sql.CLEAN_BARS_SQL),
    (bars.group_by_key_closes, bars_sql.CLOSES_PER_INSTRUMENT_SQL),
    (udfs.udf_map_filter, bars_sql.EVEN_VOLUME_DOUBLED_SQL),
    (udfs.udaf_reduce, bars_sql.VOLUME_FOLD_BY_PRODUCT_SQL),
    (udfs.udtf_flat_map, users_sql.NAME_TOKENS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, con, query, sql):
    df = query(spark, folder)
    columns = [d[0] for d in con.execute(sql).description]
    got, want = rows_of_spark(df, columns=columns), rows_of_duck(con, sql)
    assert same_rows(got, want), diff(got, want)
    if folder.endswith("odd"):
        # The odd product list is shuffled, so pivot columns follow that order.
        assert sorted(df.columns) == sorted(columns)
    else:
        assert df.columns == columns
