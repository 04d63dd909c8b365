"""Power-API queries against DuckDB SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.oracle import diff, duck, rows_of_duck, rows_of_spark, same_rows
from tidemark.plans import power, power_sql
from tidemark.streaming import jobs

CASES = [
    (power.power_response_triage, power_sql.TRIAGE_SQL),
    (power.power_payload_shape, power_sql.PAYLOAD_SHAPE_SQL),
    (power.power_payload_keys, power_sql.PAYLOAD_KEYS_SQL),
    (power.power_field_extract, power_sql.DEPRECATED_FLAG_SQL),
    (power.power_signal_records, power_sql.SIGNAL_RECORDS_SQL),
    (power.power_series_length_check, power_sql.LENGTH_CHECK_SQL),
    (power.power_array_profile, power_sql.ARRAY_PROFILE_SQL),
    (power.power_series_table, power_sql.SERIES_TABLE_SQL),
    (power.power_long_readings, power_sql.LONG_READINGS_SQL),
    (power.power_latest_readings_upsert, power_sql.LATEST_READINGS_SQL),
    (jobs.power_stream_ingest, power_sql.LATEST_READINGS_SQL),
    (power.power_daily_stats, power_sql.DAILY_STATS_SQL),
    (power.power_request_outcomes, power_sql.REQUEST_OUTCOMES_SQL),
    (power.power_request_plan, power_sql.REQUEST_PLAN_SQL),
    (power.power_refetch_plan, power_sql.REFETCH_PLAN_SQL),
    (power.power_monthly_energy, power_sql.MONTHLY_ENERGY_SQL),
    (power.power_hourly_series, power_sql.HOURLY_SERIES_SQL),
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
