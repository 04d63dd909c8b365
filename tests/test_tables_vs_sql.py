"""User, catalog, file and member queries against DuckDB SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.oracle import diff, duck, rows_of_duck, rows_of_spark, same_rows
from tidemark.plans import catalog, files, members, members_sql, users, users_sql
from tidemark.streaming import jobs

CASES = [
    (users.user_changes_merge, users_sql.CURRENT_USERS_SQL),
    (jobs.user_changes_stream, users_sql.CURRENT_USERS_SQL),
    (users.user_history, users_sql.USER_HISTORY_SQL),
    (users.user_duplicate_emails, users_sql.DUPLICATE_EMAILS_SQL),
    (users.flat_map_name_tokens, users_sql.NAME_TOKENS_SQL),
    (users.token_counts, users_sql.TOKEN_COUNTS_SQL),
    (catalog.catalog_lifecycle, users_sql.USERS_COPY_AFTER_DELETE_SQL),
    (catalog.delete_where_query, users_sql.USERS_WITHOUT_POST_DOMAIN_SQL),
    (catalog.insert_append, users_sql.USERS_INSERTED_TWICE_SQL),
    (catalog.create_table_as_query, users_sql.USERS_SNAPSHOT_SQL),
    (files.file_inventory, users_sql.DATA_FILES_SQL),
    (files.landing_load_plan, users_sql.LOAD_PLAN_SQL),
    (files.filter_suffix, users_sql.CSV_FILES_SQL),
    (members.member_json_decode, members_sql.DECODED_MEMBERS_SQL),
    (members.member_json_quarantine, members_sql.QUARANTINED_MEMBERS_SQL),
    (members.member_course_counts, members_sql.COURSE_COUNTS_SQL),
    (members.member_latest_profile, members_sql.LATEST_PROFILES_SQL),
    (jobs.member_docs_stream, members_sql.LATEST_PROFILES_SQL),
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
