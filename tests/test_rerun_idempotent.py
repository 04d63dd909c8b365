"""Merged tables: merging again changes nothing, and a write cut short loses nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import members as M
from tidemark.operators import users as U
from tidemark.plans import bars, catalog, members, power, users
from tidemark.session import fresh_database
from tidemark.sources.tables import read_table


class Stopped(Exception):
    """Stands for a job that ends between writing rows and naming them."""


def rows_of(spark, table):
    return sorted(spark.table(table).collect(), key=str) if spark.catalog.tableExists(table) else None


def check_merge(spark, monkeypatch, table, merge):
    """A merge cut short leaves the table; merging then, and again, gives the same rows."""
    def stop(*args):
        raise Stopped

    for _ in range(2):  # once without a table, once with one
        before = rows_of(spark, table)
        with monkeypatch.context() as patch:
            patch.setattr(catalog, "_name_folder", stop)
            with pytest.raises(Stopped):
                merge()
        assert rows_of(spark, table) == before
        once = sorted(merge().collect(), key=str)
        assert once == sorted(merge().collect(), key=str) and len(once) > 0
        assert before is None or before == rows_of(spark, table)


def test_user_feed_merge(spark, small_dir, monkeypatch):
    table = f"{fresh_database(spark, 'rerun')}.users"
    base = read_table(spark, small_dir, "app_users")
    feed = read_table(spark, small_dir, "app_user_changes")
    check_merge(spark, monkeypatch, table, lambda: users.merge_feed(base, feed, table))
    assert sorted(U.current_users(spark.table(table)).collect(), key=str) == sorted(
        U.apply_changes(base, feed).collect(), key=str)


def test_feed_merged_in_parts_equals_the_whole(spark, small_dir):
    table = f"{fresh_database(spark, 'rerun')}.users"
    base = read_table(spark, small_dir, "app_users")
    feed = read_table(spark, small_dir, "app_user_changes")
    for part in (1, 0, 2, 1):
        states = users.merge_feed(base.where(f"user_id % 3 = {part}"), feed.where(f"change_id % 3 = {part}"), table)
    assert sorted(U.current_users(states).collect(), key=str) == sorted(U.apply_changes(base, feed).collect(), key=str)


def test_profile_merge(spark, small_dir, monkeypatch):
    table = f"{fresh_database(spark, 'rerun')}.profiles"
    decoded = M.decode(read_table(spark, small_dir, "member_docs"))
    check_merge(spark, monkeypatch, table, lambda: members.merge_profiles(decoded, table))


def test_readings_merge(spark, small_dir, monkeypatch):
    table = f"{fresh_database(spark, 'rerun')}.readings"
    readings = power.readings_with_fetch_time(spark, small_dir)
    check_merge(spark, monkeypatch, table, lambda: power.merge_readings(readings, table))


def test_bar_ingest_into_the_same_table(spark, small_dir, monkeypatch):
    table = f"{fresh_database(spark, 'rerun')}.bars"
    raw = read_table(spark, small_dir, "fuel_bars")
    month = raw.where("Date rlike '^[0-9]{4}-'").selectExpr("max(left(Date, 7))").first()[0]
    raw = raw.where(f"Date >= '{month}' or Date is null")
    check_merge(spark, monkeypatch, table, lambda: bars.ingest_bars(raw, table))
    assert spark.table(f"{table}_rejected").count() > 0


def test_partitioned_tables_keep_rows_without_a_partition_value(spark):
    table = f"{fresh_database(spark, 'rerun')}.t"
    day = dt.date(2024, 1, 2)
    for rows in ([(day, 1), (None, 2)], [(day, 3)], []):
        found = catalog.replace_table(spark.createDataFrame(rows, "day date, id bigint"), table, partition_by=["day"])
        assert found.columns == ["day", "id"] and sorted(found.collect(), key=str) == sorted(rows, key=str)
    assert spark.table(table).count() == 0
