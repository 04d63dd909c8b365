"""Streaming upserts: several micro-batches, restarts and replays give the batch result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from tidemark.operators import bars as B
from tidemark.operators import users as U
from tidemark.session import new_run_dir
from tidemark.streaming import jobs

T0 = dt.datetime(2024, 1, 1)
RAW_DDL = ("instrument_id bigint, product string, Date string, open double, high double, low double, "
           "close double, volume bigint, source_file string, loaded_at timestamp")


def _land(spark, folder, frames):
    for i, df in enumerate(frames):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")


def _stream(spark, folder, ddl):
    from pyspark.sql.types import StructType

    return (spark.readStream.schema(StructType.fromDDL(ddl)).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_bars_stream_equals_batch_and_survives_restart(spark):
    rows = [
        (1, "CRUDE", "2024-01-02", 1.0, 2.0, 0.5, 1.5, 10, "a.csv", T0 + dt.timedelta(days=5)),
        (1, "CRUDE", "2024-01-02", 1.0, 2.0, 0.5, 1.1, 10, "a.csv", T0),          # older, arrives later
        (1, "CRUDE", "2024-01-03", float("nan"), 2.0, 0.5, 1.5, 10, "a.csv", T0),
        (2, "GAS", "2024-01-03 00:00:00", 1.0, 2.0, 0.5, 1.5, None, "b.csv", T0),
        (2, "GAS", "junk", 1.0, 2.0, 0.5, 1.5, None, "b.csv", T0),
    ]
    landing = new_run_dir(spark, "landing")
    frames = [spark.createDataFrame([r], RAW_DDL) for r in rows[:3]]
    _land(spark, landing, frames)
    out = new_run_dir(spark, "bars_stream")
    first = jobs.bars_stream_upsert(spark, _stream(spark, landing, RAW_DDL), out)
    assert first.count() == 2
    # More files land; the same checkpoint resumes without re-reading the first ones.
    _land(spark, landing + "/more", [spark.createDataFrame(rows[3:], RAW_DDL)])
    final = jobs.bars_stream_upsert(spark, _stream(spark, landing, RAW_DDL), out)
    batch = B.clean_bars(spark.createDataFrame(rows, RAW_DDL))
    assert sorted(final.collect()) == sorted(batch.collect())


def test_user_stream_ignores_late_lower_sequence(spark):
    users = spark.createDataFrame([(1, "Ann", "a@x", T0)], "user_id bigint, name string, email string, created_at timestamp")
    ddl = ("change_id bigint, user_id bigint, op string, name string, email string, seq bigint, "
           "changed_at timestamp, received_at timestamp")
    ch = [(2, 1, "update", "New", "n@x", 9, T0, T0), (1, 1, "update", "Old", "o@x", 3, T0, T0),
          (2, 1, "update", "New", "n@x", 9, T0, T0)]
    landing = new_run_dir(spark, "changes")
    _land(spark, landing, [spark.createDataFrame([c], ddl) for c in ch])
    got = jobs.users_stream(spark, users, _stream(spark, landing, ddl), new_run_dir(spark, "users_stream")).collect()
    assert [(r["user_id"], r["name"]) for r in got] == [(1, "New")]
    assert sorted(got) == sorted(U.apply_changes(users, spark.createDataFrame(ch, ddl)).collect())


@pytest.mark.parametrize("stopped_after", ["some rows", "all rows"])
def test_stream_stopped_inside_a_batch_resumes(spark, monkeypatch, stopped_after):
    ddl = ("change_id bigint, user_id bigint, op string, name string, email string, seq bigint, "
           "changed_at timestamp, received_at timestamp")
    users = spark.createDataFrame([(1, "Ann", "a@x", T0)],
                                  "user_id bigint, name string, email string, created_at timestamp")
    changes = [(i, i % 3, "update", f"n{i}", None, i, T0, T0) for i in range(1, 11)]
    landing, out = new_run_dir(spark, "changes"), new_run_dir(spark, "users_stream")
    _land(spark, landing, [spark.createDataFrame(changes[i: i + 2], ddl) for i in range(0, 10, 2)])
    add, written = jobs.append_rows, []

    def stop(rows, folder, partition_by=()):
        written.append(folder)
        if len(written) < 4:
            return add(rows, folder, partition_by)
        add(rows.limit(1) if stopped_after == "some rows" else rows, folder, partition_by)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "append_rows", stop)
        with pytest.raises(StreamingQueryException):
            jobs.users_stream(spark, users, _stream(spark, landing, ddl), out)
    expected = sorted(U.apply_changes(users, spark.createDataFrame(changes, ddl)).collect())
    for _ in range(2):
        assert sorted(jobs.users_stream(spark, users, _stream(spark, landing, ddl), out).collect()) == expected


def test_rejected_rows_are_set_aside_and_an_empty_stream_gives_an_empty_table(spark):
    landing, out = new_run_dir(spark, "landing"), new_run_dir(spark, "bars_stream")
    bad = [(1, "CRUDE", "junk", 1.0, 2.0, 0.5, 1.5, 10, "a.csv", T0), (1, "CRUDE", "2024-01-02", 1.0, 0.5, 2.0, 1.5, 10, "a.csv", T0)]
    _land(spark, landing, [spark.createDataFrame(bad, RAW_DDL).limit(0)])
    assert jobs.bars_stream_upsert(spark, _stream(spark, landing, RAW_DDL), out).collect() == []
    _land(spark, landing + "/more", [spark.createDataFrame([r], RAW_DDL) for r in bad])
    assert jobs.bars_stream_upsert(spark, _stream(spark, landing, RAW_DDL), out).count() == 0
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_date", "inverted"]
    assert rejected.select("batch").distinct().count() == 2
