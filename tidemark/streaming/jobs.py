"""Structured Streaming ingestion jobs.

Each job reads its landing table as a stream, reduces the accepted rows of
every micro-batch to the greatest per key, and appends them to a Parquet
folder.  Reading the table reduces them once more in the same way.  As the
greatest of some rows stays the same when a row comes twice or in another
order, a batch that is replayed after a stop changes nothing: the result
equals the batch job's on the same input, whatever the batch boundaries.

Rejected rows are appended to a folder of their own with the number of their
``batch``; a replayed batch can list its rejects again under the same number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day_of_epoch_seconds
from tidemark.functions.json import allow_repeated_keys
from tidemark.operators import bars as B
from tidemark.operators import members as M
from tidemark.operators import power as P
from tidemark.operators import users as U
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table
from tidemark.streaming.runs import run_to_completion, stream_table

Step = Callable[[DataFrame], DataFrame]


def append_rows(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows to a Parquet folder, one writer for each partition value."""
    writer = rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by) if partition_by else rows.write
    writer.mode("append").parquet(folder)


def upsert_stream(stream: DataFrame, out_dir: str, accepted: Step, fold: Step, rejected: Step | None = None,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Append ``fold(accepted(batch))`` of every micro-batch to a table, and return the table folded.

    The checkpoint, the rows and the rejected rows lie under ``out_dir``; a
    later call with the same folder goes on where the last one stopped.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if rejected is not None:
            append_rows(rejected(batch).withColumn("batch", F.lit(batch_id)), f"{out_dir}/quarantine")
        append_rows(fold(accepted(batch)), f"{out_dir}/rows", partition_by)

    nothing = fold(accepted(spark.createDataFrame([], stream.schema)))
    append_rows(nothing, f"{out_dir}/rows", partition_by)  # a stream without input leaves an empty table
    run_to_completion(stream, handle, f"{out_dir}/checkpoint")
    return fold(spark.read.schema(nothing.schema).parquet(f"{out_dir}/rows").select(*nothing.columns))


# --- futures bars ----------------------------------------------------------------

def bars_stream_upsert(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Upsert validated bars from a stream into a table partitioned by trade date."""
    return upsert_stream(
        stream.select(*B.RAW_COLUMNS), out_dir, lambda batch: B.accepted_rows(batch).select(*B.CLEAN_COLUMNS),
        lambda rows: B.latest_delivery(rows).select(*B.CLEAN_COLUMNS), B.rejected_rows, ["trade_date"])


def fuel_bars_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw bar table into the date-partitioned clean bar table, latest delivery winning."""
    return bars_stream_upsert(spark, stream_table(spark, data_dir, "fuel_bars"), new_run_dir(spark, "bars_stream"))


# --- power responses -------------------------------------------------------------

def power_stream(spark: SparkSession, stream: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Triage streamed responses, quarantine rejects, upsert latest readings by month of reading."""
    allow_repeated_keys(spark)

    def readings(batch: DataFrame) -> DataFrame:
        found = P.long_readings(P.usable_production(batch, requests), ["response_id", "country", "fetched_at"])
        month = F.trunc(utc_day_of_epoch_seconds(F.unix_seconds("ts")), "month")
        return found.select(*P.READING_KEY, *P.READING_ORDER, "value").withColumn("month", month)

    return upsert_stream(stream, out_dir, readings, P.newest_readings,
                         lambda batch: P.triage(batch, requests).where(F.col("verdict") != "ok"), ["month"]).select(*P.LATEST_COLUMNS)


def power_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream logged API responses into the latest readings, quarantining rejected responses."""
    return power_stream(spark, stream_table(spark, data_dir, "power_responses"),
                        read_table(spark, data_dir, "power_requests"), new_run_dir(spark, "power_stream"))


# --- user change feed ---------------------------------------------------------------

def users_stream(spark: SparkSession, users: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Apply a streamed change feed to the table ``users``; what the feed did to each user is stored."""
    changed = upsert_stream(changes, out_dir, U.summarize_changes, U.fold_states)
    return U.current_users(U.combine_states(U.initial_state(users), changed))


def user_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user change feed into the user table; late or repeated changes cannot override newer ones."""
    return users_stream(spark, read_table(spark, data_dir, "app_users"),
                        stream_table(spark, data_dir, "app_user_changes"), new_run_dir(spark, "users_stream"))


# --- member documents ----------------------------------------------------------------

def members_stream(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Decode streamed member documents, quarantine bad ones, upsert latest profiles."""
    allow_repeated_keys(spark)
    return upsert_stream(stream, out_dir, lambda batch: M.latest_profiles(M.decode(batch)), M.newest_profiles, M.quarantine)


def member_docs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream member documents into the latest profiles, quarantining undecodable ones."""
    return members_stream(spark, stream_table(spark, data_dir, "member_docs"), new_run_dir(spark, "members_stream"))
