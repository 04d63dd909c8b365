"""Plan, fetch and save power readings in one run that can be restarted.

Answers are stored as they arrive in the run's folder.  A run started again
with the same folder only sends the requests that have no answer yet, so each
request is answered once.  Three tables come out, each replaced on a rerun:
the readings, the answers that cannot be used, with the reason, and the
requests without an answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.json import allow_repeated_keys
from tidemark.operators import power as P
from tidemark.plans.catalog import check_provider, replace_table
from tidemark.plans.power import request_plan, requests
from tidemark.session import fresh_database, new_run_dir
from tidemark.sources.http import RESPONSE_DDL, Transport, fetch

REQUEST_KEY = ["country", "start"]
REJECTED, UNANSWERED = "_rejected", "_unanswered"  # added to the name of the readings table


def fetch_missing(plan: DataFrame, folder: str, transport: Transport | None = None, url_col: str = "url") -> DataFrame:
    """Answers to the planned requests; those without one in ``folder`` are sent, and their answers added to it.

    ``plan`` has one row per ``country`` and ``start``.  A request that failed
    without an answer counts as missing and is sent again by a later run.
    """
    spark = plan.sparkSession
    schema = StructType(plan.schema.fields + StructType.fromDDL(RESPONSE_DDL).fields)
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)  # so that there is something to read

    def answers() -> DataFrame:
        return spark.read.schema(schema).parquet(folder).where("status IS NOT NULL")

    missing = plan.join(answers().select(*REQUEST_KEY), REQUEST_KEY, "left_anti").select(*plan.columns)
    fetch(missing, url_col, transport).write.mode("append").parquet(folder)
    return answers().join(plan.select(*REQUEST_KEY), REQUEST_KEY, "left_semi")


def ingest_planned(plan: DataFrame, folder: str, table: str | None = None, provider: str = "parquet",
                   transport: Transport | None = None, url_col: str = "url") -> DataFrame:
    """Fetch the planned requests and save the readings of all usable answers as ``table``.

    Returns the table: ``country``, ``start``, ``series_pos``, ``series``,
    ``pos``, ``ts`` and ``value``.  Unusable answers go to
    ``<table>_rejected`` with their ``reason`` and the first part of their
    body, requests without an answer to ``<table>_unanswered``; neither stops
    the run.  Without a name the tables go to a new database.
    """
    spark = plan.sparkSession
    check_provider(spark, provider)
    allow_repeated_keys(spark)
    table = table or f"{fresh_database(spark, 'power')}.power_readings"
    answers = fetch_missing(plan, folder, transport, url_col)
    judged = P.judged(answers)
    rejected = judged.where(F.col("_production") != "ok").select(
        *REQUEST_KEY, "status", "content_type", F.col("_production").alias("reason"), F.substring("body", 1, P.EXCERPT_CHARS).alias("excerpt"))
    unanswered = plan.join(answers.select(*REQUEST_KEY), REQUEST_KEY, "left_anti").select(*REQUEST_KEY, "end")
    replace_table(rejected, table + REJECTED, provider)
    replace_table(unanswered, table + UNANSWERED, provider)
    return replace_table(P.long_readings(P.parsed_production(judged, REQUEST_KEY), REQUEST_KEY), table, provider)


def power_fetch_to_table(spark: SparkSession, data_dir: str, folder: str | None = None, table: str | None = None,
                         provider: str = "parquet", transport: Transport | None = None) -> DataFrame:
    """Readings of every country and day over the period the request log covers, fetched and saved as a table.

    Give the ``folder`` of a run that was stopped to continue it.
    """
    plan = request_plan(requests(spark, data_dir))
    return ingest_planned(plan, folder or new_run_dir(spark, "power_answers"), table, provider, transport)
