"""Import of CSV files into a named table, with column types found from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.catalog import check_provider, save_result
from tidemark.sources.files import read_csv
from tidemark.sources.typed_csv import column_profiles, typed


def import_csv(spark: SparkSession, path: str, table: str | None = None, provider: str = "parquet") -> DataFrame:
    """Save the CSV files under ``path`` (with a header) as ``table`` and report its columns.

    The table is replaced on a rerun; without a name it goes to a new
    database.  A format that is not installed fails before anything is read.
    Returns one row per column: ``position`` (from 1), ``column``, ``kind``,
    ``filled`` (values that are not blank) and ``rows`` (of the table).
    """
    check_provider(spark, provider)
    texts = read_csv(spark, path)
    profiles = column_profiles(texts)
    rows = save_result(typed(texts, profiles), "csv_import", table, provider).count()
    report = [(i, name, kind, filled, rows) for i, (name, kind, filled, _) in enumerate(profiles, 1)]
    return spark.createDataFrame(report, "position int, column string, kind string, filled bigint, rows bigint")
