"""Readers for the desk's Parquet tables.

Every table lives in one folder as ``<name>.parquet``.  Reading through
``spark.read.parquet`` keeps column pruning and filter push-down available to
every query built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_run_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new folder and read from there.

    The steps that read it do not compute it again, and Spark knows its size,
    so it broadcasts the rows in a join only if they are few.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
