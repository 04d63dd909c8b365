"""Intermediate results written once to the shared folder and read back.

Written tables survive lost executors and are not computed again by each of
the steps that read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder under the shared folder, and read from there."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
