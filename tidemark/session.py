"""Session helpers: shared working folders and per-run databases.

Jobs that write tables put them under the shared folder the cluster names in
``spark.checkpoint.dir`` so that every executor can read them back and a lost
executor never loses a written result.  Each run takes its own sub-folder and
database, so a job can run twice in one session without clashing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "tidemark"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  If the cluster did not set it, the
    SparkContext checkpoint folder is used, and failing that the session's
    warehouse folder, where managed tables live anyway.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running jobs that write tables"
            )
        path = warehouse.rstrip("/") + "/_work"
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/{PACKAGE_FOLDER}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, label: str, location: str | None = None) -> str:
    """Create a uniquely named database located in a fresh run folder."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = location or new_run_dir(spark, label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}/{name}.db'")
    return name
