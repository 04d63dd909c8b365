"""Catalog and table lifecycle jobs: create, load, copy, describe, delete, list.

Tables are stored in the requested provider -- ``parquet`` by default and
``delta`` when that package is on the classpath (asking for Delta without it
fails clearly; Parquet is never written in its place).  Every job works in a
database of its own located in a fresh folder under the shared folder, so it
can run repeatedly in one session.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import fresh_database, new_run_dir
from tidemark.sources.tables import read_table

USERS_DDL = "id BIGINT, name STRING, email STRING"


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


# Setting that makes the catalog keep the partitions of file tables.
CATALOG_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"

# Session extension that Delta Lake is enabled with.
DELTA_EXTENSION = "io.delta.sql.DeltaSparkSessionExtension"


def check_provider(spark: SparkSession, provider: str) -> str:
    """Return the provider name, failing clearly when Delta is asked for but not enabled."""
    provider = provider.lower()
    if provider == "delta" and DELTA_EXTENSION not in (spark.conf.get("spark.sql.extensions", "") or ""):
        raise RuntimeError(
            "provider 'delta' requested but Delta Lake is not installed in this session "
            f"(spark.sql.extensions does not include {DELTA_EXTENSION})"
        )
    return provider


def save_table(df: DataFrame, table: str, provider: str = "parquet", mode: str = "errorifexists",
               partition_by: list[str] | None = None) -> DataFrame:
    """Create a managed table (``mode="overwrite"`` replaces one) and return it read back."""
    spark = df.sparkSession
    w = df.write.format(check_provider(spark, provider)).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(table)
    return spark.table(table)


def replace_table(df: DataFrame, table: str, provider: str = "parquet", partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``table`` hold exactly ``df`` and return it read back; a rerun replaces it.

    The rows are written to a new folder before the name moves to it, so
    ``df`` may be computed from the table itself, and a job stopped before
    that leaves the table as it was.  Earlier contents stay on disk.  A managed
    table is refused, since dropping it would delete its files.
    """
    spark = df.sparkSession
    provider = check_provider(spark, provider)
    exists = spark.catalog.tableExists(table)
    if exists and spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} exists and was not made by replace_table")
    folder = new_run_dir(spark, "table")
    writer = df.write
    if partition_by:
        # One writer for each partition value; adaptive execution splits a large value over several.
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.format(provider).save(folder)
    _name_folder(spark, table, folder, df.schema, provider, partition_by, exists)
    return spark.table(table).select(*[F.col(f"`{c}`") for c in df.columns])


def _name_folder(spark: SparkSession, table: str, folder: str, schema: StructType, provider: str,
                 partition_by: Sequence[str], exists: bool) -> None:
    """Let ``table`` stand for the rows in ``folder``."""
    if exists:
        spark.sql(f"DROP TABLE {_q(table)}")
    if not partition_by:
        spark.catalog.createTable(table, path=folder, source=provider, schema=schema)
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    # Readers find the partitions in the folder; noting thousands of them in the catalog takes longer than writing them.
    noted = spark.conf.get(CATALOG_PARTITIONS)
    spark.conf.set(CATALOG_PARTITIONS, "false")
    try:
        spark.sql(f"CREATE TABLE {_q(table)} ({columns}) USING {provider} PARTITIONED BY ({', '.join(map(_q, partition_by))}) "
                  f"LOCATION '{folder}'")
    finally:
        spark.conf.set(CATALOG_PARTITIONS, noted)


def merge_table(rows: DataFrame, table: str, fold: Callable[[DataFrame], DataFrame], provider: str = "parquet") -> DataFrame:
    """Merge ``rows`` into ``table``, made if it does not exist, and return it read back.

    ``fold`` reduces the old and new rows together; if it keeps the greatest
    per key, merging the same rows again changes nothing.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        rows = spark.table(table).unionByName(rows)
    return replace_table(fold(rows), table, provider)


def save_result(df: DataFrame, name: str, table: str | None = None, provider: str = "parquet") -> DataFrame:
    """Save a job's result as ``table``, replacing it, or as ``name`` in a new database if none is given."""
    if table is not None:
        return replace_table(df, table, provider)
    return save_table(df, f"{fresh_database(df.sparkSession, 'results')}.{name}", provider)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(name)}{loc}")


def create_table(spark: SparkSession, table: str, ddl: str, provider: str = "parquet") -> None:
    """Create an empty typed table unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(table)} ({ddl}) USING {check_provider(spark, provider)}")


def insert_rows(df: DataFrame, table: str) -> None:
    """Append rows by position, as ``INSERT INTO`` does; a second call duplicates them."""
    df.write.insertInto(table, overwrite=False)


def create_table_as(spark: SparkSession, table: str, query: DataFrame, provider: str = "parquet") -> DataFrame:
    """``CREATE TABLE ... AS SELECT``; fails if the table already exists."""
    view = f"_ctas_src_{abs(hash(table)) % 10**9}"
    query.createOrReplaceTempView(view)
    try:
        spark.sql(f"CREATE TABLE {_q(table)} USING {check_provider(spark, provider)} AS SELECT * FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(table)


def delete_statement(table: str, condition: str) -> str:
    return f"DELETE FROM {_q(table)} WHERE {condition}"


def delete_where(spark: SparkSession, table: str, condition: str, staging_dir: str) -> DataFrame:
    """Delete rows where the SQL ``condition`` is true; rows where it is false or unknown stay.

    Providers with native ``DELETE`` (Delta) run it in place.  For Parquet the
    surviving rows are staged to ``staging_dir`` first and then written over
    the table, so the table is never read and overwritten in one job.
    """
    if describe_provider(spark, table) == "delta":
        spark.sql(delete_statement(table, condition))
        return spark.table(table)
    keep = spark.table(table).where(~F.coalesce(F.expr(condition), F.lit(False)))
    keep.write.parquet(staging_dir)
    spark.read.parquet(staging_dir).write.insertInto(table, overwrite=True)
    return spark.table(table)


def describe_rows(spark: SparkSession, table: str) -> DataFrame:
    """``DESCRIBE EXTENDED``: the column rows and the storage ``Provider`` row."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_q(table)}").collect()
    names = [f.name for f in spark.table(table).schema.fields]
    keep, seen = [], set()
    for r in rows:
        if r["col_name"] in names + ["Provider"] and r["col_name"] not in seen:
            seen.add(r["col_name"])
            value = r["data_type"].lower() if r["col_name"] == "Provider" else r["data_type"]
            keep.append((r["col_name"], value))
    return spark.createDataFrame(keep, "col_name string, data_type string")


def describe_provider(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_q(table)}").where(F.col("col_name") == "Provider").collect()
    return rows[0]["data_type"].lower() if rows else ""


def show_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of one database; temporary views are left out."""
    return spark.sql(f"SHOW TABLES IN {_q(database)}").where(~F.col("isTemporary"))


# --- jobs over the user table -------------------------------------------------------

def _users_as_rows(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").alias("id"), "name", "email")


def build_user_catalog(spark: SparkSession, users: DataFrame, database: str | None = None,
                       provider: str = "parquet") -> str:
    """Create a database with ``users`` (typed, loaded) and ``users_copy`` (CTAS).

    The copy is described, the row whose id is the smallest user id is
    deleted from the copy only, and the tables are listed.  Returns the
    database name.
    """
    run = new_run_dir(spark, "catalog")
    database = database or fresh_database(spark, "users_db", run)
    create_database(spark, database)
    create_table(spark, f"{database}.users", USERS_DDL, provider)
    insert_rows(_users_as_rows(users), f"{database}.users")
    create_table_as(spark, f"{database}.users_copy", spark.table(f"{database}.users"), provider)
    describe_rows(spark, f"{database}.users_copy")
    smallest = users.agg(F.min("user_id")).collect()[0][0]
    cond = "false" if smallest is None else f"id = {smallest}"
    delete_where(spark, f"{database}.users_copy", cond, f"{run}/staging_users_copy")
    show_tables(spark, database)
    return database


def catalog_lifecycle(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Rows of ``users_copy`` after the full create/load/copy/delete lifecycle."""
    db = build_user_catalog(spark, read_table(spark, data_dir, "app_users"), database)
    return spark.sql(f"SELECT * FROM {_q(db)}.`users_copy`")


def show_tables_query(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Tables of a database built by the user catalog lifecycle (a fresh one unless named)."""
    db = build_user_catalog(spark, read_table(spark, data_dir, "app_users"), database)
    return show_tables(spark, db)


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and storage format of the copied user table."""
    db = build_user_catalog(spark, read_table(spark, data_dir, "app_users"))
    return describe_rows(spark, f"{db}.users_copy")


def delete_where_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the user table, delete users at one mail domain, return what remains."""
    run = new_run_dir(spark, "delete_where")
    db = fresh_database(spark, "users_db", run)
    users = read_table(spark, data_dir, "app_users")
    save_table(users, f"{db}.app_users_source")
    create_table_as(spark, f"{db}.app_users_copy", spark.table(f"{db}.app_users_source"))
    return delete_where(spark, f"{db}.app_users_copy", "endswith(email, '@post.example.org')",
                        f"{run}/staging")


def insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the user rows into an empty typed table twice."""
    db = fresh_database(spark, "users_db")
    table = f"{db}.users"
    create_table(spark, table, USERS_DDL)
    rows = _users_as_rows(read_table(spark, data_dir, "app_users"))
    insert_rows(rows, table)
    insert_rows(rows, table)
    return spark.table(table)


def create_table_as_query(spark: SparkSession, data_dir: str, provider: str = "parquet") -> DataFrame:
    """A new table from all user rows, read back; creating it again would fail."""
    db = fresh_database(spark, "users_db")
    return create_table_as(spark, f"{db}.users_snapshot", read_table(spark, data_dir, "app_users"), provider)
