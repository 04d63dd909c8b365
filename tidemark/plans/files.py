"""Storage listings and the multi-format round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.catalog import check_provider, save_table, show_tables
from tidemark.session import fresh_database, new_run_dir
from tidemark.sources import files as FS
from tidemark.sources.tables import read_table


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty data files of the landing storage listing."""
    return FS.data_files(read_table(spark, data_dir, "storage_files"))


def filter_suffix(spark: SparkSession, data_dir: str, suffix: str = ".csv") -> DataFrame:
    """Listed files whose names end in ``suffix``, case-sensitively."""
    return FS.with_suffix(read_table(spark, data_dir, "storage_files"), suffix)


def delta_available(spark: SparkSession) -> bool:
    try:
        check_provider(spark, "delta")
        return True
    except RuntimeError:
        return False


def round_trip(df: DataFrame, formats: list[str] | None = None) -> DataFrame:
    """Write ``df`` in each format, read it back, register it as a table and list the tables.

    CSV is read with its header and no inference (every column a string);
    JSON with inference (columns sorted by name, all-null columns absent);
    Parquet and Delta as stored.  Returns one row per format and column of the
    frame read back, with the row count read.
    """
    spark = df.sparkSession
    if formats is None:
        formats = ["csv", "json", "parquet"] + (["delta"] if delta_available(spark) else [])
    run = new_run_dir(spark, "round_trip")
    db = fresh_database(spark, "formats", run)
    out = []
    for fmt in formats:
        path = f"{run}/{fmt}"
        if fmt == "delta":
            check_provider(spark, "delta")
        FS.write_format(df, path, fmt, mode="overwrite")
        if fmt == "csv":
            back = FS.read_csv(spark, path)
        elif fmt == "json":
            back = FS.read_json(spark, path)
        else:
            back = FS.read_provider(spark, path, fmt)
        table = save_table(back, f"{db}.{fmt}_table")
        n = table.count()
        out += [(fmt, i + 1, f.name, f.dataType.simpleString(), n) for i, f in enumerate(back.schema.fields)]
    show_tables(spark, db)
    return spark.createDataFrame(out, "format string, position int, column string, type string, rows bigint")


def format_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the user table through CSV, JSON Lines and Parquet (and Delta if installed)."""
    return round_trip(read_table(spark, data_dir, "app_users"))


def landing_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that are new or have changed since they were loaded, and loaded files that have disappeared."""
    return FS.load_plan(file_inventory(spark, data_dir), read_table(spark, data_dir, "fuel_bars").select("source_file", "loaded_at"))
