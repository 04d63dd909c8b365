"""File-format readers and writers, and storage listings.

CSV and JSON are parsed row by row; Parquet is columnar with push-down, so
it is the default for anything this package writes.  ``provider`` paths take
any Spark data source by name (``delta`` when installed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schema of vendor bar files, so landing CSVs are never inferred.
BAR_CSV_SCHEMA = (
    "instrument_id bigint, product string, Date string, open double, high double, low double, "
    "close double, volume bigint, source_file string, loaded_at timestamp"
)


def read_csv(spark: SparkSession, path: str, schema: str | StructType | None = None,
             infer: bool = False) -> DataFrame:
    """CSV with a header; a declared schema skips inference, else columns stay strings unless ``infer``."""
    r = spark.read.option("header", True)
    if schema is not None:
        r = r.schema(schema)
    elif infer:
        r = r.option("inferSchema", True)
    return r.csv(path)


def read_bar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landing bar CSV files with the declared bar schema."""
    return read_csv(spark, path, BAR_CSV_SCHEMA)


def read_json(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """JSON Lines; without a schema the columns are inferred (and come back sorted by name)."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def read_provider(spark: SparkSession, path: str, provider: str) -> DataFrame:
    return spark.read.format(provider).load(path)


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists") -> None:
    """Write ``df`` to the folder at ``path`` in ``fmt`` (csv with a header).

    By default an existing folder is an error; pass ``mode="overwrite"`` to
    replace a folder the caller owns.
    """
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", True)
    w.save(path)


def data_files(listing: DataFrame) -> DataFrame:
    """Non-empty data files of a recursive listing (``path, size, modified_at, is_dir``).

    Directories, empty files and any entry with a path component starting
    with ``_`` or ``.`` (commit markers, checksum files) are left out.
    """
    hidden = F.exists(F.split(F.col("path"), "/"), lambda part: part.startswith("_") | part.startswith("."))
    return listing.where(~F.col("is_dir") & (F.col("size") > 0) & ~hidden).select("path", "size", "modified_at")


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of the data files under a storage folder; file contents are never read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select(
        "path", F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"),
        F.lit(False).alias("is_dir"),
    )


def with_suffix(listing: DataFrame, suffix: str) -> DataFrame:
    """Entries that are not directories and whose path ends with ``suffix`` (case-sensitive)."""
    return listing.where(~F.col("is_dir") & F.col("path").endswith(suffix)).select("path")


def load_plan(present: DataFrame, loaded: DataFrame, suffix: str = ".csv") -> DataFrame:
    """What to load next: listed files held against the files that loaded rows came from.

    ``present`` is a listing of data files, ``loaded`` has a ``source_file``
    and ``loaded_at`` for every loaded row.  ``state`` is ``new``, ``missing``
    (loaded, but gone), ``changed`` since it was loaded, or ``loaded``.
    """
    rows = loaded.where(F.col("source_file").isNotNull()).groupBy(F.col("source_file").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded_at"))
    both = present.select("path", "size", "modified_at", F.lit(True).alias("_present")).join(rows, "path", "full")
    state = (F.when(F.col("rows").isNull(), "new").when(F.col("_present").isNull(), "missing")
             .when(F.col("modified_at") > F.col("last_loaded_at"), "changed").otherwise("loaded"))
    return both.where(F.col("rows").isNotNull() | F.col("path").endswith(suffix)).select(
        "path", state.alias("state"), "size", "modified_at", F.coalesce("rows", F.lit(0)).alias("rows"), "last_loaded_at")
