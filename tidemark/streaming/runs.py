"""Reading tables as streams and running a stream over everything available."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int = 1000) -> DataFrame:
    """Read a table folder or file as a stream of micro-batches.

    The path is given as a glob matching the table, so a single-file table
    and a folder of part files both work; ``max_files`` bounds a batch.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    glob = path[:-1] + f"[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(glob)


def run_to_completion(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    The checkpoint records consumed input, so a later run (or a restart after
    a failure) resumes where it stopped without losing or repeating input.
    """
    w = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    exc = q.exception()
    if exc is not None:
        raise exc
