"""Caller-supplied Python logic, run Arrow-batched on the executors.

These are the slow path: built-in expressions cover every fixed operation in
this package.  They exist for logic a caller brings -- a scalar map or
predicate, a one-to-many function, or an associative and commutative fold.
Folds run in two phases so that a key holding a large share of the rows is
first folded inside every partition and only the partials are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from tidemark.workers import ship_by_value

ship_by_value()

# Keys a task folds in memory before it passes their partial results on.
HELD_KEYS = 100_000


def scalar_udf(fn: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a per-value Python function, Arrow-batched; values keep their declared types and nulls pass through."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in columns))
        return pa.array([None if None in row else fn(*row) for row in rows], arrow_type)
    return F.arrow_udf(run, return_type)


def map_column(df: DataFrame, fn: Callable, inputs: Sequence[str], out: str, return_type: str) -> DataFrame:
    """Add ``out`` = ``fn(*inputs)`` for every row."""
    return df.withColumn(out, scalar_udf(fn, return_type)(*[F.col(c) for c in inputs]))


def filter_rows(df: DataFrame, predicate: Callable[..., bool], inputs: Sequence[str]) -> DataFrame:
    """Keep rows where ``predicate(*inputs)`` is true; a null input never passes."""
    return df.where(F.coalesce(scalar_udf(predicate, "boolean")(*[F.col(c) for c in inputs]), F.lit(False)))


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str | StructType,
             keep: Sequence[str] = ()) -> DataFrame:
    """Emit zero or more rows per input row: ``keep`` columns followed by ``fn``'s tuples."""
    keep = list(keep)
    out_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    kept_fields = [df.schema[c] for c in keep]
    full = StructType(kept_fields + [f for f in out_schema.fields])
    arrow_schema = to_arrow_schema(full)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*(rec[c] for c in keep), *made) for rec in batch.to_pylist() for made in fn(rec)]
            columns = zip(*rows) if rows else [()] * len(arrow_schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)
    return df.mapInArrow(per_batch, full)


def fold(df: DataFrame, value: str, fn: Callable, key: str | None = None, out: str = "folded") -> DataFrame:
    """Fold ``value`` with an associative, commutative ``fn`` -- over all rows or per ``key``.

    Nulls take no part; a key (or an input) with no value gives null.  Phase
    one folds each partition's rows per key (no shuffle); phase two folds the
    per-partition partials of each key.
    """
    if key is None:
        # One row always; an empty input folds to null.
        return fold(df.withColumn("_k", F.lit(0)), value, fn, "_k", out).agg(F.first(out, ignorenulls=True).alias(out))
    schema = StructType([StructField(key, df.schema[key].dataType), StructField(out, df.schema[value].dataType)])
    arrow_schema = to_arrow_schema(schema)

    def folded(rows: Iterable[tuple], into: dict) -> dict:
        for k, v in rows:
            before = into.get(k)
            into[k] = before if v is None else v if before is None else fn(before, v)
        return into

    def batch_of(values: dict) -> pa.RecordBatch:
        columns = [pa.array(part, f.type) for part, f in zip((list(values), list(values.values())), arrow_schema)]
        return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            folded(zip(batch[0].to_pylist(), batch[1].to_pylist()), held)
            if len(held) > HELD_KEYS:
                yield batch_of(held)
                held = {}
        yield batch_of(held)

    def final(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([batch_of(folded(zip(table[0].to_pylist(), table[1].to_pylist()), {}))])

    return df.select(key, value).mapInArrow(partial, schema).groupBy(key).applyInArrow(final, schema)
