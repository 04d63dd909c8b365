"""Daily futures price bars: validation, de-duplication and derived columns.

Raw bars arrive as vendor CSV rows: ``instrument_id, product, Date (text),
open, high, low, close, volume, source_file, loaded_at``.  The same bar can be
delivered several times (files loaded twice, late corrections), so the clean
bar table keeps one row per ``(instrument_id, trade_date)``: the greatest row
in a fixed order led by ``loaded_at``, which makes later deliveries win no
matter how the input is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import is_weekday, lenient_trade_date
from tidemark.functions.numeric import intraday_return, nan_to_null, price_range
from tidemark.operators.projection import computed_once

RAW_COLUMNS = [
    "instrument_id", "product", "Date", "open", "high", "low", "close",
    "volume", "source_file", "loaded_at",
]
CLEAN_COLUMNS = [
    "instrument_id", "product", "trade_date", "open", "high", "low", "close",
    "volume", "source_file", "loaded_at",
]
# Order deciding which delivery of a bar is kept: the greatest wins, nulls lowest.
DELIVERY_ORDER = ["loaded_at", "source_file", "close", "open", "high", "low", "volume", "product"]
KEY = ["instrument_id", "trade_date"]


def with_trade_date(raw: DataFrame, date_col: str = "Date", out: str = "trade_date") -> DataFrame:
    """Add the leniently parsed trade date of each raw row, parsed once.

    Filters on the trade date (validity, weekdays) stay above the parse
    instead of being pushed below it with the parse copied into each branch;
    filters on raw columns still reach the Parquet scan.
    """
    return computed_once(raw, {out: lenient_trade_date(date_col)})


def rejection_reason() -> Column:
    """Why a raw row (with ``trade_date``) cannot become a clean bar; null if it can."""
    return (
        F.when(F.col("trade_date").isNull(), F.lit("bad_date"))
        .when(F.col("high") < F.col("low"), F.lit("inverted"))
    )


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Rows with a readable trade date and not high < low; NaN open/close made null."""
    dated = with_trade_date(raw)
    return (
        dated.where(F.col("trade_date").isNotNull() & ~F.coalesce(F.col("high") < F.col("low"), F.lit(False)))
        .withColumn("open", nan_to_null("open"))
        .withColumn("close", nan_to_null("close"))
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that fail validation, with their ``reason``."""
    dated = with_trade_date(raw)
    return dated.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def latest_delivery(accepted: DataFrame, key=KEY, order=DELIVERY_ORDER) -> DataFrame:
    """One row per key: the greatest row in ``order`` (nulls lowest).

    A ``max`` over a struct is an ordinary aggregate, so Spark combines
    deliveries on each executor before the shuffle (a sort-based partial
    aggregate, since the buffer is a struct) and no key's rows are gathered
    into a list.
    """
    rest = [c for c in accepted.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return accepted.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def clean_bars(raw: DataFrame) -> DataFrame:
    """Validated bars, one row per ``(instrument_id, trade_date)``, latest delivery.

    Copies of a bar are combined on each executor before the shuffle, so even
    a bar delivered millions of times reaches one task as a handful of
    partial results.  Per-instrument windows downstream then shuffle only the
    de-duplicated bars, at most one per instrument and trade date.
    """
    return latest_delivery(accepted_rows(raw.select(*RAW_COLUMNS))).select(*CLEAN_COLUMNS)


def with_range_return(df: DataFrame) -> DataFrame:
    """Add ``Price_Range`` (high - low) and ``Daily_Return`` ((close - open) / open, 4 places)."""
    return df.withColumns({"Price_Range": price_range(), "Daily_Return": intraday_return()})


def weekday_rows(df: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Keep Monday to Friday; null dates drop.  No holiday calendar applies."""
    return df.where(is_weekday(date_col))


def above_volume(df: DataFrame, threshold: float | int | None) -> DataFrame:
    """Keep rows with volume strictly above ``threshold``; no threshold keeps nothing.

    The threshold is a literal so the comparison reaches the Parquet scan.
    """
    if threshold is None:
        return df.where(F.lit(False))
    return df.where(F.col("volume") > F.lit(threshold))


def even_volume(df: DataFrame) -> DataFrame:
    """Rows whose volume is a non-null even number (zero included)."""
    return df.where(F.col("volume") % 2 == 0)


def volume_arithmetic(df: DataFrame) -> DataFrame:
    """Element-wise maps over volume: doubled and plus ten."""
    v = F.col("volume")
    return df.select(v, (v * 2).alias("doubled"), (v + 10).alias("plus_ten"))


def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bag union matching columns by name; a missing column is an error."""
    return left.unionByName(right)


def with_label(df: DataFrame, name: str, label: str) -> DataFrame:
    """Add a constant label column."""
    return df.withColumn(name, F.lit(label))
