"""Per-series window operators over clean bars.

Every window here is partitioned by the series key (an instrument), so the
work spreads over all instruments and no single task sorts the whole table.
Several windows over the same partitioning and order share one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start
from tidemark.functions.numeric import log_return


def _ordered(partition: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*partition).orderBy(*order)


def moving_average(
    df: DataFrame,
    value: str = "close",
    rows: int = 7,
    partition: Sequence[str] = ("instrument_id",),
    order: Sequence[str] = ("trade_date",),
    out: str = "7D_MA_Close",
    places: int | None = 2,
    stretch: str | None = None,
) -> DataFrame:
    """Mean of ``value`` over this row and the ``rows - 1`` before it.

    The frame counts rows, not days, so it can span gaps; early rows use
    shorter frames and nulls are skipped.

    With ``stretch`` (``month``, ``quarter``, ...) a series is split by its
    first order column, a date, and every stretch starts with the rows that
    its first frames reach back to.  Results are the same, but a series with a
    large share of all rows no longer lands in one task.
    """
    avg = F.avg(value).over(_ordered([*partition, "_stretch"] if stretch else partition, order).rowsBetween(1 - rows, 0))
    avg = F.round(avg, places) if places is not None else avg
    if stretch is None:
        return df.withColumn(out, avg)
    split = df.withColumn("_stretch", F.trunc(F.col(order[0]), stretch))
    led = split.withColumn("_own", F.lit(True)).unionByName(
        rows_before(split, [*dict.fromkeys([*order, value])], rows - 1, partition, order), allowMissingColumns=True)
    return led.withColumn(out, avg).where("_own").drop("_own", "_stretch")


def rows_before(split: DataFrame, columns: Sequence[str], rows: int, partition: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last ``rows`` rows of a series before each of its stretches, with ``columns`` and the number of that ``_stretch``.

    Only the last rows of every stretch are gathered.  As none is empty, the
    ``rows`` stretches before one hold all that it needs, however old they are.
    """
    newest = Window.partitionBy(*partition, "_stretch").orderBy(*[F.desc(c) for c in order])
    ends = split.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= rows).groupBy(*partition, "_stretch").agg(
        F.collect_list(F.struct(*columns)).alias("_end"))
    earlier = F.flatten(F.collect_list("_end").over(_ordered(partition, ["_stretch"]).rowsBetween(-rows, -1)))
    before = ends.select(*partition, "_stretch", F.slice(F.reverse(F.sort_array(earlier)), 1, rows).alias("_before"))
    return before.select(*partition, "_stretch", F.inline("_before")).withColumn("_own", F.lit(False))


def moving_average_rule(df: DataFrame, rows: int = 7, key: str = "instrument_id", date_col: str = "trade_date",
                        value: str = "close") -> DataFrame:
    """What holding a series only after closes above their moving average earned, against always holding it.

    A move leads from one bar to the next and is held if the earlier bar
    closes above the mean of its close and the ``rows - 1`` before, so no
    signal knows the price it earns.  A close within a billionth of the mean
    is not above it.  Bars without a positive close are left out, and so are
    series of fewer than two bars.
    """
    priced = moving_average(df.where(F.col(value) > 0), value, rows, [key], [date_col], "_mean", None)
    growth = F.lead(value).over(_ordered([key], [date_col])) / F.col(value)
    moves = priced.select(key, date_col, value, growth.alias("_growth"), (F.col(value) > F.col("_mean") * (1 + 1e-9)).alias("_buy"))
    held = F.when(F.col("_buy"), F.col("_growth"))
    return moves.groupBy(key).agg(
        F.count("_growth").alias("moves"), F.count(held).alias("held_moves"),
        (F.max_by(value, date_col) / F.min_by(value, date_col)).alias("market_growth"),
        F.coalesce(F.product(held), F.lit(1.0)).alias("rule_growth")).where("moves > 0")


def with_log_return(
    df: DataFrame,
    value: str = "close",
    partition: Sequence[str] = ("instrument_id",),
    order: Sequence[str] = ("trade_date",),
    out: str = "log_return",
) -> DataFrame:
    """ln(value / previous value) within each series; null without two positive values."""
    prev = F.lag(value).over(_ordered(partition, order))
    return df.withColumn(out, log_return(F.col(value), prev))


def rolling_volatility(
    df: DataFrame,
    rows: int = 20,
    partition: Sequence[str] = ("instrument_id",),
    order: Sequence[str] = ("trade_date",),
    out: str = "vol_20",
) -> DataFrame:
    """Sample standard deviation of log returns over this row and ``rows - 1`` before."""
    withr = with_log_return(df, partition=partition, order=order)
    w = _ordered(partition, order).rowsBetween(1 - rows, 0)
    return withr.withColumn(out, F.stddev_samp("log_return").over(w))


def spike_flags(
    df: DataFrame,
    sigmas: float = 4.0,
    partition: Sequence[str] = ("instrument_id",),
    order: Sequence[str] = ("trade_date",),
) -> DataFrame:
    """Rows whose log return lies more than ``sigmas`` population sd from the series mean."""
    withr = with_log_return(df, partition=partition, order=order)
    whole = Window.partitionBy(*partition)
    stats = withr.withColumns({
        "_m": F.avg("log_return").over(whole),
        "_s": F.stddev_pop("log_return").over(whole),
    })
    flagged = stats.where(
        F.col("log_return").isNotNull() & (F.col("_s") > 0)
        & (F.abs(F.col("log_return") - F.col("_m")) > F.lit(sigmas) * F.col("_s"))
    )
    return flagged.withColumn("z", (F.col("log_return") - F.col("_m")) / F.col("_s")).drop("_m", "_s")


def gaps(
    df: DataFrame,
    min_days: int = 4,
    partition: Sequence[str] = ("instrument_id",),
    date_col: str = "trade_date",
) -> DataFrame:
    """Consecutive rows of a series more than ``min_days`` calendar days apart."""
    prev = F.lag(date_col).over(_ordered(partition, [date_col]))
    withp = df.select(*partition, prev.alias("prev_date"), F.col(date_col))
    return (
        withp.withColumn("gap_days", F.datediff(F.col(date_col), F.col("prev_date")))
        .where(F.col("gap_days") > min_days)
    )


def monthly_ohlc(df: DataFrame, key: str = "instrument_id", date_col: str = "trade_date") -> DataFrame:
    """Resample daily bars to months: first open, max high, min low, last close, volume sum.

    ``min_by``/``max_by`` are ordinary aggregates, combined map-side.
    """
    d = F.col(date_col)
    return df.groupBy(key, month_start(d).alias("month")).agg(
        F.min_by("open", d).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", d).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def trend_slope(df: DataFrame, key: str = "instrument_id", date_col: str = "trade_date", value: str = "close") -> DataFrame:
    """Least-squares slope of ``value`` against the day number, per series (two points at least)."""
    y = F.col(value)
    x = F.unix_date(F.col(date_col)).cast("double")
    usable = df.where(y.isNotNull())
    return (
        usable.groupBy(key)
        .agg(F.count(y).alias("n"), F.regr_slope(y, x).alias("slope"), F.avg(y).alias("mean_close"))
        .where(F.col("n") >= 2)
    )
