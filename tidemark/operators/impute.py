"""Fill missing values with statistics learned per group.

Fitting is an aggregate per group (mean) or an exact distributed quantile
(median); the fitted values, one small row per group, are written once and
joined back, so Spark knows their size and shuffles no rows to meet them
unless there are very many groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from tidemark.operators.quantiles import exact_quantile
from tidemark.sources.tables import written


def _usable(c: Column, dtype) -> Column:
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def _missing(c: Column, dtype) -> Column:
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def fit_mean(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Mean of each column per group over non-null, non-NaN values.

    Integer columns get the mean truncated toward zero, keeping their type.
    """
    aggs = []
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, IntegralType):  # summed as a decimal, which is exact
            m = F.expr(f"sum(cast(`{c}` as decimal(20,0))) div nullif(count(`{c}`), 0)").cast(dtype)
        else:
            m = F.avg(_usable(F.col(c), dtype))
        aggs.append(m.alias(c))
    return df.groupBy(group).agg(*aggs)


def fit_median(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Exact lower median per group: the smallest v with at least half the values <= v."""
    # One pass per type: each row yields one (column, value) pair per column.
    wide = None
    for kind in dict.fromkeys(df.schema[c].dataType.simpleString() for c in cols):
        own = [c for c in cols if df.schema[c].dataType.simpleString() == kind]
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).alias("_v")) for c in own])).alias("_p")
        long = df.select(F.col(group), pairs).select(group, "_p._col", "_p._v")
        found = exact_quantile(long, [group, "_col"], "_v", Fraction(1, 2), out="_m").groupBy(group).agg(
            *[F.max(F.when(F.col("_col") == c, F.col("_m"))).alias(c) for c in own])
        wide = found if wide is None else wide.join(found, group, "full")
    return wide.select(group, *cols)


def fit_mode(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Most frequent usable value of each column per group; ties go to the smallest value.

    Values are counted per (group, value) with map-side combining, then the
    winner per group is a ``max`` over (count, -value) -- no group's values are
    gathered in one place.
    """
    out = None
    for c in cols:
        dtype = df.schema[c].dataType
        v = _usable(F.col(c), dtype)
        counts = df.select(group, v.alias("_v")).where(F.col("_v").isNotNull()).groupBy(group, "_v").count()
        best = counts.groupBy(group).agg(
            F.max(F.struct(F.col("count"), (-F.col("_v")).alias("_neg"), F.col("_v"))).alias("_b")
        ).select(group, F.col("_b._v").cast(dtype).alias(c))
        out = best if out is None else out.join(best, on=group, how="full")
    return out


def apply_fitted(df: DataFrame, fitted: DataFrame, group: str, cols: Sequence[str],
                 outputs: Sequence[str] | None = None) -> DataFrame:
    """Fill null/NaN in ``cols`` with the group's fitted value; present values stay.

    Rows without a group stay as they are.  With ``outputs`` the filled values go to those columns and the inputs are
    kept as they are.
    """
    cols = list(cols)
    outputs = list(outputs) if outputs is not None else cols
    renamed = fitted.select(group, *[F.col(c).alias(f"_fit_{c}") for c in cols])
    joined = df.join(written(renamed, "fitted"), on=group, how="left")
    out = {}
    for c in cols:
        dtype = df.schema[c].dataType
        out[outputs[cols.index(c)]] = F.when(_missing(F.col(c), dtype), F.col(f"_fit_{c}")).otherwise(F.col(c))
    return joined.withColumns(out).select(*df.columns, *[o for o in outputs if o not in df.columns])


def impute(df: DataFrame, group: str, cols: Sequence[str], strategy: str = "median",
           outputs: Sequence[str] | None = None) -> DataFrame:
    """Fill missing ``cols`` with each group's ``mean``, exact ``median`` or ``mode``."""
    cols = list(cols)
    if strategy == "mean":
        fitted = fit_mean(df, group, cols)
    elif strategy == "median":
        fitted = fit_median(df, group, cols)
    elif strategy == "mode":
        fitted = fit_mode(df, group, cols)
    else:
        raise ValueError(f"unknown strategy {strategy!r}; use 'mean', 'median' or 'mode'")
    return apply_fitted(df, fitted, group, cols, outputs)
