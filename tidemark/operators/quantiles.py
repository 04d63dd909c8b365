"""Quantiles per group: approximate sketches and an exact distributed selection.

``approx_quantile`` is one aggregate with a bounded-size sketch per group.

``exact_quantile`` finds the discrete quantile -- the smallest observed value
``v`` such that at least a fraction ``q`` of the group's values are ``<= v``.
A sketch brackets the wanted rank closely; one aggregate then counts the values
below the bracket and each distinct value inside it, and only those few are
ranked.  No group's values are gathered, and nothing passes through the driver.
The brackets, one row per group, are written once, so that Spark knows how
small they are and need not shuffle the values to meet them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import written

# The sketch misses a rank by at most one part in this many.
BRACKET_ACCURACY = 10_000


def _usable(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col)


def approx_quantile(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    q: float,
    rank_error: float = 0.05,
    out: str = "quantile",
) -> DataFrame:
    """Approximate ``q``-quantile of ``value`` per group, plus the exact count ``n``.

    The sketch keeps a relative rank error well inside ``rank_error``; NaN and
    null take no part.  Groups without a usable value give no row.
    """
    accuracy = max(100, int(math.ceil(10.0 / rank_error)))
    v = F.col(value)
    usable = df.where(_usable(v.cast("double")))
    return usable.groupBy(*groups).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, q, accuracy).alias(out),
    )


def exact_quantile(df: DataFrame, groups: Sequence[str], value: str, q: float | Fraction, out: str = "quantile") -> DataFrame:
    """Exact discrete ``q``-quantile of ``value`` per group, with count ``n``.

    Returns ``groups..., n, <out>``, one row per group (a null group included)
    that has a usable (non-null, non-NaN) value; ``<out>`` has the type of
    ``value`` and is one of its values, whatever their size.
    """
    share = q if isinstance(q, Fraction) else Fraction(q).limit_denominator(10**9)
    groups = list(groups)
    data = df.select(*groups, F.col(value).alias("_v")).where(_usable(F.col("_v").cast("double")))
    # The bracket is compared as doubles, which keep the order of any numeric type.
    rough = F.col("_v").cast("double")
    margin = 3.0 / BRACKET_ACCURACY
    ends = [max(0.0, float(share) - margin), min(1.0, float(share) + margin)]
    stats = data.groupBy(*groups).agg(F.count("_v").alias("n"), F.percentile_approx(rough, ends, BRACKET_ACCURACY).alias("_ends"))
    named = written(stats.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "n", "_ends"), "brackets")
    same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)], F.lit(True))
    inside = F.when(rough >= F.col("_ends")[0], F.col("_v"))  # null: below the bracket
    counts = data.join(named, same).where(rough <= F.col("_ends")[1]).groupBy(*groups, "n", inside.alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(*groups).orderBy(F.asc_nulls_first("_v")))
    # upto >= q * n, in whole numbers
    reached = upto.cast("decimal(38,0)") * share.denominator >= F.col("n").cast("decimal(28,0)") * share.numerator
    found = counts.withColumn("_reached", reached).groupBy(*groups, "n").agg(
        F.min(F.when(F.col("_reached"), F.col("_v"))).alias(out), F.max(F.col("_reached") & F.col("_v").isNull()).alias("_early"))
    missed = F.raise_error(F.lit("the sketch's bracket does not hold the wanted rank"))
    return found.withColumn(out, F.when(F.col("_early") | F.col(out).isNull(), missed).otherwise(F.col(out))).drop("_early")
