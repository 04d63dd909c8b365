"""Projection helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns that later filters must not recompute.

    Catalyst pushes a filter below the projection that defines the columns
    it reads, substituting their definitions, so a filter on a parsed
    document would parse every row a second time.  Producing the columns
    from a one-row generator keeps them above any such filter.
    """
    one = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(one))
