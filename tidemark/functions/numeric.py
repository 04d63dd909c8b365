"""Numeric column expressions shared by the price-bar operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into null, leaving other values alone."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def price_range(high: Column | str = "high", low: Column | str = "low") -> Column:
    """High minus low, unrounded."""
    return _c(high) - _c(low)


def intraday_return(open_: Column | str = "open", close: Column | str = "close", places: int = 4) -> Column:
    """(close - open) / open rounded half away from zero; null for a zero open.

    It compares close with the same bar's open, not the previous day's close.
    NaN inputs give NaN.
    """
    o, c = _c(open_), _c(close)
    return F.when(o != 0, F.round((c - o) / o, places))


def log_return(close: Column | str, prev_close: Column | str) -> Column:
    """ln(close / previous close); null unless both are positive."""
    c, p = _c(close), _c(prev_close)
    return F.when((c > 0) & (p > 0), F.log(c / p))
