"""CSV files whose column types are found from all of their values.

A type read off a sample breaks on the first row that differs, so every value
is classified, in one aggregate over the files.  Each value adds the mark of
the narrowest kind it fits; a column's kind is the one that covers all marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import strip_ws

# Marks of a value's narrowest kind; a column's marks are combined with OR.
INTEGER, NUMBER, DATE, TIMESTAMP, TEXT = 1, 2, 4, 8, 16

_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NOT_FINITE = r"(?i)^([+-]?inf(inity)?|nan)$"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DAY_WITH_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}.*)$"


def _mark(value: Column) -> Column:
    """Mark of a trimmed value; null for an empty or missing one."""
    return (F.when(F.coalesce(F.length(value), F.lit(0)) == 0, None)
            .when(value.rlike(_WHOLE), INTEGER)
            .when(value.rlike(_DECIMAL) | value.rlike(_NOT_FINITE), NUMBER)
            .when(value.rlike(_DAY) & value.try_cast("date").isNotNull(), DATE)
            .when(value.rlike(_DAY_WITH_TIME) & value.try_cast("timestamp").isNotNull(), TIMESTAMP)
            .otherwise(TEXT))


def kind_of(marks: int | None) -> str:
    """``integer``, ``number``, ``date``, ``timestamp`` or ``text`` for the combined marks of a column."""
    for kind, covered in (("integer", INTEGER), ("number", INTEGER | NUMBER), ("date", DATE), ("timestamp", DATE | TIMESTAMP)):
        if marks and not marks & ~covered:
            return kind
    return "text"


def column_profiles(texts: DataFrame) -> list[tuple[str, str, int, int]]:
    """``(name, kind, filled values, longest value)`` of each string column, from every value.

    White space around values is ignored and blank values do not count; a
    column without values is ``text``.
    """
    aggregates = []
    for i, name in enumerate(texts.columns):
        value = strip_ws(F.col(f"`{name}`"))
        aggregates += [F.bit_or(_mark(value)).alias(f"m{i}"), F.count_if(F.length(value) > 0).alias(f"n{i}"),
                       F.max(F.length(value)).alias(f"l{i}")]
    found = texts.agg(*aggregates).first() if aggregates else {}
    return [(name, kind_of(found[f"m{i}"]), found[f"n{i}"], found[f"l{i}"] or 0) for i, name in enumerate(texts.columns)]


def typed(texts: DataFrame, profiles: list[tuple[str, str, int, int]]) -> DataFrame:
    """Columns cast to their kinds; blank values become null, and text stays as it was written.

    Whole numbers are ``bigint``, or a decimal where one is too long for that;
    beyond 38 digits they stay text, so no digit is lost.
    """
    def cast(name: str, kind: str, longest: int) -> Column:
        column = F.col(f"`{name}`")
        if kind == "integer":
            target = "bigint" if longest <= 18 else "decimal(38,0)" if longest <= 38 else "string"
        else:
            target = {"number": "double", "text": None}.get(kind, kind)
        if target is None:
            return column.alias(name)
        value = strip_ws(column)
        return F.when(F.length(value) > 0, value.cast(target)).alias(name)

    return texts.select(*[cast(name, kind, longest) for name, kind, _, longest in profiles])
