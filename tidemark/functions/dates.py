"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around raw text fields: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_ws(col: Column | str) -> Column:
    """Trim surrounding white space (not only blanks)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def lenient_trade_date(col: Column | str) -> Column:
    """Parse vendor date text into a calendar date, never failing.

    The first ten characters after trimming must form a valid ``yyyy-MM-dd``
    date; any time or offset after them is ignored, so it never moves the
    day.  Anything else (other layouts, impossible days, junk, null) is null.
    The layout is checked by a pattern and the calendar by a date cast, which
    is about twice as fast as a formatter-based parse.
    """
    head = F.substring(strip_ws(col), 1, 10)
    return F.when(head.rlike(_ISO_DAY), head.try_cast("date"))


def is_weekday(date_col: Column | str) -> Column:
    """True for Monday to Friday (Spark numbers Sunday = 1 ... Saturday = 7)."""
    return F.dayofweek(F.col(date_col) if isinstance(date_col, str) else date_col).between(2, 6)


def utc_day_of_epoch_seconds(seconds: Column | str) -> Column:
    """UTC calendar date of Unix seconds, whatever the session time zone."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(c / 86400).cast("int"))


def month_start(date_col: Column | str) -> Column:
    return F.trunc(F.col(date_col) if isinstance(date_col, str) else date_col, "month")
