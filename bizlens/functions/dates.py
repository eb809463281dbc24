"""Calendar expressions: Sunday-based week numbers, short dates and month starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sunday_week(d: str | Column) -> Column:
    """Week of the year, 0-53, with weeks starting on Sunday.

    Days before the year's first Sunday are week 0.  This is
    ``floor((day_of_year + 7 - day_of_week) / 7)`` with Sunday = 1; it differs
    from ISO weeks (2024-06-17 is week 24 here and ISO week 25).
    """
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def month_start(d: str | Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(_col(d).cast("date"), "month")


def parse_day_month_short_year(c: str | Column) -> Column:
    """Parse unpadded ``d/m/yy`` text (two-digit years mean 20yy) to a date.

    Texts that do not parse, or name a day that does not exist, give NULL.
    """
    parts = F.split(F.trim(_col(c)), "/")
    ok = _col(c).rlike(r"^\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\s*$")
    year = F.lit(2000) + parts.getItem(2).cast("int")
    return F.when(ok, F.try_make_timestamp_ntz(
        year, parts.getItem(1).cast("int"), parts.getItem(0).cast("int"),
        F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def make_month_date(year: str | Column, month: str | Column) -> Column:
    """First day of ``month`` in ``year``; NULL when either is NULL or out of range."""
    return F.try_make_timestamp_ntz(_col(year), _col(month), F.lit(1), F.lit(0), F.lit(0),
                                    F.lit(0)).cast("date")


def whole_minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, hours included, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))
