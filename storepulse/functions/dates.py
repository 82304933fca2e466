"""Date helpers.

A sale line's day is the calendar date of its ``date`` timestamp, time of day
dropped.  Period filters are written as ranges on that day so that Catalyst
can push them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """Accept a ``datetime.date`` or ISO text and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def year_start(value: DateLike) -> dt.date:
    d = as_date(value)
    return dt.date(d.year, 1, 1)


def same_day_last_year(value: DateLike) -> dt.date:
    """The same month and day a year earlier; 29 February becomes 28 February."""
    d = as_date(value)
    if d.month == 2 and d.day == 29:
        return dt.date(d.year - 1, 2, 28)
    return dt.date(d.year - 1, d.month, d.day)


def days_in_year(year: int) -> int:
    return 366 if dt.date(year, 12, 31).timetuple().tm_yday == 366 else 365


def date_lit(value: DateLike) -> Column:
    return F.lit(as_date(value))


def day_of(col: str | Column) -> Column:
    """Calendar date of a timestamp or date column (time of day dropped)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date")


def day_between(col: str | Column, start: DateLike, end: DateLike) -> Column:
    """True when the calendar day of ``col`` lies in [start, end]."""
    return day_of(col).between(date_lit(start), date_lit(end))


def slash_date(col: Column) -> Column:
    """``yyyy/MM/dd`` text of a date."""
    return F.date_format(col, "yyyy/MM/dd")


def file_date(value: DateLike) -> str:
    """``YYYY_MM_DD`` form used in exported file names."""
    return as_date(value).strftime("%Y_%m_%d")


def subject_date(value: DateLike) -> str:
    """``YYYY/MM/DD`` form used in message subjects."""
    return as_date(value).strftime("%Y/%m/%d")


def month_day(value: DateLike) -> str:
    """``MM/DD`` form used in message bodies."""
    return as_date(value).strftime("%m/%d")


def timestamp_lit(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, built from text so no time zone applies."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
