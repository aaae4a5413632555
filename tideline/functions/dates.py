"""Date expressions: strict ``yyyyMMdd`` parsing, calendar attributes, windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leap_year(date_col: Column) -> Column:
    """True when the date's year is divisible by 4 and not by 100, or by 400."""
    y = F.year(date_col)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def month_start(date_col: Column) -> Column:
    return F.trunc(date_col, "month")


def later_of(a: Column, b: Column) -> Column:
    """The later of two dates, taking ``a`` when ``b`` is NULL and vice versa."""
    return F.greatest(a, b)


def earlier_strict(a: Column, b: Column) -> Column:
    """The earlier of two dates, NULL when either is NULL."""
    return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(F.least(a, b))


def in_year_end_window(date_col: Column) -> Column:
    """True from 15 December to 5 January inclusive."""
    m, d = F.month(date_col), F.dayofmonth(date_col)
    return ((m == 12) & (d >= 15)) | ((m == 1) & (d <= 5))


def parse_yyyymmdd(text: Column) -> Column:
    """Parse eight digits as a calendar date; NULL when the text is no real date.

    ``try_to_date`` is lenient about short numbers, so the text must also be
    exactly eight ASCII digits.
    """
    return F.when(text.rlike("^[0-9]{8}$"),
                  F.try_to_date(text, "yyyyMMdd"))


def yyyymmdd(date_col: Column) -> Column:
    return F.date_format(date_col, "yyyyMMdd")
