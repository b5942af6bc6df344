"""Date helpers: integer ``yyyymmdd`` parsing and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import as_col


def is_eight_digit(c) -> Column:
    """A positive integer with exactly eight digits."""
    c = as_col(c)
    return (c >= F.lit(10_000_000)) & (c <= F.lit(99_999_999))


def _parts(c: Column) -> tuple[Column, Column, Column]:
    year = F.call_function("div", c, F.lit(10_000))
    month = F.pmod(F.call_function("div", c, F.lit(100)), F.lit(100))
    return year, month, F.pmod(c, F.lit(100))


def days_in_month(year: Column, month: Column) -> Column:
    """Length of a month by the Gregorian rule (no exception for any input)."""
    leap = ((F.pmod(year, F.lit(4)) == 0) & (F.pmod(year, F.lit(100)) != 0)) | (F.pmod(year, F.lit(400)) == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def is_calendar_date(c) -> Column:
    """An eight-digit positive ``yyyymmdd`` integer that names a real day."""
    c = as_col(c)
    y, m, d = _parts(c)
    return is_eight_digit(c) & m.between(1, 12) & (d >= 1) & (d <= days_in_month(y, m))


def int_to_date(c, strict: bool = False) -> Column:
    """``yyyymmdd`` integer to a date; NULL unless positive with eight digits.

    An eight-digit value naming no calendar day (``20230230``) gives NULL, or
    raises when ``strict`` is set, which is how the source system behaves.
    The date is built arithmetically (no string parsing); ``make_date`` only
    sees values already checked against the calendar.
    """
    c = as_col(c)
    y, m, d = _parts(c)
    valid = F.make_date(y.cast("int"), m.cast("int"), d.cast("int"))
    if strict:
        return F.when(is_eight_digit(c), F.to_date(c.cast("string"), "yyyyMMdd"))
    return F.when(is_calendar_date(c), valid)


def is_impossible_date(c) -> Column:
    """Eight-digit positive value that is not a real calendar date."""
    c = as_col(c)
    return is_eight_digit(c) & ~is_calendar_date(c)


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(as_col(c), "month")


def whole_years_between(start, end) -> Column:
    """Completed years from ``start`` to ``end`` (birthday arithmetic)."""
    start, end = as_col(start), as_col(end)
    years = F.year(end) - F.year(start)
    not_yet = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return years - F.when(not_yet, 1).otherwise(0)
