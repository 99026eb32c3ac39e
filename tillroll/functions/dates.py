"""Calendar helpers that keep zone-less values zone-less."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of(col: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_c(col))


def month_start(col: Column | str) -> Column:
    """First day of the calendar month, as a date.

    ``trunc`` on a date avoids ``date_trunc``, which would return a zoned
    timestamp for a zone-less input.
    """
    return F.trunc(F.to_date(_c(col)), "month")


def date_key(col: Column | str) -> Column:
    """yyyymmdd of a date or timestamp as an integer."""
    day = F.to_date(_c(col))
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def iso_weekday(col: Column | str) -> Column:
    """ISO weekday number: Monday 1 to Sunday 7."""
    return (F.weekday(F.to_date(_c(col))) + 1).cast("int")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from ``start`` to ``end`` (12 x years + months)."""
    s, e = F.to_date(_c(start)), F.to_date(_c(end))
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("bigint")
