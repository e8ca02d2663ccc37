"""Day handling for dates that arrive as text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_day(text: Column | str) -> Column:
    """The day named by the leading ``YYYY-MM-DD`` of a text value.

    The first ten characters must form a real calendar date and be followed by
    nothing, ``T`` or a space; any time of day or zone after that is ignored
    (no shift).  Anything else, and null, gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    head = F.substring(text, 1, 10)
    shaped = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (
        (F.length(text) == 10) | F.substring(text, 11, 1).isin("T", " "))
    return F.when(shaped, F.try_to_date(head, "yyyy-MM-dd"))


def months_before(day: Column | str, months: int | Column) -> Column:
    """Step back whole months keeping the day of month.

    A day missing in the target month rolls forward into the next month, so
    2024-02-29 less 12 months is 2023-03-01 (plain ``add_months`` would clamp
    to 2023-02-28).
    """
    day = F.col(day) if isinstance(day, str) else day
    months = F.lit(months) if isinstance(months, int) else months
    return F.date_add(F.add_months(F.trunc(day, "MM"), -months), F.dayofmonth(day) - 1)


def month_start(day: Column | str) -> Column:
    """First day of the day's month."""
    day = F.col(day) if isinstance(day, str) else day
    return F.trunc(day, "MM")


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or ISO text for a date parameter."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def python_months_before(day: dt.date, months: int) -> dt.date:
    """Driver-side twin of :func:`months_before` for parameters."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, 1) + dt.timedelta(days=day.day - 1)
