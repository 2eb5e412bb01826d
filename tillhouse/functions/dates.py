"""Calendar months as consecutive integers, to simplify month ranges and differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number(date: Column | str) -> Column:
    """Return the number of months from January 1970 to the month of ``date``."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def month_start(month_index: Column | str) -> Column:
    """Return the first day of the month for a ``month_number`` value."""
    return F.add_months(F.date_from_unix_date(F.lit(0)), month_index)


def inclusive_range(start: int | None, end: int | None) -> Column:
    """Return the array ``start`` to ``end``, or null if a bound is missing (e.g. an empty table)."""
    return F.sequence(F.lit(start).cast("int"), F.lit(end).cast("int"))
