"""Calendar expressions: weekend flag and calendar-year ranges."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekend_flag(day: Column) -> Column:
    """1 on Saturday or Sunday, else 0 (Spark's weekday is 0 on Monday)."""
    return (F.weekday(day) >= 5).cast("int")


def in_year(day: Column, year: int | None) -> Column:
    """Days of one calendar year, as a half-open date range.

    A range on the raw column (rather than ``year(day) = y``) lets Parquet
    min/max statistics prune row groups.  ``year=None`` keeps every day.
    """
    if year is None:
        return F.lit(True)
    lo = _dt.date(year, 1, 1)
    hi = _dt.date(year + 1, 1, 1)
    return (day >= F.lit(lo)) & (day < F.lit(hi))
