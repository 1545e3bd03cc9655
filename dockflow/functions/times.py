"""Timestamp parsing for trip exports.

Times are local wall clock with no zone, so they parse to ``timestamp_ntz``.
The strict form is ISO ``yyyy-MM-dd HH:mm:ss`` with an optional fraction and a
blank or ``T`` between date and time.  The lenient form also accepts the
month-first layout ``M/d/yyyy H:mm`` and ``M/d/yyyy H:mm:ss[.f]`` used by older
exports.  Impossible dates such as ``0000-00-00 00:00:00`` give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"
MONTH_FIRST_LAYOUT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$"


def iso_timestamp(c: Column) -> Column:
    """Strict ISO parse; anything else (missing tokens included) is null."""
    return F.when(c.rlike(ISO_LAYOUT), c.try_cast("timestamp_ntz"))


def month_first_timestamp(c: Column) -> Column:
    """Parse ``M/d/yyyy H:mm[:ss[.f]]`` by rewriting it to ISO order first.

    One regular-expression replace moves the year to the front; the cast
    accepts one-digit month, day and hour fields and a missing seconds field,
    and rejects impossible dates and times.
    """
    iso_order = F.regexp_replace(c, MONTH_FIRST_LAYOUT, "$3-$1-$2 $4:$5$6")
    return F.when(c.rlike(MONTH_FIRST_LAYOUT), iso_order.try_cast("timestamp_ntz"))


def lenient_timestamp(c: Column) -> Column:
    """ISO or month-first; other layouts give null."""
    return F.coalesce(iso_timestamp(c), month_first_timestamp(c))
