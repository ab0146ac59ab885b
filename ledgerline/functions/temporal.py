"""Calendar helpers over zoneless (``timestamp_ntz``) timestamps.

All of them are built-in Spark expressions and never depend on the session
time zone: truncation goes through ``date`` and back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_lit(value: str | dt.date) -> Column:
    return F.lit(as_date(value))


def midnight(value: str | dt.date) -> Column:
    """Midnight of a day as a ``timestamp_ntz`` literal."""
    return date_lit(value).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """Midnight of the first day of the month, as ``timestamp_ntz``."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """Start of the clock hour, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def quarter_start_date(ts: Column) -> Column:
    """First day of the calendar quarter, as a ``date``."""
    return F.trunc(ts.cast("date"), "quarter")


def quarter_label(ts: Column) -> Column:
    """``'Q1 2025'`` style label; NULL for a NULL timestamp."""
    return F.concat(F.lit("Q"), F.quarter(ts).cast("string"), F.lit(" "), F.year(ts).cast("string"))


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (midnights crossed)."""
    return F.datediff(end.cast("date"), start.cast("date"))
