"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(c: str | Column) -> Column:
    """Calendar date of a business date stored as ``timestamp_ntz`` (or date)."""
    return _col(c).cast("date")


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of an instant (``timestamp``), whatever the session zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def day_index(d: str | Column, start: str | Column) -> Column:
    """1-based position of date ``d`` in a calendar starting at ``start``."""
    return F.datediff(_col(d), _col(start)) + F.lit(1)
