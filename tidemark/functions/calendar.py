"""Fiscal calendar and day-lag expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fiscal years start on 1 July and are named by the calendar year in which they end.
FISCAL_YEAR_START_MONTH = 7


def fiscal_year(ts: Column | str) -> Column:
    """Fiscal year of a date or timestamp; null stays null."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(ts) + F.when(F.month(ts) >= FISCAL_YEAR_START_MONTH, 1).otherwise(0)).cast("int")


def day_lag(start: Column | str, end: Column | str) -> Column:
    """Signed number of calendar days from the date of ``start`` to the date of ``end``."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(end), F.to_date(start)).cast("int")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp, as a sortable long."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
