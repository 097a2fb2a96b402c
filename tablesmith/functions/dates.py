"""Date and time parsing for the workload's text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_yy_dd_mm(col: Column | str) -> Column:
    """Parse ``yy.dd.MM`` text (two-digit year 20yy, then day, then month) to a date; null if bad."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.try_to_timestamp(c, F.lit("yy.dd.MM")))


def utc_date(instant: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(instant) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_date_of_iso(col: Column | str) -> Column:
    """UTC calendar date of ISO 8601 text such as ``2023-11-11T04:18:09.000Z``; null if bad."""
    c = F.col(col) if isinstance(col, str) else col
    return utc_date(F.try_to_timestamp(c))


def parse_two_digit_year(col: Column | str, fmt: str = "yy.dd.MM", pivot: int = 69) -> Column:
    """Parse text with a two-digit year where years ``pivot``..99 mean 19yy and 00..pivot-1
    mean 20yy (Spark alone reads every two-digit year as 20yy)."""
    ts = F.try_to_timestamp(F.col(col) if isinstance(col, str) else col, F.lit(fmt))
    return F.when(F.year(ts) >= 2000 + pivot, F.add_months(F.to_date(ts), -1200)).otherwise(F.to_date(ts))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days between the calendar dates of two timestamps."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(F.to_date(a), F.to_date(b))
