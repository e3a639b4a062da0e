"""Date and time helpers. ERP timestamps are timezone-naive local times and are never converted."""

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewright.functions.columns import Expression, as_column


def years_before(timestamp: datetime, years: int) -> datetime:
    """Subtract years from a timestamp, clamping 29 February to the 28th in non-leap years."""
    year = timestamp.year - years
    last_day = calendar.monthrange(year, timestamp.month)[1]
    return timestamp.replace(year=year, day=min(timestamp.day, last_day))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal that allows predicate pushdown to Parquet or JDBC scans."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat()}'")


def day_of(timestamp: Expression) -> Column:
    """Return the calendar date of a timestamp."""
    return F.to_date(as_column(timestamp))


def week_start(timestamp: Expression) -> Column:
    """Return the Monday on or before a timestamp."""
    return F.trunc(day_of(timestamp), "week")


def quarter_start(timestamp: Expression) -> Column:
    """Return the first day of a timestamp's calendar quarter."""
    return F.trunc(day_of(timestamp), "quarter")


def quarter_index(timestamp: Expression) -> Column:
    """Return a sequential quarter index; subtracting 4 gives the same quarter a year earlier."""
    timestamp = as_column(timestamp)
    return F.year(timestamp) * 4 + F.quarter(timestamp)
