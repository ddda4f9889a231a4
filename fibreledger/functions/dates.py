"""Date expressions that tolerate malformed input and do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from fibreledger.config import Period

SECONDS_PER_DAY = 86_400


def parse_compact_date(column: str) -> Column:
    """Convert a ``yyyyMMdd`` number or string to a date, or null if it is invalid.

    Uses integer arithmetic, which is several times faster than string parsing.
    """
    number = f"try_cast({column} as bigint)"
    year = f"{number} div 10000"
    month = f"{number} div 100 % 100"
    day = f"{number} % 100"
    valid_month = (
        f"{year} >= 1000 and {year} <= 9999 and {month} >= 1 and {month} <= 12"
    )
    valid_day = f"{day} >= 1 and {day} <= day(last_day(make_date({year}, {month}, 1)))"
    return F.expr(
        f"case when {valid_month} then case when {valid_day} then make_date({year}, {month}, {day}) end end"
    )


def to_compact_date(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def is_compact_date_in_period(column: str, period: Period) -> Column:
    """Check whether a ``yyyyMMdd`` value is a valid date within the period.

    The range filter is applied to the raw number so that predicate pushdown can skip Parquet row groups.
    """
    in_range = (
        F.col(column)
        .try_cast("long")
        .between(to_compact_date(period.start), to_compact_date(period.end))
    )
    return in_range & parse_compact_date(column).isNotNull()


def is_date_in_period(column: str, period: Period) -> Column:
    return F.col(column).between(period.start, period.end)


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def calendar_days(period: Period) -> Column:
    """Return an array of all dates in the period."""
    return F.sequence(F.lit(period.start), F.lit(period.end))


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY))


def minutes_since(day: Column | str, timestamp: Column | str) -> Column:
    """Return the minutes from midnight UTC on ``day`` to ``timestamp``, rounded down."""
    return F.floor(
        (F.unix_seconds(timestamp) - F.unix_date(day).cast("long") * SECONDS_PER_DAY)
        / 60
    )


def end_of_utc_day(day: date) -> datetime:
    """Return the exclusive end of the day, which is midnight UTC on the next day."""
    return datetime.combine(day + timedelta(days=1), time.min, timezone.utc)
