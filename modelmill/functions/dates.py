"""Date arithmetic on timezone-naive timestamps. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def as_utc(value: datetime | date | str) -> datetime:
    """Convert a datetime, date or ISO string to a naive UTC datetime."""
    parsed = datetime.fromisoformat(
        value if isinstance(value, str) else value.isoformat()
    )
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def utc_now() -> datetime:
    return as_utc(datetime.now(UTC))


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the system time zone."""
    return F.lit(value and as_utc(value).isoformat()).cast("timestamp_ntz")


def calendar_days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.datediff(end.cast("date"), start.cast("date")).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (end - start).cast("decimal(20, 6)")


def ntz_to_utc_timestamp(timestamp: Column) -> Column:
    """Convert a naive UTC timestamp to the timezone-aware type that watermarks require."""
    return F.timestamp_seconds(seconds_between(timestamp_ntz_lit(_EPOCH), timestamp))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timezone-aware timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def window_start(timestamp: Column, days: int = 1) -> Column:
    """Return the start date of the ``days``-day tumbling window that contains ``timestamp``."""
    date_col = timestamp.cast("date")
    return (
        date_col
        if days == 1
        else F.date_sub(date_col, F.pmod(F.unix_date(date_col), F.lit(days)))
    )


def shift_months(date_col: Column, months: Column) -> Column:
    """Add calendar months, preserving the day of the month where possible; null outside the years 1 to 9999."""
    target = F.year(date_col).cast("double") * 12 + F.month(date_col) - 1 + months
    return F.when(
        target.between(date.min.year * 12, date.max.year * 12 + 11),
        F.add_months(date_col, months.cast("int")),
    )


def shift_days(date_col: Column, days: Column) -> Column:
    """Add days to a date; null outside the years 1 to 9999."""
    low, high = ((limit - _EPOCH.date()).days for limit in (date.min, date.max))
    return F.when(
        (F.unix_date(date_col).cast("double") + days).between(low, high),
        F.date_add(date_col, days.cast("int")),
    )
