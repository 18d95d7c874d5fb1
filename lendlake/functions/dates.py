"""Calendar arithmetic on dates and timezone-naive timestamps."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.rules import LoadSchedule
from lendlake.schemas import TIMESTAMP


def timestamp_literal(moment: datetime) -> Column:
    """Build a timestamp literal, avoiding the system time zone shift of ``F.lit(moment)``."""
    return F.lit(moment.isoformat(sep=" ")).cast(TIMESTAMP)


def timestamp_at(day: Column | str, time_of_day: time) -> Column:
    """Combine ``day`` and ``time_of_day`` into a timezone-naive timestamp."""
    time_parts = (
        F.lit(part)
        for part in (time_of_day.hour, time_of_day.minute, time_of_day.second)
    )
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.day(day), *time_parts)


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def compact_date(day: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``, such as ``20240130``."""
    return F.date_format(day, "yyyyMMdd")


def elapsed_seconds(since: Column, now: datetime) -> Column:
    """Return ``now - since`` in seconds, truncated toward zero; negative for future times."""
    return (timestamp_literal(now) - since).cast("long")


def outside_hours(moment: Column, schedule: LoadSchedule = LoadSchedule()) -> Column:
    """Return whether ``moment`` is on an unscheduled day, or at or after the daily load cutoff."""
    day = moment.cast("date")
    return ~F.weekday(day).isin(*schedule.weekdays) | (
        moment >= timestamp_at(day, schedule.closed_from)
    )
