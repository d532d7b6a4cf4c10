"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` values.

``date_trunc``, ``timestamp_diff`` and ``unix_timestamp`` convert through the session time zone,
which shifts timestamps in a daylight saving gap. These helpers are independent of that time zone.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

# Precedes every parseable timestamp, so period indices are never negative.
_ORIGIN = "TIMESTAMP_NTZ'0000-01-01 00:00:00'"


def time_literal(timestamp: datetime | None) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class TimeWindow:
    """A wall-clock time range with inclusive bounds."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"window ends at {self.end}, before its start at {self.start}"
            )

    def contains(self, timestamp: Column) -> Column:
        return timestamp.between(time_literal(self.start), time_literal(self.end))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def day_of_week(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1


def count_weekday_occurrences(weekday: Column, start: Column, end: Column) -> Column:
    """Count the dates from ``start`` to ``end``, inclusive, with the given :func:`day_of_week`."""
    days_until = F.pmod(weekday - day_of_week(start), F.lit(7))
    return F.ceil((F.datediff(end, start) + 1 - days_until) / 7)


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the midnight-aligned, fixed-length period containing ``timestamp``."""
    return F.floor((timestamp - F.expr(_ORIGIN)).cast("long") / period_seconds)


def period_start(index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given :func:`period_index`."""
    return F.expr(_ORIGIN) + (index * period_seconds).cast("interval second")
