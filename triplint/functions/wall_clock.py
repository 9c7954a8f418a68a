"""Calculations on timezone-naive timestamps. None of them depends on the session time zone.

``timestampdiff``, ``date_trunc`` and ``unix_micros`` are deliberately avoided: they first convert the timestamp to the
session time zone, which shifts any time that falls in an hour skipped by a daylight saving time (DST) transition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplint.columns import DROPOFF, PICKUP
from triplint.functions.file_names import file_period
from triplint.functions.numbers import as_column

SECONDS_PER_HOUR = 3600

# When clocks fall back, the hour from 01:00 to 02:00 occurs twice.
REPEATED_HOUR = 1

# When clocks spring forward, the hour from 02:00 to 03:00 is skipped.
SKIPPED_HOUR = 2


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional wall-clock seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)").cast("double")


def trip_seconds() -> Column:
    """Return the wall-clock seconds from pickup to dropoff; negative for a reversed trip."""
    return seconds_between(PICKUP, DROPOFF)


def day_of(timestamp: Column | str) -> Column:
    """Return the wall-clock date."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Return the month index (months since January of year 0), matching ``file_month``."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def period_of(timestamp: Column | str) -> Column:
    """Return the month as the integer YYYYMM, matching ``file_period``."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def in_file_month(timestamp: Column | str) -> Column:
    """Check whether a timestamp or date falls in the month given by the row's file name."""
    return period_of(timestamp) == file_period("file")


def is_fallback_sunday(day: Column) -> Column:
    """Check whether the date is the first Sunday of November, when DST ends."""
    return (F.month(day) == 11) & (F.dayofmonth(day) <= 7) & (F.dayofweek(day) == 1)


def is_spring_forward_sunday(day: Column) -> Column:
    """Check whether the date is the second Sunday of March, when DST starts."""
    return (
        (F.month(day) == 3) & F.dayofmonth(day).between(8, 14) & (F.dayofweek(day) == 1)
    )


def reversed_within_repeated_hour() -> Column:
    """Check whether pickup is after dropoff and both fall in the 01:00 hour of the same date, DST fallback or not."""
    return (
        (F.col(PICKUP) > F.col(DROPOFF))
        & (F.hour(PICKUP) == REPEATED_HOUR)
        & (F.hour(DROPOFF) == REPEATED_HOUR)
        & (day_of(PICKUP) == day_of(DROPOFF))
    )
