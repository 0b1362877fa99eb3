"""Date and time arithmetic in UTC."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), timezone.utc)


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime, ignoring the local time zone."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def time_slot(timestamp: Column | str, hours: int) -> Column:
    """Return the index of a timestamp's ``hours``-long bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / (hours * 3600))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, 24).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(to_utc_date(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(to_utc_date(timestamp))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of UTC calendar days from ``start`` to ``end``."""
    return time_slot(end, 24) - time_slot(start, 24)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def days_assigned(start: Column, end: Column, run_date: date) -> Column:
    """Count calendar days from ``start`` to ``end`` (the run date if null); 0 without a start."""
    return F.coalesce(
        days_between(start, F.coalesce(end, F.lit(start_of_day(run_date)))), F.lit(0)
    )
