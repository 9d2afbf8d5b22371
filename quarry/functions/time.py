"""Calendar helpers on UTC instants, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def ts_lit(value: str) -> Column:
    """A timestamp literal given in UTC, e.g. ``ts_lit('2024-12-01 00:00:00')``."""
    t = dt.datetime.fromisoformat(value).replace(tzinfo=dt.timezone.utc)
    micros = int(t.timestamp()) * 1_000_000 + t.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR), 24).cast("int")


def week_start(day: Column) -> Column:
    """The Monday starting the ISO week of a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, 7).cast("int"))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def iso_weekday(day: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.pmod(F.dayofweek(day) + 5, 7) + 1).cast("int")


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (negative when reversed)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / MICROS_PER_HOUR


def minutes_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 60_000_000
