"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def epoch_hour_utc(epoch_seconds: Column) -> Column:
    """UTC hour of day (0-23) of an epoch-seconds value; NULL stays NULL."""
    return F.pmod(F.floor(epoch_seconds / 3600), F.lit(24)).cast("int")


def monday_of(d: Column) -> Column:
    """Monday of the ISO week holding date ``d``."""
    return F.date_sub(d, F.weekday(d))


def date_spine(start: Column, end: Column) -> Column:
    """Every day from start to end inclusive; empty when start is after end.

    ``sequence`` alone would count backwards for a reversed range.
    """
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
