"""Durations and clock texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from start to end, microsecond exact; null when either side is null."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def duration_text(seconds: Column, fallback: str) -> Column:
    """'%.2fs' of the seconds (halves rounded up on the shortest decimal form), else the fallback word."""
    return F.when(seconds.isNull(), F.lit(fallback)).otherwise(F.format_string("%.2fs", seconds))


def clock_text(seconds: Column) -> Column:
    """Whole seconds (fraction dropped) modulo one day, as HH:MM:SS."""
    whole = F.pmod(F.floor(seconds).cast("long"), F.lit(86400))
    return F.when(seconds.isNotNull(), F.format_string(
        "%02d:%02d:%02d", (whole / 3600).cast("int"), ((whole % 3600) / 60).cast("int"), (whole % 60).cast("int")
    ))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
