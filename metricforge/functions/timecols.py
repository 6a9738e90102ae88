"""UTC calendar arithmetic on timestamps.

Every expression here works on the epoch value of the timestamp, so results
are UTC whatever ``spark.sql.session.timeZone`` says, and all of them stay
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Interval names accepted by the resampling jobs and their length in seconds.
EVERY_SECONDS = {"15min": 900, "30min": 1800, "1h": 3600, "3h": 10800, "1d": 86400}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_span(df: DataFrame, ts="ts") -> tuple[dt.datetime, dt.datetime] | None:
    """First and last second of a timestamp column as UTC times, whatever the
    driver's time zone; None without rows."""
    lo, hi = df.agg(F.min(F.unix_seconds(_c(ts))), F.max(F.unix_seconds(_c(ts)))).first()
    return None if lo is None else tuple(dt.datetime.fromtimestamp(s, dt.timezone.utc) for s in (lo, hi))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / (SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int"))


def floor_time(ts, seconds: int) -> Column:
    """Start of the UTC interval of ``seconds`` length holding ``ts`` (aligned to midnight)."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / step) * step)


def utc_hour(ts) -> Column:
    """Hour of day 0-23 in UTC."""
    return (F.floor(F.unix_micros(_c(ts)) / (3600 * MICROS_PER_SECOND)) % 24).cast("int")


def utc_minute(ts) -> Column:
    return (F.floor(F.unix_micros(_c(ts)) / (60 * MICROS_PER_SECOND)) % 60).cast("int")


def hour_minute(ts) -> Column:
    """'HH:mm' of a timestamp in UTC."""
    return F.format_string("%02d:%02d", utc_hour(ts), utc_minute(ts))


def start_of_day(d) -> Column:
    """Timestamp of 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(_c(d)).cast("long") * SECONDS_PER_DAY)


def weekday_monday0(d) -> Column:
    """Weekday of a date, Monday 0 ... Sunday 6."""
    return F.weekday(_c(d))


def weekday_name(d) -> Column:
    """Full English weekday name of a date."""
    names = F.array(*[F.lit(n) for n in
                      ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]])
    return F.element_at(names, F.weekday(_c(d)) + 1)


def week_start(d) -> Column:
    """Monday of the Monday-to-Sunday week holding the date."""
    return F.date_sub(_c(d), F.weekday(_c(d)))


def time_grid(lo: Column, hi: Column, seconds: int) -> Column:
    """Array of interval starts from ``lo`` to ``hi`` inclusive, ``seconds`` apart."""
    step = seconds * MICROS_PER_SECOND
    return F.transform(
        F.sequence(F.unix_micros(lo), F.unix_micros(hi), F.lit(step)),
        lambda m: F.timestamp_micros(m),
    )
