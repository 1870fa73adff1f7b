"""Arithmetic on TIMESTAMP_NTZ values in UTC.

`date_trunc`, `date_format` and `unix_timestamp` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of that time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_EPOCH_SECOND = -62_135_596_800
LAST_EPOCH_SECOND = 253_402_300_799


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def epoch() -> Column:
    """Return the Unix epoch as a TIMESTAMP_NTZ literal."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`."""
    elapsed = _to_column(end) - _to_column(start)
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, rounded toward negative infinity."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def epoch_micros(time: Column | str) -> Column:
    """Convert `time` to microseconds since the epoch."""
    return micros_between(epoch(), time)


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length `seconds` that contains `time`."""
    return floor_div(epoch_micros(time), seconds * MICROS_PER_SECOND)


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add `seconds`, which may be negative, to `time`."""
    return F.timestamp_add("SECOND", F.lit(seconds), time)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null rather than an error outside years 1 to 9999."""
    in_range = seconds.between(FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND)
    return add_seconds(epoch(), F.when(in_range, seconds))


def to_instant(time: Column | str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP_LTZ, the only type that watermarks accept."""
    return F.timestamp_micros(epoch_micros(time))


def from_instant(instant: Column | str) -> Column:
    """Convert a TIMESTAMP_LTZ to a UTC TIMESTAMP_NTZ; the inverse of `to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch())


def utc_now() -> Column:
    """Return the processing time; in a stream, the micro-batch timestamp, stable across replays."""
    return from_instant(F.current_timestamp())


def utc_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a UTC literal. A naive datetime is treated as system local time."""
    return from_instant(F.lit(timestamp.astimezone(timezone.utc)))


def period_start(time: Column | str, duration: str) -> Column:
    """Truncate `time` to the start of its `duration` window, e.g. "30 minutes"; null stays null.

    Uses a tumbling window, which is plain integer arithmetic. Spark allows only one window per
    `select` or `groupBy`. On its own, `F.window` would drop rows with a null timestamp.
    """
    time = _to_column(time)
    return F.when(
        time.isNotNull(), F.window(F.coalesce(time, epoch()), duration)["start"]
    )


def hour_start(time: Column | str) -> Column:
    """Truncate `time` to the hour using `period_start`."""
    return period_start(time, "1 hour")


def date_of(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    return _to_column(time).cast("date")


def date_parts(time: Column | str) -> dict[str, Column]:
    """Return the year, month and day columns of `time`, for use with `withColumns`."""
    date = date_of(time)
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def date_from_parts() -> Column:
    """Build a date from the year, month and day columns; null if the date is invalid."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz("year", "month", "day", zero, zero, zero).cast(
        "date"
    )


def stamp(time: Column | str) -> Column:
    """Format `time` as yyyyMMdd_HHmmss, truncating fractional seconds."""
    return F.translate(F.substring(_to_column(time).cast("string"), 1, 19), " -:", "_")


def format_time_of_day(epoch_seconds: Column) -> Column:
    """Format epoch seconds as HH:mm:ss."""
    time_of_day = add_seconds(epoch(), F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)))
    return F.substring(time_of_day.cast("string"), 12, 8)
