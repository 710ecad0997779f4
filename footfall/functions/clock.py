"""UTC timestamp arithmetic, parsing and formatting, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Patterns for the two timestamps in a message: device time and send time.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_DEVICE_TIME_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\.\d{{3}}{_ZONE_PATTERN}\z"
_DEVICE_TIME_OPTIONAL_MILLIS_PATTERN = (
    rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d{{3}})?{_ZONE_PATTERN}\z"
)
_SEND_TIME_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}(?:\.\d{{1,6}})?\z"


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round `time` down to the start of its epoch-aligned period of length `seconds`."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the epoch and `time`."""
    return (F.unix_seconds(floor_time(time, seconds)) / seconds).cast("long")


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(MICROS_PER_SECOND).cast("long") * seconds
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    return F.pmod(period_number(time, HOUR), F.lit(24)).cast("int")


def utc_weekday(time: Column | str) -> Column:
    """Return the ISO weekday in UTC, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(time)) + 1


def read_device_time(text: Column, require_millis: bool = True) -> Column:
    """Parse `2024-01-31T08:15:00.250+05:30` or `...Z`; null for other formats or invalid dates."""
    pattern = (
        _DEVICE_TIME_PATTERN if require_millis else _DEVICE_TIME_OPTIONAL_MILLIS_PATTERN
    )
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))


def read_send_time(text: Column) -> Column:
    """Parse `2024-01-31 08:15:00[.ffffff]` as UTC; null for other formats or invalid dates."""
    return F.when(
        text.rlike(_SEND_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def send_time_text(time: Column | str) -> Column:
    """Format a timestamp in UTC as `2024-01-31 08:15:00.250000`."""
    return F.concat(
        _format_whole_seconds(time), F.lit("."), _format_fractional_seconds(time)
    )


def iso_text(time: Column | str, millis: bool = False) -> Column:
    """Format as `2024-01-31T08:15:00[.250]Z`, truncated to seconds (milliseconds if `millis`)."""
    whole_seconds = F.replace(_format_whole_seconds(time), F.lit(" "), F.lit("T"))
    fraction = (
        [F.lit("."), F.substring(_format_fractional_seconds(time), 1, 3)]
        if millis
        else []
    )
    return F.concat(whole_seconds, *fraction, F.lit("Z"))


def _format_whole_seconds(time: Column | str) -> Column:
    # Cast a TIMESTAMP_NTZ to string, because date_format would apply the session time zone.
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(time), epoch).cast("string")


def _format_fractional_seconds(time: Column | str) -> Column:
    return F.lpad(
        F.pmod(F.unix_micros(time), F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0"
    )
