"""Column expressions for validating and formatting check-ins."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.clock import DAY, iso_text, send_time_text
from footfall.functions.numbers import format_fixed_point, shortest_text
from footfall.functions.text import join_fields

# Sentinel values in the feed: the first field of a header row, and the ID of an unknown location.
HEADER_USER = "user"
UNKNOWN_LOCATION = "0"

# Dwell time is interpreted as minutes; values outside this range are device faults.
PLAUSIBLE_DWELL_RANGE = (1, 1440)

# Record format for logs and console output.
DISPLAY_FORMAT = (
    "CheckIn{user=%s, check_in_time='%s', latitude=%s, longitude=%s, "
    "location_id='%s', time_spent=%s}"
)


def has(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(and_, [F.col(name).isNotNull() for name in columns])


def has_known_location() -> Column:
    return has("location_id") & (F.col("location_id") != UNKNOWN_LOCATION)


def has_required_fields(*extra_columns: str) -> Column:
    """Check that the location is known and that `user_id` and `extra_columns` are non-null."""
    return has("user_id", *extra_columns) & has_known_location()


def has_plausible_dwell() -> Column:
    return F.col("time_spent").between(*PLAUSIBLE_DWELL_RANGE)


def has_unset_clock() -> Column:
    """Check for check-in times on or before 1970-01-01, which indicate an unset device clock."""
    return F.unix_seconds("check_in_time") < DAY


def has_valid_position() -> Column:
    """Check that coordinates are in range and not (0, 0), which devices send without a GPS fix."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def user_location() -> Column:
    """Build the composite key `<location>-<user>`, or null if either part is null."""
    return F.concat("location_id", F.lit("-"), F.col("user_id").cast("string"))


def format_checkin() -> Column:
    """Format a strictly parsed record using `DISPLAY_FORMAT`."""
    return F.format_string(
        DISPLAY_FORMAT,
        "user_id",
        "check_in_time",
        shortest_text(F.col("latitude")),
        shortest_text(F.col("longitude")),
        "location_id",
        "time_spent",
    )


def to_stamped_message() -> Column:
    """Serialize a typed record as a seven-field timestamped message."""
    return join_fields(
        F.col("user_id"),
        iso_text("check_in_time", millis=True),
        format_fixed_point(F.col("latitude"), 6),
        format_fixed_point(F.col("longitude"), 6),
        F.col("location_id"),
        F.col("time_spent"),
        send_time_text("time_stamp"),
    )
