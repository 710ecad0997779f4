"""Convert the send-time reports to time-series points in line protocol.

With `for_store`, each point is timestamped with its window start so that updates and retries
overwrite it, and its tags are sanitised so that a malformed id cannot get a request rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import iso_text
from footfall.functions.points import (
    float_field,
    integer_field,
    to_line_protocol,
    series_key,
)

# The measurement names that existing dashboards query.
STATISTICS = "statistics_3"
DISTINCT_USERS = "dist_users"
TOP_LOCATIONS = "top_n_locations_v2"

STATISTICS_FIELDS = ["avg_time_spent", "max_time_spent", "min_time_spent"]


def statistics_points(statistics: DataFrame, for_store: bool = True) -> DataFrame:
    """Add `series` and `point` to dwell statistics per window, location and user."""
    tags = {**_window_tags(), "user": F.col("user_id")}
    fields = [float_field(name) for name in STATISTICS_FIELDS]
    return _with_points(statistics, STATISTICS, tags, fields, for_store)


def distinct_user_points(user_counts: DataFrame, for_store: bool = True) -> DataFrame:
    """Add `series` and `point` to distinct user counts per window and location."""
    fields = [integer_field("distinct_users")]
    return _with_points(user_counts, DISTINCT_USERS, _window_tags(), fields, for_store)


def top_location_points(top_locations: DataFrame, for_store: bool = True) -> DataFrame:
    """Add `series` and `point` to the top locations. These series have no window tag.

    Stored points cannot be retracted, so a location leaving the top N is overwritten with rank 0.
    """
    tags = {"location_id": F.col("location_id")}
    fields = [integer_field("num_visits"), integer_field("top_rank")]
    return _with_points(top_locations, TOP_LOCATIONS, tags, fields, for_store)


def _window_tags() -> dict[str, Column]:
    return {"location_id": F.col("location_id"), "window": iso_text("window_start")}


def _with_points(
    df: DataFrame, measurement: str, tags: dict, fields: list[Column], for_store: bool
) -> DataFrame:
    series = series_key(measurement, tags, guarded=for_store)
    point = to_line_protocol(
        F.col("series"), fields, F.col("window_start") if for_store else None
    )
    return df.withColumn("series", series).withColumn("point", point)
