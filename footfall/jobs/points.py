"""Export archived check-ins as files of time-series points, ready to load into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.checkins import has, has_required_fields
from footfall.operators.windows import BY_SEND_TIME, WINDOW_LOCATION_KEYS, Windows
from footfall.reports.points import (
    STATISTICS_FIELDS,
    distinct_user_points,
    statistics_points,
    top_location_points,
)
from footfall.reports.windowed import (
    TOP_BY_SEND_TIME,
    user_dwell_statistics,
    window_leaders,
)
from footfall.workspace import pin


def write_statistics_points(
    checkins: DataFrame, folder: str, windows: Windows = BY_SEND_TIME
) -> DataFrame:
    """Write per-user dwell statistics to a new folder, one point per line, without timestamps."""
    statistics = pin(user_dwell_statistics(checkins.filter(has("time_spent")), windows))
    points = statistics_points(statistics, for_store=False)
    points.select("point").write.text(folder)
    return points.select(
        *WINDOW_LOCATION_KEYS, "user_id", "series", *STATISTICS_FIELDS, "point"
    )


def write_location_points(
    checkins: DataFrame,
    folder: str,
    windows: Windows = BY_SEND_TIME,
    top_n: int = TOP_BY_SEND_TIME,
) -> DataFrame:
    """Write each window's distinct users per location and top locations to a new folder as points.

    The points use the same series and timestamps as the streaming job, but have exact values.
    Loading them into that job's store backfills an outage or overwrites the approximate values.
    """
    measures = F.count("*").alias("num_visits"), F.count_distinct("user_id").alias(
        "distinct_users"
    )
    counts = pin(
        windows.aggregate(
            checkins.filter(has_required_fields()), ["location_id"], *measures
        )
    )
    columns = [*WINDOW_LOCATION_KEYS, "series", "point"]
    user_points = distinct_user_points(counts).select(*columns)
    top_points = top_location_points(
        window_leaders(counts, "num_visits", top_n)
    ).select(*columns)
    points = user_points.unionByName(top_points)
    points.select("point").write.text(folder)
    return points
