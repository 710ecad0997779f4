"""Core reports: dwell time, visits and visitors per time window.

Arrival-time reports include every location, even the unknown one. Send-time reports include only
check-ins with a user and a known location. All reports accept both batch and streaming DataFrames,
except the rankings and the custom aggregate, which are batch only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.checkins import has, has_required_fields, user_location
from footfall.functions.clock import add_seconds, floor_time
from footfall.functions.sketches import estimate_distinct
from footfall.operators.custom import Aggregate, aggregate_with
from footfall.operators.ranking import top_per_group
from footfall.operators.windows import WINDOW_BOUNDS, BY_ARRIVAL, BY_SEND_TIME, Windows
from footfall.reports.partials import dwell_partials, mean_of_partials, merge_partials

TOP_BY_ARRIVAL = 5
TOP_BY_SEND_TIME = 2
TRIGGER_SECONDS = 10


def dwell_extremes(checkins: DataFrame, windows: Windows = BY_ARRIVAL) -> DataFrame:
    """Compute the maximum and minimum dwell time per window and location."""
    return windows.aggregate(
        checkins.filter(has("location_id", "time_spent")),
        ["location_id"],
        F.max("time_spent").alias("max_time_spent"),
        F.min("time_spent").alias("min_time_spent"),
    )


def dwell_means(checkins: DataFrame, windows: Windows = BY_ARRIVAL) -> DataFrame:
    """Compute the mean dwell time per window and location."""
    valid = checkins.filter(has("location_id", "time_spent"))
    return windows.aggregate(
        valid, ["location_id"], F.avg("time_spent").alias("mean_time_spent")
    )


def pair_visits(checkins: DataFrame, windows: Windows = BY_ARRIVAL) -> DataFrame:
    """Count check-ins per window and `user_location` key."""
    valid = checkins.filter(has("location_id", "user_id"))
    key = user_location().alias("user_location")
    return windows.aggregate(valid, [key], F.count("*").alias("counts"))


def location_visits(checkins: DataFrame, windows: Windows = BY_ARRIVAL) -> DataFrame:
    """Count check-ins per window and location, as `counts`."""
    valid = checkins.filter(has("location_id"))
    return windows.aggregate(valid, ["location_id"], F.count("*").alias("counts"))


def location_measures() -> list[Column]:
    """Return the arrival-time reports' count, max, min and mean expressions, for a single pass."""
    return [
        F.count("*").alias("counts"),
        F.max("time_spent").alias("max_time_spent"),
        F.min("time_spent").alias("min_time_spent"),
        F.avg("time_spent").alias("mean_time_spent"),
    ]


def location_statistics(
    checkins: DataFrame, windows: Windows = BY_ARRIVAL
) -> DataFrame:
    """Compute check-in counts and dwell statistics per window and location.

    Batch input with sliding windows is pre-aggregated by pane, so each check-in is processed once.
    """
    valid = checkins.filter(has("location_id"))
    keys = ["location_id"]
    if checkins.isStreaming or windows.step == windows.seconds:
        return windows.aggregate(valid, keys, *location_measures())
    panes = windows.panes().aggregate(valid, keys, *dwell_partials())
    return windows.merge_panes(panes, keys, *merge_partials(), like=checkins).select(
        "window_start",
        "window_end",
        *keys,
        F.col("visits").alias("counts"),
        "max_time_spent",
        "min_time_spent",
        mean_of_partials().alias("mean_time_spent"),
    )


def custom_dwell(
    checkins: DataFrame, aggregate: Aggregate, windows: Windows = BY_ARRIVAL
) -> DataFrame:
    """Apply a custom aggregate to dwell time per tumbling window and location. Batch only."""
    valid = checkins.filter(has("location_id", windows.clock))
    windowed = valid.withColumn("window_start", windows.start())
    aggregated = aggregate_with(
        windowed, ["window_start", "location_id"], "time_spent", aggregate
    )
    window_end = add_seconds("window_start", windows.seconds).alias("window_end")
    return aggregated.select("window_start", window_end, *aggregated.columns[1:])


def dwell_measures() -> list[Column]:
    """Return expressions for the mean, min and max of a group's non-null dwell times."""
    return [
        F.avg("time_spent").alias("avg_time_spent"),
        F.min("time_spent").alias("min_time_spent"),
        F.max("time_spent").alias("max_time_spent"),
    ]


def user_dwell_statistics(
    checkins: DataFrame,
    windows: Windows = BY_SEND_TIME,
    compare_as: Column | None = None,
) -> DataFrame:
    """Compute the mean, min and max dwell time per window, user and location, as doubles.

    `compare_as` overrides the sort key for min and max. For example, comparing dwell times as
    strings, where 10 sorts before 9, matches systems that never cast the field. When it is set,
    an extra `differs` column flags rows where this ordering changes the min or max.
    """
    dwell = F.col("time_spent")
    min_dwell = F.min(dwell)
    max_dwell = F.max(dwell)
    flags = []
    if compare_as is not None:
        first = F.min_by(dwell, compare_as)
        last = F.max_by(dwell, compare_as)
        flags = [
            (~(first.eqNullSafe(min_dwell) & last.eqNullSafe(max_dwell))).alias(
                "differs"
            )
        ]
        min_dwell, max_dwell = first, last
    return windows.aggregate(
        checkins.filter(has_required_fields()),
        ["user_id", "location_id"],
        F.avg(dwell).alias("avg_time_spent"),
        min_dwell.cast("double").alias("min_time_spent"),
        max_dwell.cast("double").alias("max_time_spent"),
        *flags,
    )


def distinct_users(
    checkins: DataFrame, windows: Windows = BY_SEND_TIME, relative_error: float = 0.05
) -> DataFrame:
    """Estimate distinct users per window and location, at the given relative standard error."""
    estimate = estimate_distinct("user_id", relative_error).alias("distinct_users")
    return windows.aggregate(
        checkins.filter(has_required_fields()), ["location_id"], estimate
    )


def identified_visits(
    checkins: DataFrame, windows: Windows = BY_SEND_TIME
) -> DataFrame:
    """Count check-ins by identified users per window and known location, as `num_visits`."""
    valid = checkins.filter(has_required_fields())
    return windows.aggregate(valid, ["location_id"], F.count("*").alias("num_visits"))


def visits_and_users(
    checkins: DataFrame, windows: Windows = BY_SEND_TIME, relative_error: float = 0.05
) -> DataFrame:
    """Compute `identified_visits` and `distinct_users` in a single pass."""
    return windows.aggregate(
        checkins.filter(has_required_fields()),
        ["location_id"],
        F.count("*").alias("num_visits"),
        estimate_distinct("user_id", relative_error).alias("distinct_users"),
    )


def window_leaders(visits: DataFrame, measure: str, top_n: int) -> DataFrame:
    """Return each window's `top_n` locations by `measure`; ties go to the smaller id."""
    counts = visits.select(*WINDOW_BOUNDS, "location_id", measure)
    return top_per_group(counts, WINDOW_BOUNDS, [F.desc(measure), "location_id"], top_n)


def busiest_locations(
    checkins: DataFrame, windows: Windows = BY_ARRIVAL, top_n: int = TOP_BY_ARRIVAL
) -> DataFrame:
    """Return the `top_n` most visited locations in each window."""
    return window_leaders(location_visits(checkins, windows), "counts", top_n)


def changed_group_order() -> list[Column]:
    """Return the sort order: visits descending, then window start and location id ascending."""
    return [F.desc("num_visits"), F.col("window_start"), F.col("location_id")]


def busiest_changed_groups(
    checkins: DataFrame,
    windows: Windows = BY_SEND_TIME,
    trigger_seconds: int = TRIGGER_SECONDS,
    top_n: int = TOP_BY_SEND_TIME,
) -> DataFrame:
    """Simulate the per-trigger output of a streaming query that ranks only its updated groups.

    Each trigger covers one interval of arrival time. The groups it updates are ranked together by
    their running counts, regardless of which window they belong to.
    """
    trigger_counts = (
        checkins.filter(has_required_fields(windows.clock))
        .groupBy(
            floor_time("arrived_at", trigger_seconds).alias("trigger_start"),
            windows.start().alias("window_start"),
            "location_id",
        )
        .count()
    )
    # After aggregation, each group has one row per trigger regardless of its check-in count.
    window_spec = Window.partitionBy("window_start", "location_id").orderBy(
        "trigger_start"
    )
    cumulative = trigger_counts.withColumn(
        "num_visits", F.sum("count").over(window_spec)
    ).drop("count")
    return top_per_group(cumulative, ["trigger_start"], changed_group_order(), top_n)
