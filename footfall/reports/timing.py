"""Reports comparing arrival time with send time: lag, late data and count reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.checkins import has, has_required_fields
from footfall.functions.clock import (
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    period_number,
)
from footfall.operators.ordered import with_previous
from footfall.operators.quantiles import exact_percentiles
from footfall.operators.windows import BY_SEND_TIME, WINDOW_SECONDS, Windows
from footfall.workspace import pin

CANDIDATE_DELAYS = (0, 10, 30, 60, 300, 1800)


def is_late(windows: Windows, delay_seconds: int) -> Column:
    """Return whether a row arrived at least `delay_seconds` after its window ended."""
    return (
        micros_between(windows.end(), "arrived_at") >= delay_seconds * MICROS_PER_SECOND
    )


def reconcile_window_counts(
    checkins: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Reconcile each window's visit count by arrival time with its count by send time.

    `arrival_visits = stamp_visits + filtered + moved_in - moved_out`, where filtered rows are
    excluded from the send-time reports, and moved rows arrived in a different window from the
    one they were sent in.
    """
    send_window = F.when(has_required_fields(), floor_time("time_stamp", seconds))
    counts = (
        checkins.filter(has("location_id"))
        .groupBy(
            floor_time("arrived_at", seconds).alias("arrived_in"),
            send_window.alias("sent_in"),
        )
        .count()
    )
    exploded = F.posexplode(F.array("arrived_in", "sent_in")).alias(
        "end", "window_start"
    )
    is_arrival = F.col("end") == 0
    window_changed = F.col("arrived_in") != F.col("sent_in")
    conditions = {
        "arrival_visits": is_arrival,
        "stamp_visits": ~is_arrival,
        "filtered": F.col("sent_in").isNull(),
        "moved_in": is_arrival & window_changed,
        "moved_out": ~is_arrival & window_changed,
    }
    sums = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        counts.select("*", exploded)
        .filter(has("window_start"))
        .groupBy("window_start")
        .agg(*sums)
    )


def losses_by_delay(
    checkins: DataFrame,
    windows: Windows = BY_SEND_TIME,
    delays: Sequence[int] = CANDIDATE_DELAYS,
) -> DataFrame:
    """Count the dropped rows and the affected or fully lost groups for each allowed lateness."""
    delay_by_column = {f"late_{index}": delay for index, delay in enumerate(delays)}
    group_counts = windows.aggregate(
        checkins.filter(has_required_fields()),
        ["location_id"],
        F.count("*").alias("visits"),
        *[
            F.count_if(is_late(windows, delay)).alias(name)
            for name, delay in delay_by_column.items()
        ],
    )
    losses = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.coalesce(F.sum(name), F.lit(0)).alias("late_rows"),
            F.coalesce(F.sum(name) / F.sum("visits"), F.lit(0.0)).alias("late_share"),
            F.count_if(F.col(name) > 0).alias("affected_groups"),
            F.count_if(F.col(name) == F.col("visits")).alias("lost_groups"),
        )
        for name, delay in delay_by_column.items()
    ]
    return group_counts.agg(F.array(*losses).alias("losses")).select(F.inline("losses"))


def throughput(checkins: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Compute messages, exact lag percentiles and preceding empty windows per send-time window."""
    lags = checkins.select(
        floor_time("time_stamp", seconds).alias("window_start"),
        micros_between("time_stamp", "arrived_at").alias("lag"),
    )
    percentiles = {"median_lag_us": 50, "p99_lag_us": 99, "max_lag_us": 100}
    lag_stats = exact_percentiles(lags, ["window_start"], "lag", percentiles)
    lag_stats = pin(lag_stats.withColumn("feed", F.lit(0)))
    gap = period_number("window_start", seconds) - period_number(
        "previous.window_start", seconds
    )
    return with_previous(lag_stats, ["feed"], ["window_start"]).select(
        "window_start",
        F.col("value_count").alias("messages"),
        *percentiles,
        (gap - 1).alias("empty_windows_before"),
    )
