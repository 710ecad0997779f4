"""Reports that rank and compare locations within each time window."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.checkins import has_required_fields
from footfall.functions.clock import period_number
from footfall.operators.ordered import with_running_sums
from footfall.operators.windows import BY_ARRIVAL, BY_SEND_TIME, Windows
from footfall.reports.windowed import (
    TOP_BY_ARRIVAL,
    busiest_locations,
    dwell_measures,
    location_visits,
)
from footfall.workspace import pin


def rank_window_locations(visits: DataFrame, measure: str) -> DataFrame:
    """Rank all locations in each window by `measure` descending, breaking ties by id.

    Adds `top_rank`, `running_counts` (the cumulative sum of the measure) and `window_visits`
    (the window total). Windows with many locations are split across multiple tasks.
    """
    df = pin(visits).withColumn("descending", -F.col(measure))
    sum_exprs = {"places": F.lit(1), "visits": F.col(measure)}
    cumulative = with_running_sums(
        df, ["window_start"], ["descending", "location_id"], sum_exprs
    )
    return cumulative.select(
        *visits.columns,
        F.col("running_places").cast("int").alias("top_rank"),
        F.col("running_visits").alias("running_counts"),
        F.col("total_visits").alias("window_visits"),
    )


def process_full_windows(
    checkins: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    windows: Windows = BY_ARRIVAL,
) -> DataFrame:
    """Apply `transform` to the ranked location counts of all windows.

    The input to `transform` has `window_start`, `top_rank`, `location_id`, `counts`,
    `running_counts` and `window_visits`. Each row carries its rank and window total, so the
    transform can be a filter or an aggregation and need not collect a whole window to loop over it.
    """
    ranked = rank_window_locations(
        location_visits(checkins, windows).drop("window_end"), "counts"
    )
    return transform(
        ranked.select(
            "window_start",
            "top_rank",
            "location_id",
            "counts",
            "running_counts",
            "window_visits",
        )
    )


def top_by_cumulative_share(share: float) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps the fewest locations covering `share` of a window's visits."""
    preceding_visits = F.col("running_counts") - F.col("counts")
    return lambda ranked: ranked.filter(
        preceding_visits < share * F.col("window_visits")
    )


def dashboard(checkins: DataFrame, windows: Windows = BY_SEND_TIME) -> DataFrame:
    """Compute visits, exact distinct users, dwell time, share and rank per window and location."""
    stats = windows.aggregate(
        checkins.filter(has_required_fields()),
        ["location_id"],
        F.count("*").alias("num_visits"),
        F.count_distinct("user_id").alias("distinct_users"),
        *dwell_measures(),
    ).drop("window_end")
    share = (F.col("num_visits") / F.col("window_visits")).alias("visit_share")
    return rank_window_locations(stats, "num_visits").select(
        *stats.columns, share, "top_rank"
    )


def top_n_streaks(
    checkins: DataFrame, windows: Windows = BY_ARRIVAL, top_n: int = TOP_BY_ARRIVAL
) -> DataFrame:
    """Find streaks of consecutive windows in which a location ranks in the `top_n`."""
    top_locations = busiest_locations(checkins, windows, top_n)
    # Gaps and islands: window number minus row number is constant within a streak.
    window_spec = Window.partitionBy("location_id").orderBy("window_start")
    streak_id = period_number("window_start", windows.step) - F.row_number().over(
        window_spec
    )
    return (
        top_locations.withColumn("streak", streak_id)
        .groupBy("location_id", "streak")
        .agg(
            F.min("window_start").alias("streak_start"),
            F.max("window_end").alias("streak_end"),
            F.count("*").alias("windows"),
            F.min("top_rank").alias("best_rank"),
            F.sum("counts").alias("visits"),
        )
        .drop("streak")
    )
