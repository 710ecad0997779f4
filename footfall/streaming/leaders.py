"""Streaming top locations by visit count: per window, per batch and all-time."""

from __future__ import annotations

from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.checkins import has_known_location, has
from footfall.functions.sketches import approx_top_k
from footfall.operators.ranking import top_per_group
from footfall.operators.windows import (
    WINDOW_BOUNDS,
    BY_ARRIVAL,
    BY_SEND_TIME,
    WINDOW_LOCATION_KEYS,
    Windows,
)
from footfall.reports.windowed import (
    TOP_BY_ARRIVAL,
    TOP_BY_SEND_TIME,
    changed_group_order,
    identified_visits,
    location_visits,
    window_leaders,
)
from footfall.sinks.tables import KeyedTable, Table, WriteVersion
from footfall.streaming.runner import OutputConfig, StreamJob
from footfall.workspace import pinned

# Sentinel rank reported for a location that drops out of a window's top N.
DISPLACED_RANK = 0


def _leaderboard_schema(measure: str) -> str:
    bounds = "window_start timestamp, window_end timestamp"
    return f"{bounds}, top_rank int, location_id string, {measure} bigint"


class LeaderBoard:
    """A keyed table of each window's `top_n` locations, updated incrementally from changed counts.

    Counts never decrease, so a location outside the top N cannot enter it unless its count changes.
    """

    def __init__(self, spark: SparkSession, path: str, measure: str, top_n: int):
        self.table = KeyedTable(
            spark, path, _leaderboard_schema(measure), WINDOW_LOCATION_KEYS
        )
        self._measure = measure
        self._top_n = top_n

    def update(self, updates: DataFrame, version: WriteVersion) -> DataFrame:
        """Re-rank the windows in `updates` and return their top locations.

        Locations that just dropped out are also returned, with rank `DISPLACED_RANK`. A retried
        write returns the same rows. `updates` is evaluated twice.
        """
        batch_top = window_leaders(updates, self._measure, self._top_n).drop("top_rank")
        stored_top = self.table.read(matching=updates.select("window_start").distinct())
        # Each window has at most 2 * top_n rows here. Aggregation and ranking share one shuffle.
        candidates = stored_top.unionByName(batch_top, allowMissingColumns=True)
        grouped = candidates.repartition("window_start").groupBy(
            *WINDOW_BOUNDS, "location_id"
        )
        latest_counts = grouped.agg(
            *(F.max(name).alias(name) for name in (self._measure, "top_rank"))
        )
        rank_window = Window.partitionBy("window_start").orderBy(
            F.desc(self._measure), "location_id"
        )
        is_top_n = F.col("place") <= self._top_n
        ranked_df = (
            latest_counts.withColumn("place", F.row_number().over(rank_window))
            .filter(is_top_n | has("top_rank"))
            .withColumn(
                "top_rank", F.when(is_top_n, F.col("place")).otherwise(DISPLACED_RANK)
            )
        )
        self.table.upsert(
            ranked_df, version, delete=F.col("top_rank") == DISPLACED_RANK
        )
        return self.table.last_written(with_deletions=True)


def get_batch_top_n(updates: DataFrame, top_n: int) -> DataFrame:
    """Return a batch's `top_n` updated groups by `num_visits`, across all windows."""
    sort_order = changed_group_order()
    counts = updates.select(*WINDOW_BOUNDS, "location_id", "num_visits")
    return top_per_group(
        counts.orderBy(*sort_order).limit(top_n), [], sort_order, top_n
    )


def start_window_leaders(
    checkins: DataFrame,
    output: OutputConfig,
    windows: Windows = BY_SEND_TIME,
    top_n: int = TOP_BY_SEND_TIME,
) -> StreamJob:
    """Maintain each window's top locations in the `leaders` table, re-ranking on late data."""
    spark = checkins.sparkSession
    leaderboard = LeaderBoard(spark, output.path("leaders"), "num_visits", top_n)

    def write_batch(updates: DataFrame, version: WriteVersion) -> None:
        with pinned(spark, window_leaders(updates, "num_visits", top_n)) as batch_top:
            leaderboard.update(batch_top, version)

    query = output.each_batch(
        identified_visits(checkins, windows), "leaders", write_batch
    )
    return StreamJob([query], leaderboard.table.read)


def start_closed_leaders(
    checkins: DataFrame,
    output: OutputConfig,
    allowed_delay_seconds: int = 0,
    windows: Windows = BY_ARRIVAL,
    top_n: int = TOP_BY_ARRIVAL,
) -> StreamJob:
    """Append each window's top locations to the `closed_leaders` table once, when it closes.

    All of a window's counts are evicted from state in the same batch, so their ranking is final.
    """
    schema = _leaderboard_schema("counts")
    table = Table(checkins.sparkSession, output.path("closed_leaders"), schema)

    def write_batch(final_counts: DataFrame, version: WriteVersion) -> bool:
        return table.append(window_leaders(final_counts, "counts", top_n), version)

    watermarked_windows = replace(windows, allowed_delay_seconds=allowed_delay_seconds)
    counts = location_visits(checkins, watermarked_windows)
    return StreamJob(
        [output.each_batch(counts, "closed_leaders", write_batch, "append")], table.read
    )


def start_heavy_locations(
    checkins: DataFrame,
    output: OutputConfig,
    share: float = 0.005,
    margin: float = 0.001,
) -> StreamJob:
    """Maintain the `heavy_locations` table of heavy hitters with at least `share` of all visits.

    The only state is one frequent-items sketch, sized from `margin`. The estimation error is less
    than `margin` of total visits, and no location below `share - margin` is included.
    """
    if not 0 < margin < share <= 1:
        raise ValueError("expected 0 < margin < share <= 1")
    frequent_items = approx_top_k(
        "location_id", ceil(1 / (share - margin)), ceil(10 / margin)
    )
    summary = checkins.filter(has_known_location()).agg(
        frequent_items.alias("frequent"), F.count("*").alias("total_visits")
    )
    schema = "location_id string, estimated_visits bigint, total_visits bigint"
    table = Table(checkins.sparkSession, output.path("heavy_locations"), schema)

    def write_batch(batch_df: DataFrame, version: WriteVersion) -> bool:
        estimates = batch_df.select(F.inline("frequent"), "total_visits").toDF(
            *table.schema.names
        )
        is_heavy_hitter = F.col("estimated_visits") >= (share - margin / 2) * F.col(
            "total_visits"
        )
        return table.replace(estimates.filter(is_heavy_hitter), version)

    return StreamJob(
        [output.each_batch(summary, "heavy_locations", write_batch, "complete")],
        table.read,
    )
