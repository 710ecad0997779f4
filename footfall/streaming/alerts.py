"""Streaming alerts for windows in which a location's visits surge.

Each window is compared with the preceding `look_back` windows. State is kept per span, a sliding
window of `2 * look_back` windows with all the history needed to evaluate its second half. Spans
overlap by half, so a check-in updates two state rows instead of one per window that depends on it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.checkins import has_required_fields
from footfall.functions.clock import add_seconds, period_number
from footfall.operators.windows import BY_SEND_TIME, WINDOW_LOCATION_KEYS, Windows
from footfall.sinks.tables import KeyedTable, WriteVersion
from footfall.streaming.runner import OutputConfig, StreamJob

_SCHEMA = "window_start timestamp, location_id string, num_visits bigint, previous_visits bigint"


def start_surge_alerts(
    checkins: DataFrame,
    output: OutputConfig,
    windows: Windows = BY_SEND_TIME,
    look_back: int = 6,
    factor: float = 3,
    least_visits: int = 5,
) -> StreamJob:
    """Start a job that maintains the `alerts` table of visit surges per window and location.

    An alert is active while a window's visit count is at least `least_visits` and at least `factor`
    times the mean of the preceding `look_back` windows. Late data can raise or retract alerts.
    """
    table = KeyedTable(
        checkins.sparkSession, output.path("alerts"), _SCHEMA, WINDOW_LOCATION_KEYS
    )

    def write_batch(batch_df: DataFrame, write_id: WriteVersion) -> bool:
        # Counts only increase, so a window below `least_visits` has no alert to retract.
        candidate_spans_df = batch_df.filter(F.array_max("visits") >= least_visits)
        windows_df = _explode_windows_with_history(
            candidate_spans_df, windows, look_back
        )
        candidates_df = windows_df.filter(F.col("num_visits") >= least_visits)
        is_below_threshold = (
            F.col("num_visits") * look_back < F.col("previous_visits") * factor
        )
        return table.upsert(candidates_df, write_id, delete=is_below_threshold)

    spans_df = _count_visits_by_span(
        checkins.filter(has_required_fields()), windows, look_back
    )
    return StreamJob([output.each_batch(spans_df, "alerts", write_batch)], table.read)


def _count_visits_by_span(
    checkins: DataFrame, windows: Windows, look_back: int
) -> DataFrame:
    """Return `visits`, a time-ordered array of window counts, per `span_start` and location."""
    num_slots = 2 * look_back
    slide_seconds = look_back * windows.seconds
    spans = replace(windows, seconds=2 * slide_seconds, slide_seconds=slide_seconds)

    # An aggregate cannot reference its span's start, so index the slots from the epoch and then
    # rotate the array to begin at the span's first slot.
    slot = F.pmod(period_number(windows.clock, windows.seconds), F.lit(num_slots))
    offset = F.pmod(
        period_number("window_start", windows.seconds), F.lit(num_slots)
    ).cast("int")
    slot_counts = F.array(*[F.count_if(F.col("slot") == i) for i in range(num_slots)])
    slotted_df = checkins.withColumn("slot", slot)
    return spans.aggregate(
        slotted_df, ["location_id"], slot_counts.alias("by_slot")
    ).select(
        F.col("window_start").alias("span_start"),
        "location_id",
        F.slice(F.concat("by_slot", "by_slot"), offset + 1, num_slots).alias("visits"),
    )


def _explode_windows_with_history(
    spans: DataFrame, windows: Windows, look_back: int
) -> DataFrame:
    """Return one row per window that has a full `look_back` history within its span."""
    position = F.col("place")
    positions = F.explode(F.lit(list(range(look_back, 2 * look_back))))
    previous_counts = [
        F.get("visits", position - lag) for lag in range(1, look_back + 1)
    ]
    return spans.withColumn("place", positions).select(
        add_seconds("span_start", position * windows.seconds).alias("window_start"),
        "location_id",
        F.get("visits", position).alias("num_visits"),
        sum(previous_counts).alias("previous_visits"),
    )
