"""Visit counts updated incrementally from a stream of check-ins."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.checkins import has, has_required_fields
from footfall.functions.clock import MINUTE, add_seconds, utc_date
from footfall.functions.sketches import build_hll_sketch, estimate_sketch_cardinality
from footfall.operators.windows import (
    BY_ARRIVAL,
    BY_SEND_TIME,
    WINDOW_LOCATION_KEYS,
    Windows,
)
from footfall.reports.windowed import identified_visits, pair_visits
from footfall.sinks.tables import KeyedTable, WriteVersion
from footfall.streaming.runner import OutputConfig, StreamJob

LAST_FIVE_MINUTES = Windows("time_stamp", 5 * MINUTE, slide_seconds=MINUTE)

_VISITORS_SCHEMA = (
    "window_start timestamp, window_end timestamp, location_id string, num_visits bigint, "
    "distinct_users bigint"
)


def start_live_visits(
    checkins: DataFrame, output: OutputConfig, windows: Windows = BY_SEND_TIME
) -> StreamJob:
    """Maintain the `visits` table per window and location, upserting only the groups that change."""
    return output.keep_current(
        identified_visits(checkins, windows), "visits", WINDOW_LOCATION_KEYS
    )


def start_closed_visits(
    checkins: DataFrame,
    output: OutputConfig,
    allowed_delay_seconds: int = 10,
    windows: Windows = BY_SEND_TIME,
) -> StreamJob:
    """Append each window's final visit counts to the `closed_visits` directory and evict its state.

    A window closes when a row arrives with a send time `allowed_delay_seconds` past the window's
    end. Rows that arrive for a closed window are dropped.
    """
    watermarked_windows = replace(windows, allowed_delay_seconds=allowed_delay_seconds)
    return output.append_files(
        identified_visits(checkins, watermarked_windows), "closed_visits"
    )


def start_sliding_visitors(
    checkins: DataFrame,
    output: OutputConfig,
    windows: Windows = LAST_FIVE_MINUTES,
    relative_error: float = 0.05,
) -> StreamJob:
    """Maintain visits and approximate distinct users per location and sliding window in `visitors`.

    State is stored in the `visitor_panes` table as a count and a bounded-size HLL sketch per
    location and pane (a time interval shared by overlapping windows). A check-in therefore updates
    one sketch instead of one per window. Each batch then merges the panes of the affected windows.
    """
    spark = checkins.sparkSession
    pane = windows.panes()
    panes_table = KeyedTable(
        spark,
        output.path("visitor_panes"),
        "window_start timestamp, location_id string, num_visits bigint, users binary",
        WINDOW_LOCATION_KEYS,
        combine={"num_visits": "sum", "users": "hll_union_agg"},
    )
    visitors_table = KeyedTable(
        spark, output.path("visitors"), _VISITORS_SCHEMA, WINDOW_LOCATION_KEYS
    )
    max_shift = windows.seconds - pane.seconds
    shifts = F.explode(
        F.sequence(F.lit(-max_shift), F.lit(max_shift), F.lit(pane.seconds))
    ).alias("shift")

    def write_batch(batch_df: DataFrame, version: WriteVersion) -> None:
        user_sketch = build_hll_sketch("user_id", relative_error).alias("users")
        visit_count = F.count("*").alias("num_visits")
        panes_table.upsert(
            pane.aggregate(batch_df, ["location_id"], visit_count, user_sketch), version
        )
        updated_keys = panes_table.last_written().select(*WINDOW_LOCATION_KEYS)
        neighbor_keys = updated_keys.select("*", shifts).select(
            add_seconds("window_start", F.col("shift")).alias("window_start"),
            "location_id",
        )
        # Add the updated panes again with null measures to flag the affected windows.
        panes_df = panes_table.read(matching=neighbor_keys).unionByName(
            updated_keys, allowMissingColumns=True
        )
        merged_df = windows.merge_panes(
            panes_df,
            ["location_id"],
            F.sum("num_visits").alias("num_visits"),
            estimate_sketch_cardinality(F.hll_union_agg("users")).alias(
                "distinct_users"
            ),
            F.bool_or(~has("users")).alias("is_touched"),
            like=neighbor_keys,
        )
        visitors_table.upsert(merged_df.filter("is_touched"), version)

    valid_df = checkins.filter(has_required_fields()).select(
        "user_id", "location_id", windows.clock
    )
    query = output.each_batch(valid_df, "visitor_panes", write_batch, "append")
    return StreamJob([query], visitors_table.read)


def start_user_counts(
    checkins: DataFrame,
    output: OutputConfig,
    initial: DataFrame | None = None,
    windows: Windows = BY_ARRIVAL,
) -> StreamJob:
    """Keep the table `location_user_counts`: each user and location's visits in its latest window.

    A count is dated by its window's end. It replaces a row of `initial`, the contents that the
    table starts from, unless that is newer. The table is the only state: the parts of a window
    that spans batches add up in it, and superseded windows are forgotten without a watermark.
    """
    table = KeyedTable(
        checkins.sparkSession,
        output.path("location_user_counts"),
        "user_location string, counts bigint, written_at timestamp, streamed boolean",
        ["user_location"],
        newest_by=["written_at", "streamed"],
        combine={"counts": "sum"},
    )
    if initial is not None:
        table.upsert(
            initial.withColumn("streamed", F.lit(False)), WriteVersion("initial", 0)
        )

    def write_batch(batch_df: DataFrame, version: WriteVersion) -> None:
        ordering_cols = {"written_at": F.col("window_end"), "streamed": F.lit(True)}
        table.upsert(pair_visits(batch_df, windows).withColumns(ordering_cols), version)

    events = checkins.select("user_id", "location_id", windows.clock)
    query = output.each_batch(events, "location_user_counts", write_batch, "append")
    return StreamJob([query], lambda: table.read().drop("streamed"))


def start_location_totals(checkins: DataFrame, output: OutputConfig) -> StreamJob:
    """Maintain the `totals` table of all-time visit counts and dwell time per location."""
    totals = (
        checkins.filter(has("location_id"))
        .groupBy("location_id")
        .agg(
            F.count("*").alias("visits"),
            F.sum("time_spent").alias("total_time_spent"),
            F.min("time_spent").alias("min_time_spent"),
            F.max("time_spent").alias("max_time_spent"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    return output.keep_current(totals, "totals", ["location_id"])


def start_unique_daily_visits(
    checkins: DataFrame, output: OutputConfig, allowed_delay_seconds: int | None = None
) -> StreamJob:
    """Maintain the `daily_visits` table of deduplicated check-in counts per day and location.

    Deduplication state is kept indefinitely by default. With `allowed_delay_seconds`, check-ins
    more than that far behind the latest one are evicted from state, and dropped if they arrive late.
    """
    valid_df = checkins.filter(has_required_fields("check_in_time"))
    if allowed_delay_seconds is not None:
        valid_df = valid_df.withWatermark(
            "check_in_time", f"{allowed_delay_seconds} seconds"
        )
    # `dropDuplicates` would send all duplicates of a check-in to one task. Aggregating combines them
    # before the shuffle; a check-in is new if its earliest and latest batch timestamps are equal.
    deduplicated_df = (
        valid_df.withColumn("batch_time", F.current_timestamp())
        .groupBy("user_id", "check_in_time", "location_id")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    schema = "visit_date date, location_id string, num_visits bigint"
    keys = ["visit_date", "location_id"]
    path = output.path("daily_visits")
    table = KeyedTable(
        checkins.sparkSession, path, schema, keys, combine={"num_visits": "sum"}
    )

    def write_batch(batch_df: DataFrame, version: WriteVersion) -> bool:
        new_df = batch_df.filter("is_new").withColumn(
            "visit_date", utc_date("check_in_time")
        )
        return table.append(
            new_df.groupBy(*keys).agg(F.count("*").alias("num_visits")), version
        )

    return StreamJob(
        [output.each_batch(deduplicated_df, "daily_visits", write_batch)], table.read
    )
