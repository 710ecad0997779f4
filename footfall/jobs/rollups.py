"""Store pre-aggregated summaries and compute rollups from them without rereading check-ins.

Summaries are mergeable, so their tables can be updated incrementally. A load with a `load_id` is
merged into the stored data idempotently. A load without one overwrites the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.functions.checkins import has, has_required_fields
from footfall.functions.clock import DAY, HOUR, MINUTE, floor_time, utc_date
from footfall.functions.sketches import build_hll_sketch, estimate_sketch_cardinality
from footfall.operators.windows import BY_ARRIVAL, Windows
from footfall.reports.partials import (
    MERGE_FUNCTIONS,
    dwell_partials,
    mean_of_partials,
    merge_partials,
)
from footfall.sinks.tables import KeyedTable, WriteVersion

TIME_GRAIN_SECONDS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
TRAILING_MINUTE_WINDOWS = Windows(
    BY_ARRIVAL.clock, MINUTE, slide_seconds=BY_ARRIVAL.seconds
)


def store_dwell_partials(
    checkins: DataFrame, path: str, load_id: str | None = None
) -> DataFrame:
    """Store partial dwell aggregates per arrival window and location; return the updated table."""
    with_location = checkins.filter(has("location_id"))
    partials = BY_ARRIVAL.aggregate(with_location, ["location_id"], *dwell_partials())
    return _stored(partials.drop("window_end"), MERGE_FUNCTIONS, path, load_id)


def roll_up_dwell(partials: DataFrame) -> DataFrame:
    """Roll up window partials into dwell statistics per location by minute, hour and day."""
    periods = {
        grain: floor_time("window_start", seconds)
        for grain, seconds in TIME_GRAIN_SECONDS.items()
    }
    merged = _group_by_periods(partials, periods).agg(*merge_partials())
    return merged.withColumn("mean_time_spent", mean_of_partials())


def moving_dwell(
    partials: DataFrame, windows: Windows = TRAILING_MINUTE_WINDOWS
) -> DataFrame:
    """Compute sliding-window dwell statistics per location from window partials.

    When windows overlap heavily, this is much cheaper than assigning each check-in to every window
    that contains it.
    """
    if windows.panes().seconds % BY_ARRIVAL.seconds:
        raise ValueError(
            f"length and slide must be multiples of {BY_ARRIVAL.seconds} seconds"
        )
    merged = windows.merge_panes(partials, ["location_id"], *merge_partials())
    return merged.withColumn("mean_time_spent", mean_of_partials())


def store_visitor_sketches(
    checkins: DataFrame,
    path: str,
    load_id: str | None = None,
    relative_error: float = 0.012,
) -> DataFrame:
    """Store user HLL sketches and visit counts per day and location; return the updated table."""
    daily = (
        checkins.filter(has_required_fields("check_in_time"))
        .groupBy(utc_date("check_in_time").alias("visit_date"), "location_id")
        .agg(
            build_hll_sketch("user_id", relative_error).alias("users"),
            F.count("*").alias("num_visits"),
        )
    )
    return _stored(
        daily, {"users": "hll_union_agg", "num_visits": "sum"}, path, load_id
    )


def roll_up_visitors(sketches: DataFrame) -> DataFrame:
    """Roll up sketches to estimated users and exact visits per location by day, week and month."""
    periods = {grain: F.trunc("visit_date", grain) for grain in ("week", "month")}
    merged = _group_by_periods(sketches, periods).agg(
        F.hll_union_agg("users").alias("users"), F.sum("num_visits").alias("num_visits")
    )
    daily = sketches.withColumn("grain", F.lit("day"))
    return (
        merged.unionByName(daily.withColumnRenamed("visit_date", "period_start"))
        .withColumn("users", estimate_sketch_cardinality(F.col("users")))
        .withColumnRenamed("users", "distinct_users")
    )


def _stored(
    summaries: DataFrame,
    merge_functions: dict[str, str],
    path: str,
    load_id: str | None,
) -> DataFrame:
    keys = [name for name in summaries.columns if name not in merge_functions]
    table = KeyedTable(
        summaries.sparkSession, path, summaries.schema, keys, combine=merge_functions
    )
    if load_id is None:
        table.replace(summaries)
    else:
        table.upsert(summaries, WriteVersion.of_load(load_id))
    return table.read()


def _group_by_periods(summaries: DataFrame, periods: dict[str, Column]) -> GroupedData:
    """Group by all time grains in one pass, so the summaries are read and shuffled only once."""
    grains = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in periods.items()
    ]
    exploded = summaries.select("*", F.inline(F.array(*grains)))
    return exploded.groupBy("grain", "period_start", "location_id")
