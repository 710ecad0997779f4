"""Point-in-time join of a check-in stream to a keyed report, as of each check-in's arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.checkins import has
from footfall.operators.skew import look_up
from footfall.operators.windows import BY_ARRIVAL, Windows
from footfall.sinks.tables import KeyedTable, Table, WriteVersion
from footfall.streaming.runner import OutputConfig, StreamJob
from footfall.workspace import pinned

# Columns of a report record. State holds three records per location: the latest window's pending
# one (open), the last one from an earlier window (closed), and the initial one (stored).
_WRITE_COLUMN_TYPES = {
    "written_at": "timestamp",
    "max_time_spent": "int",
    "min_time_spent": "int",
}
_OPEN, _CLOSED, _STORED = (
    [f"{prefix}_{name}" for name in _WRITE_COLUMN_TYPES]
    for prefix in ("open", "closed", "stored")
)
_STATE_SCHEMA = "location_id string, " + ", ".join(
    f"{name} {dtype}"
    for name, dtype in zip(
        _OPEN + _CLOSED + _STORED, 3 * [*_WRITE_COLUMN_TYPES.values()]
    )
)
_WINDOW_KEY = ["location_id", "open_written_at"]


def start_enriched_checkins(
    checkins: DataFrame,
    output: OutputConfig,
    initial: DataFrame | None = None,
    windows: Windows = BY_ARRIVAL,
) -> StreamJob:
    """Append check-ins that have a location to `enriched`, with point-in-time min/max dwell times.

    A location's min and max are recorded at the end of each window in which it has a dwell time.
    `initial` may seed one more record per location, with any timestamp; window records win ties.
    Each check-in gets the `written_at`, `max_time_spent` and `min_time_spent` of the latest record
    at or before its own timestamp, or nulls if there is none.

    The stream must be ordered by arrival; results do not depend on micro-batch boundaries. The job
    keeps one state row per location, and each batch updates only the locations it contains.
    """
    spark = checkins.sparkSession
    valid_df = checkins.filter(has("location_id", windows.clock))
    null_cols = {
        name: F.lit(None).cast(dtype) for name, dtype in _WRITE_COLUMN_TYPES.items()
    }
    sink = Table(spark, output.path("enriched"), valid_df.withColumns(null_cols).schema)
    state_table = KeyedTable(
        spark, output.path("memory"), _STATE_SCHEMA, ["location_id"]
    )
    if initial is not None and state_table.is_new():
        seed_df = initial.select("location_id", *_WRITE_COLUMN_TYPES).toDF(
            "location_id", *_STORED
        )
        state_table.upsert(
            state_table.read().unionByName(seed_df, allowMissingColumns=True)
        )

    stored_at = F.col("stored_written_at")
    closed_at = F.col("closed_written_at")
    use_seed = (stored_at <= F.col(windows.clock)) & (
        closed_at.isNull() | (closed_at < stored_at)
    )
    as_of_cols = {
        name: F.when(use_seed, F.col(f"stored_{name}")).otherwise(
            F.col(f"closed_{name}")
        )
        for name in _WRITE_COLUMN_TYPES
    }

    def write_batch(batch_df: DataFrame, write_id: WriteVersion) -> None:
        windowed_df = batch_df.withColumn("open_written_at", windows.end())
        with pinned(spark, _get_state_by_window(windowed_df, state_table)) as state_df:
            sink.append(
                look_up(windowed_df, state_df, _WINDOW_KEY).withColumns(as_of_cols),
                write_id,
            )
            # Commit state last, so a retried batch reads the same state as its first attempt.
            state_table.upsert(state_df.filter("is_latest"), write_id)

    return StreamJob(
        [output.each_batch(valid_df, "enriched", write_batch, "append")], sink.read
    )


def _get_state_by_window(windowed_df: DataFrame, state_table: KeyedTable) -> DataFrame:
    """Return each location's state as of each of its windows in the batch."""
    stats_df = windowed_df.groupBy(*_WINDOW_KEY).agg(
        F.max("time_spent"), F.min("time_spent")
    )
    state_df = state_table.read(matching=windowed_df.select("location_id").distinct())
    union_df = stats_df.toDF("location_id", *_OPEN).unionByName(
        state_df, allowMissingColumns=True
    )
    # A location's window count is bounded by the time range, so one task can process them all.
    grouped = union_df.repartition("location_id").groupBy(*_WINDOW_KEY)
    merged_df = grouped.agg(
        F.min("open_min_time_spent").alias("open_min_time_spent"),
        *[
            F.max(name).alias(name)
            for name in ["open_max_time_spent", *_CLOSED, *_STORED]
        ],
    )

    location_window = Window.partitionBy("location_id").orderBy("open_written_at")
    preceding = location_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = location_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {name: F.max(name).over(unbounded) for name in _STORED}
    for open_col, closed_col in zip(_OPEN, _CLOSED):
        previous = F.last(
            F.when(has("open_max_time_spent"), F.col(open_col)), True
        ).over(preceding)
        columns[closed_col] = F.coalesce(
            previous, F.last(closed_col, True).over(location_window)
        )
    columns["is_latest"] = F.lead("open_written_at").over(location_window).isNull()
    return merged_df.withColumns(columns)
