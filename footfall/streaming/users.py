"""Per-user streaming aggregations that handle out-of-order check-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.checkins import has, has_required_fields
from footfall.functions.clock import HOUR, MICROS_PER_SECOND, floor_time, micros_between
from footfall.sinks.tables import KeyedTable, WriteVersion
from footfall.streaming.runner import OutputConfig, StreamJob
from footfall.workspace import pinned

_SESSION_KEY = ["user_id", "session_start"]
_SESSION_SCHEMA = (
    "user_id bigint, session_start timestamp, session_end timestamp, "
    "num_visits bigint, total_time_spent bigint"
)


def start_last_locations(checkins: DataFrame, output: OutputConfig) -> StreamJob:
    """Maintain the `last_locations` table of each user's latest check-in at a known location."""
    latest_checkin = F.max(
        F.struct("check_in_time", "checkin_id", "location_id", "time_spent")
    ).alias("at")
    latest_df = (
        checkins.filter(has_required_fields("check_in_time"))
        .groupBy("user_id")
        .agg(latest_checkin)
    )
    last_locations = latest_df.select(
        "user_id",
        "at.checkin_id",
        "at.location_id",
        "at.check_in_time",
        "at.time_spent",
    )
    return output.keep_current(last_locations, "last_locations", ["user_id"])


def start_sessions(
    checkins: DataFrame, output: OutputConfig, gap_seconds: int = 2 * HOUR
) -> StreamJob:
    """Sessionize each user's check-ins, splitting on inactivity longer than `gap_seconds`.

    Late rows are always accepted, so sessions are never final and Spark's session windows would
    rewrite all of them on every batch. Instead, each batch upserts only new or extended sessions
    into the `sessions` table and deletes the ones they supersede.
    """
    spark = checkins.sparkSession
    table = KeyedTable(spark, output.path("sessions"), _SESSION_SCHEMA, _SESSION_KEY)

    def write_batch(batch_df: DataFrame, version: WriteVersion) -> None:
        with pinned(
            spark, _aggregate_partial_sessions(batch_df, gap_seconds)
        ) as new_df:
            stored_df = table.read(matching=new_df.select("user_id"))
            stored_df = stored_df.withColumn("stored_as", F.col("session_start"))
            merged_df = _merge_sessions(
                stored_df.unionByName(new_df, allowMissingColumns=True), gap_seconds
            )
            # Upsert each merged session by its start time, and delete the old keys it supersedes.
            session_starts = F.explode(F.array_union(F.array("start"), "stored_as"))
            changes = merged_df.filter("has_grown").withColumn(
                "session_start", session_starts
            )
            table.upsert(
                changes, version, delete=F.col("session_start") != F.col("start")
            )

    valid_df = checkins.filter(has("user_id", "check_in_time"))
    events = valid_df.select("user_id", "check_in_time", "time_spent")
    return StreamJob(
        [output.each_batch(events, "sessions", write_batch, "append")], table.read
    )


def _aggregate_partial_sessions(checkins: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate check-ins to one partial session per user and `gap_seconds` time bucket.

    A bucket is too short to contain a session break. The number of rows per user is then bounded
    by the time range, however active the user is.
    """
    buckets = checkins.groupBy(
        "user_id", floor_time("check_in_time", gap_seconds).alias("period")
    )
    return buckets.agg(
        F.min("check_in_time").alias("session_start"),
        F.max("check_in_time").alias("session_end"),
        F.count("*").alias("num_visits"),
        F.sum("time_spent").alias("total_time_spent"),
    )


def _merge_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most `gap_seconds` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        micros_between(previous_end, "session_start") > gap_seconds * MICROS_PER_SECOND
    )
    return (
        partial_sessions.withColumn("opens", is_new_session)
        .withColumn("outing", F.count_if("opens").over(user_window))
        .groupBy("user_id", "outing")
        .agg(
            F.min("session_start").alias("start"),
            F.max("session_end").alias("session_end"),
            F.sum("num_visits").alias("num_visits"),
            F.sum("total_time_spent").alias("total_time_spent"),
            F.collect_list("stored_as").alias("stored_as"),
            F.bool_or(~has("stored_as")).alias("has_grown"),
        )
    )
