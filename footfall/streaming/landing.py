"""Streaming jobs that write rows to storage without aggregating them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.checkins import has, has_required_fields
from footfall.functions.clock import add_seconds, floor_time, utc_date
from footfall.jobs.publish import decode_messages
from footfall.operators.parsing import (
    MESSAGE_ID_COLUMNS,
    STAMPED_FIELDS,
    parse_for_archive,
)
from footfall.operators.skew import look_up
from footfall.operators.windows import BY_SEND_TIME, Windows
from footfall.reports.windowed import TRIGGER_SECONDS
from footfall.session import run_concurrently
from footfall.sinks.console import print_rows
from footfall.sinks.tables import Table, WriteVersion
from footfall.sources.tables import MESSAGE_SCHEMA
from footfall.sources.topics import Topic
from footfall.streaming.pacing import follow
from footfall.streaming.runner import OutputConfig, StreamJob
from footfall.workspace import pinned


def start_archive(
    spark: SparkSession,
    topic: Topic,
    output: OutputConfig,
    max_per_trigger: int | None = None,
) -> StreamJob:
    """Parse timestamped messages into the `archive` directory, partitioned by `send_date`.

    The archive includes every check-in column, so any report can read it; `checkin_id` is a hash
    of the message's position in the topic. Invalid messages go to `quarantine` with their raw
    payload and rejection reason. The job's `read` returns both, labeled by `destination`.
    """
    return follow(spark, topic, output, max_per_trigger, _archive)


def _archive(messages: DataFrame, output: OutputConfig) -> StreamJob:
    records = parse_for_archive(messages)
    valid_df = records.filter(~has("reason")).select(
        *MESSAGE_ID_COLUMNS,
        F.xxhash64(*MESSAGE_ID_COLUMNS).alias("checkin_id"),
        *STAMPED_FIELDS,
        "arrived_at",
        utc_date("time_stamp").alias("send_date"),
    )
    invalid_df = records.filter(has("reason")).select(
        *MESSAGE_ID_COLUMNS, "arrived_at", "payload", "reason"
    )
    archive_job = output.append_files(valid_df, "archive", partition_by=["send_date"])
    quarantine_job = output.append_files(invalid_df, "quarantine")

    def read() -> DataFrame:
        archived_df = archive_job.read().withColumn("destination", F.lit("archive"))
        quarantined_df = quarantine_job.read().withColumn(
            "destination", F.lit("quarantine")
        )
        return archived_df.unionByName(quarantined_df, allowMissingColumns=True)

    return StreamJob([*archive_job.queries, *quarantine_job.queries], read)


def start_copy(
    spark: SparkSession,
    topic: Topic,
    output: OutputConfig,
    max_per_trigger: int | None = None,
) -> StreamJob:
    """Copy a topic to the `messages` table exactly once, with the batch ID as `trigger_no`."""
    table = Table(
        spark, output.path("messages"), f"{MESSAGE_SCHEMA}, trigger_no bigint"
    )

    def write_batch(batch_df: DataFrame, version: WriteVersion) -> None:
        table.append(batch_df.withColumn("trigger_no", F.lit(version.number)), version)

    def start_job(messages: DataFrame, job_output: OutputConfig) -> StreamJob:
        return StreamJob(
            [job_output.each_batch(messages, "messages", write_batch, "append")],
            table.read,
        )

    return follow(spark, topic, output, max_per_trigger, start_job)


def start_console_sink(
    spark: SparkSession, topic: Topic, output: OutputConfig
) -> StreamingQuery:
    """Stream a topic's decoded messages to the console, starting from the earliest offset."""
    decoded_df = decode_messages(topic.stream(spark))
    return output.each_batch(
        decoded_df,
        "printed",
        lambda df, _: print_rows(df.orderBy(*MESSAGE_ID_COLUMNS)),
        "append",
    )


def start_late_row_split(
    checkins: DataFrame,
    output: OutputConfig,
    allowed_delay_seconds: int = 10,
    windows: Windows = BY_SEND_TIME,
    tick_seconds: int = TRIGGER_SECONDS,
) -> StreamJob:
    """Append rows whose window has closed to the `late_rows` table and the rest to `on_time_rows`.

    The stream must be ordered by arrival time. The watermark advances once per `tick_seconds` of
    arrival time, to the maximum send time of all earlier ticks minus the allowed delay. Unlike
    Spark's built-in watermark, which silently drops late rows, it is therefore independent of
    batch boundaries. The job's `read` returns the late rows.
    """
    spark = checkins.sparkSession
    valid_df = checkins.filter(has_required_fields(windows.clock)).withColumn(
        "window_start", windows.start()
    )
    with_watermark = valid_df.withColumn("watermark", F.lit(None).cast("timestamp"))
    late_table = Table(spark, output.path("late_rows"), with_watermark.schema)
    on_time_table = Table(spark, output.path("on_time_rows"), valid_df.schema)
    progress_table = Table(
        spark, output.path("progress"), "tick timestamp, latest timestamp"
    )

    def write_batch(batch_df: DataFrame, version: WriteVersion) -> None:
        with_tick = batch_df.withColumn("tick", floor_time("arrived_at", tick_seconds))
        event_times = with_tick.select(
            "tick", F.col(windows.clock).alias("latest")
        ).union(progress_table.read())
        with pinned(
            spark, _compute_watermarks_by_tick(event_times, allowed_delay_seconds)
        ) as watermarks:
            joined_df = look_up(with_tick, watermarks, ["tick"])
            is_late = (windows.end() <= F.col("watermark")).eqNullSafe(True)
            run_concurrently(
                spark,
                lambda: late_table.append(joined_df.filter(is_late), version),
                lambda: on_time_table.append(joined_df.filter(~is_late), version),
            )
            # Write progress last so that a retried batch gets the same watermarks. Keep the last
            # two ticks: the next batch may continue the final one and need its predecessor too.
            progress_table.replace(watermarks.filter("is_recent"), version)

    return StreamJob(
        [output.each_batch(valid_df, "late_rows", write_batch, "append")],
        late_table.read,
    )


def _compute_watermarks_by_tick(
    event_times: DataFrame, allowed_delay_seconds: int
) -> DataFrame:
    """Return each tick's running maximum send time (`latest`) and the `watermark` for its rows."""
    ticks = event_times.groupBy("tick").agg(F.max("latest").alias("own_latest"))
    # The batch is reduced to one row per tick, so an unpartitioned window is cheap.
    tick_window = Window.orderBy("tick")
    previous_max = F.max("own_latest").over(
        tick_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return ticks.select(
        "tick",
        F.greatest("own_latest", previous_max).alias("latest"),
        add_seconds(previous_max, -allowed_delay_seconds).alias("watermark"),
        F.lead("tick", 2).over(tick_window).isNull().alias("is_recent"),
    )
