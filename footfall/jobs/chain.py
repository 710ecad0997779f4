"""End-to-end pipelines from export files to reports, used to verify that no records are lost."""

from __future__ import annotations

from dataclasses import replace
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.filesystem import FileSystem
from footfall.jobs.publish import ReplayClock, fixed_rate_send_time, publish_stamped
from footfall.operators.parsing import LINE_ID_COLUMNS, STAMPED_FIELDS, parse_stamped
from footfall.operators.windows import BY_SEND_TIME, WINDOW_LOCATION_KEYS, Windows
from footfall.reports.partials import dwell_partials, mean_of_partials, merge_partials
from footfall.sources.replay import BATCHES, stream_in_batches
from footfall.sources.tables import MESSAGE_SCHEMA
from footfall.sources.topics import FolderTopic, Topic
from footfall.streaming.runner import OutputConfig

LINES_PER_SECOND = 100.0


def replay_to_totals(
    lines: DataFrame,
    folder: str,
    topic: Topic | None = None,
    windows: Windows = BY_SEND_TIME,
    lines_per_second: float = LINES_PER_SECOND,
) -> DataFrame:
    """Publish CSV lines, stream them into the `windows` table, and return totals per location.

    Send timestamps advance as if each file were sent at `lines_per_second`. `topic` defaults to a
    `FolderTopic` under `folder`. Only messages with exactly seven fields are counted, since
    otherwise the seventh field is not the appended timestamp.
    """
    output = OutputConfig(folder)
    topic = topic or FolderTopic(output.path("topic"))
    publish_stamped(lines, topic, fixed_rate_send_time(lines_per_second))

    records = _parse_complete_records(topic.stream(lines.sparkSession))
    partials = windows.aggregate(records, ["location_id"], *dwell_partials())
    report = partials.withColumn("avg_time_spent", mean_of_partials())
    stored_report = output.keep_current(report, "windows", WINDOW_LOCATION_KEYS).wait()

    totals = stored_report.groupBy("location_id").agg(
        *merge_partials(), F.count("*").alias("windows")
    )
    return totals.select(
        "location_id",
        F.col("visits").alias("num_visits"),
        mean_of_partials().alias("avg_time_spent"),
        "min_time_spent",
        "max_time_spent",
        "windows",
    )


def replay_to_windows(
    lines: DataFrame,
    folder: str,
    send_time: ReplayClock | Column,
    topic: Topic | None = None,
    windows: Windows = BY_SEND_TIME,
    batches: int = BATCHES,
) -> DataFrame:
    """Publish CSV lines with `send_time`, stream them into the `windows` table, and return it.

    The table has `num_visits`, `first_sent`, `last_sent` and `avg_time_spent` per window and
    location, using the same message filter as `replay_to_totals`. The caller supplies the send
    times, so replays are deterministic. `topic` defaults to a `FolderTopic` under `folder` and is
    read in at least `batches` micro-batches. Publishing is skipped if a previous run on `folder`
    finished publishing the same lines with the same `send_time`, so an interrupted job can be
    retried.
    """
    spark = lines.sparkSession
    output = OutputConfig(folder)
    clock = F.lit(repr(send_time)) if isinstance(send_time, ReplayClock) else send_time
    checksum_expr = F.hex(F.bit_xor(F.xxhash64(*LINE_ID_COLUMNS, "line_text", clock)))
    line_count, checksum = lines.agg(F.count("*"), checksum_expr).first()
    batch_size = max(ceil(line_count / batches), 1)

    topic = topic or FolderTopic(output.path("topic"))
    is_folder_topic = isinstance(topic, FolderTopic)
    if is_folder_topic:
        topic = replace(topic, messages_per_file=topic.messages_per_file or batch_size)
    fs = FileSystem(spark, folder)
    marker_path = output.path(f"published/{line_count}-{checksum}")
    if not fs.exists(marker_path):
        publish_stamped(lines, topic, send_time)
        fs.create_text(marker_path, "")

    if is_folder_topic:
        messages = stream_in_batches(spark, topic.path, MESSAGE_SCHEMA, batches)
    else:
        messages = topic.stream(spark, batch_size)
    report = windows.aggregate(
        _parse_complete_records(messages),
        ["location_id"],
        F.count("*").alias("num_visits"),
        F.min("time_stamp").alias("first_sent"),
        F.max("time_stamp").alias("last_sent"),
        F.avg("time_spent").alias("avg_time_spent"),
    )
    return output.keep_current(
        report.drop("window_end"), "windows", WINDOW_LOCATION_KEYS
    ).wait()


def _parse_complete_records(messages: DataFrame) -> DataFrame:
    return parse_stamped(messages).filter(F.col("field_count") == len(STAMPED_FIELDS))
