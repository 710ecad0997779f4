"""Publish lines from export files to topics, and dump messages as readable text."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.checkins import HEADER_USER
from footfall.functions.clock import MICROS_PER_SECOND, read_send_time, send_time_text
from footfall.functions.text import (
    decode_utf8,
    join_fields,
    split_record,
    unquote_record,
)
from footfall.operators.ordered import with_position, with_previous
from footfall.operators.parsing import LINE_ID_COLUMNS, MESSAGE_ID_COLUMNS
from footfall.sinks.console import print_rows
from footfall.sources.topics import Topic
from footfall.workspace import pin


def publish_lines(lines: DataFrame, topic: Topic) -> DataFrame:
    """Publish each CSV line with its fields unquoted, and return each stored `message`."""
    message = unquote_record(F.col("line_text")).alias("message")
    published = topic.publish(lines.select(*LINE_ID_COLUMNS, message))
    return published.select(
        *LINE_ID_COLUMNS, F.col("payload").cast("string").alias("message")
    )


def fixed_rate_send_time(
    lines_per_second: float, start: Column | None = None, position_col: str = "line_no"
) -> Column:
    """Compute each line's send time at a fixed rate per file, from `start` (default: now)."""
    if lines_per_second <= 0:
        raise ValueError("lines_per_second must be positive")
    start_micros = F.unix_micros(F.current_timestamp() if start is None else start)
    return F.timestamp_micros(
        start_micros
        + F.floor((F.col(position_col) - 1) * (MICROS_PER_SECOND / lines_per_second))
    )


@dataclass(frozen=True)
class ReplayClock:
    """A fixed-rate clock shared by all files, which are sent sequentially in file name order.

    It only assigns timestamps and does not throttle publishing. A naive `start` is treated as UTC.
    """

    start: datetime
    lines_per_second: float

    def with_send_time(self, lines: DataFrame) -> DataFrame:
        start = F.lit(self.start.replace(tzinfo=self.start.tzinfo or UTC))
        send_time = fixed_rate_send_time(self.lines_per_second, start, "position")
        return with_position(lines, LINE_ID_COLUMNS).withColumn("send_time", send_time)


def publish_stamped(
    lines: DataFrame, topic: Topic, send_time: ReplayClock | Column | None = None
) -> DataFrame:
    """Publish each CSV line with its send time as the last field, and return the stored messages.

    `send_time` is a `ReplayClock`, a `fixed_rate_send_time` expression or a column of `lines`. It
    is rejected if any value is null or decreases within a file. By default the current timestamp is
    evaluated once, because per-row timestamps could be out of order across executors and would
    change on task retries.
    """
    if send_time is None:
        send_time = F.current_timestamp()
    elif isinstance(send_time, ReplayClock):
        lines = send_time.with_send_time(lines)
        send_time = F.col("send_time")
    else:
        _check_send_times(lines.select(*LINE_ID_COLUMNS, send_time.alias("sent")))
    fields = unquote_record(F.col("line_text")), send_time_text(send_time)
    published = topic.publish(
        lines.select(*LINE_ID_COLUMNS, join_fields(*fields).alias("message"))
    )
    message = F.col("payload").cast("string")
    timestamp_text = F.substring_index(message, ",", -1)
    return published.select(
        *LINE_ID_COLUMNS,
        F.left(message, F.length(message) - F.length(timestamp_text) - 1).alias("body"),
        read_send_time(timestamp_text).alias("time_stamp"),
        message.alias("message"),
    )


def _check_send_times(lines: DataFrame) -> None:
    # Materialize first: the lines are read several times, and a clock would advance between reads.
    lagged = with_previous(pin(lines), ["file_name"], ["line_no"])
    if line := lagged.filter("sent IS NULL OR sent < previous.sent").first():
        line_ref = f"line {line.line_no} of {line.file_name}"
        raise ValueError(f"the send time is missing or goes back at {line_ref}")


def publish_without_headers(lines: DataFrame, topic: Topic) -> DataFrame:
    """Publish all non-header CSV lines and return per-file counts based on the stored messages."""
    line = F.col("line_text")
    may_be_header = line.startswith(HEADER_USER) | line.startswith('"')
    is_header = may_be_header & (F.get(split_record(line), 0) == HEADER_USER)
    published = publish_lines(lines.filter(~is_header), topic)
    message_sizes = published.select(
        "file_name", F.octet_length("message").alias("bytes")
    )
    headers = lines.filter(is_header).select("file_name")
    return (
        message_sizes.unionByName(headers, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("bytes").isNull()).alias("header_lines"),
            F.count("bytes").alias("messages"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("payload_bytes"),
        )
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return each message as UTF-8 text (null if invalid) with its partition, offset and size."""
    return messages.select(
        *MESSAGE_ID_COLUMNS,
        "arrived_at",
        decode_utf8(F.col("payload")).alias("message"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
    )


def dump_messages(messages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write decoded messages as JSON lines to a new folder, or print them if none is given."""
    decoded = decode_messages(messages)
    formatted = decoded.withColumn("arrived_at", send_time_text("arrived_at"))
    if folder is None:
        print_rows(formatted.orderBy(*MESSAGE_ID_COLUMNS))
    else:
        formatted.write.json(folder)
    return decoded
