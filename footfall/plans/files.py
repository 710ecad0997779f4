"""Ingest export files into topics and tables, and dump topics as text."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import chain, load, publish
from footfall.plans import sql
from footfall.sources.files import read_lines
from footfall.sources.tables import table_path
from footfall.sources.topics import FolderTopic
from footfall.workspace import create_scratch_folder


def _read_checkin_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "checkin_file_lines"))


def _create_scratch_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(create_scratch_folder(spark, "topic").path)


def publish_file_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every line of the export files, including headers, and return the stored messages."""
    return publish.publish_lines(
        _read_checkin_lines(spark, data_dir), _create_scratch_topic(spark)
    )


PUBLISH_FILE_MESSAGES_SQL = (
    f"SELECT file_name, line_no, message FROM {sql.FILE_RECORDS}"
)


def publish_stamped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every line with the send time appended, and return the stored messages."""
    return publish.publish_stamped(
        _read_checkin_lines(spark, data_dir), _create_scratch_topic(spark)
    )


def publish_headerless_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all non-header lines, and return header, message and byte counts per file."""
    return publish.publish_without_headers(
        _read_checkin_lines(spark, data_dir), _create_scratch_topic(spark)
    )


PUBLISH_HEADERLESS_MESSAGES_SQL = f"""
SELECT file_name, count(*) FILTER (f[1] = 'user') AS header_lines,
       count(*) FILTER (f[1] <> 'user') AS messages,
       coalesce(sum(strlen(message)) FILTER (f[1] <> 'user'), 0)::BIGINT AS payload_bytes
FROM {sql.FILE_RECORDS} GROUP BY ALL
"""


def dump_topic_text(
    spark: SparkSession, data_dir: str, print_messages: bool = False
) -> DataFrame:
    """Dump the timestamped topic to text files or the console, and return the decoded messages."""
    messages = FolderTopic(table_path(data_dir, "stamped_messages")).read(spark)
    output_dir = (
        None
        if print_messages
        else f"{create_scratch_folder(spark, 'dump').path}/messages"
    )
    return publish.dump_messages(messages, output_dir)


DUMP_TOPIC_TEXT_SQL = f"""
SELECT partition_no, msg_offset, arrived_at, message, octet_length(payload) AS payload_bytes
FROM {sql.messages("stamped_messages")}
"""


def load_checkin_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into a typed table, quarantine invalid lines, and return the table."""
    return load.load_files(
        _read_checkin_lines(spark, data_dir), create_scratch_folder(spark, "load").path
    )


LOAD_CHECKIN_FILES_SQL = f"""
SELECT file_name, line_no, {sql.parse_integer("f[1]", padded=True)} AS user_id,
       {sql.parse_device_time("f[2]", require_millis=False)} AS check_in_time,
       {sql.number("f[3]")} AS latitude, {sql.number("f[4]")} AS longitude, f[5] AS location_id,
       {sql.parse_integer("f[6]", padded=True)} AS time_spent
FROM {sql.FILE_RECORDS} WHERE len(f) = 6 AND user_id IS NOT NULL AND time_spent IS NOT NULL
"""


def replay_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the export files through a topic into a windowed report; return location totals."""
    return chain.replay_to_totals(
        _read_checkin_lines(spark, data_dir), create_scratch_folder(spark, "chain").path
    )


def paced_replay_job(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 1),
    lines_per_second: float = 10.0,
) -> DataFrame:
    """Replay the export files in order at a fixed simulated rate, and report visits per window."""
    replay_clock = publish.ReplayClock(start, lines_per_second)
    return chain.replay_to_windows(
        _read_checkin_lines(spark, data_dir),
        create_scratch_folder(spark, "chain").path,
        replay_clock,
    )


PACED_REPLAY_JOB_SQL = f"""
WITH sent AS (
    SELECT string_split(message, ',') AS fields,
           TIMESTAMP '2024-03-01'
               + to_milliseconds(100 * (row_number() OVER (ORDER BY file_name, line_no) - 1))
               AS sent_at
    FROM {sql.FILE_RECORDS}
)
SELECT {sql.time_bucket("sent_at")} AS window_start, fields[5] AS location_id, count(*) AS num_visits,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       avg({sql.number("fields[6]")}) AS avg_time_spent
FROM sent WHERE len(fields) = 6 AND fields[1] <> 'user' AND fields[5] <> '0' GROUP BY ALL
"""
