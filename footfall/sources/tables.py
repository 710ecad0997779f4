"""Schemas and readers for the Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = (
    "partition_no bigint, msg_offset bigint, arrived_at timestamp, payload binary"
)
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
CHECKIN_SCHEMA = (
    "checkin_id bigint, user_id bigint, check_in_time timestamp, latitude double, "
    "longitude double, location_id string, time_spent int, time_stamp timestamp, "
    "arrived_at timestamp"
)

SCHEMAS = {
    "checkins": CHECKIN_SCHEMA,
    "plain_messages": MESSAGE_SCHEMA,
    "stamped_messages": MESSAGE_SCHEMA,
    "checkin_file_lines": LINE_SCHEMA,
    "stored_min_max": (
        "location_id string, max_time_spent int, min_time_spent int, written_at timestamp"
    ),
    "stored_user_counts": "user_location string, counts int, written_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkins")
