"""Parse raw messages and file lines into typed check-ins, in batch or streaming queries.

A plain message is `user,check_in_time,latitude,longitude,location_id,time_spent`; a stamped one
adds the sender's `time_stamp`. Quoting is supported in export file lines but not in messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.checkins import (
    HEADER_USER,
    UNKNOWN_LOCATION,
    has_known_location,
)
from footfall.functions.clock import read_device_time, read_send_time
from footfall.functions.numbers import is_number, read_integer, read_number
from footfall.functions.text import decode_utf8, split_message, split_record
from footfall.operators.columns import with_pushdown_barrier

PLAIN_FIELDS = [
    "user_id",
    "check_in_time",
    "latitude",
    "longitude",
    "location_id",
    "time_spent",
]
STAMPED_FIELDS = [*PLAIN_FIELDS, "time_stamp"]
MESSAGE_ID_COLUMNS = ["partition_no", "msg_offset"]
LINE_ID_COLUMNS = ["file_name", "line_no"]


def _with_fields(df: DataFrame, fields: Column, names: list[str]) -> DataFrame:
    field_cols = {name: F.get("fields", index) for index, name in enumerate(names)}
    split_df = with_pushdown_barrier(df, "fields", fields)
    return split_df.withColumns(
        {**field_cols, "field_count": F.array_size("fields")}
    ).drop("fields")


def split_messages(messages: DataFrame) -> DataFrame:
    """Add the seven fields as strings (null if missing) and `field_count`.

    The count is null if the payload is not valid UTF-8, and 8 if it has more than seven fields.
    """
    fields = split_message(decode_utf8(F.col("payload")), len(STAMPED_FIELDS))
    return _with_fields(messages, fields, STAMPED_FIELDS)


def validate_plain(messages: DataFrame) -> DataFrame:
    """Split messages and add `reason`, the first failed validation check, or null if valid."""
    user_id = F.col("user_id")
    field_count = F.col("field_count")
    reason = (
        F.when(field_count.isNull(), "undecodable")
        .when(field_count < len(PLAIN_FIELDS), "too_few_fields")
        .when(user_id == HEADER_USER, "header")
        .when(read_integer(user_id).isNull(), "bad_user")
        .when(
            ~(is_number(F.col("latitude")) & is_number(F.col("longitude"))),
            "bad_coordinates",
        )
        .when(read_integer(F.col("time_spent")).isNull(), "bad_time_spent")
    )
    return with_pushdown_barrier(split_messages(messages), "reason", reason)


def parse_plain(messages: DataFrame, stop_on_malformed: bool = False) -> DataFrame:
    """Strictly parse six-field records. `check_in_time` stays a string; ranges are not checked.

    Malformed messages are dropped (see `get_rejected_plain`). With `stop_on_malformed`, they fail
    the query instead, reporting their partition, offset and reason.
    """
    is_valid = F.col("reason").isNull()
    if stop_on_malformed:
        error_message = F.format_string(
            "malformed message at partition %s, offset %s: %s",
            *MESSAGE_ID_COLUMNS,
            "reason",
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    types = {
        "user_id": "int",
        "latitude": "double",
        "longitude": "double",
        "time_spent": "int",
    }
    typed_cols = [
        F.col(name).try_cast(types.get(name, "string")).alias(name)
        for name in PLAIN_FIELDS
    ]
    return (
        validate_plain(messages)
        .filter(is_valid)
        .select(*MESSAGE_ID_COLUMNS, "arrived_at", *typed_cols)
    )


def get_rejected_plain(messages: DataFrame) -> DataFrame:
    """Return the messages that `parse_plain` rejects, with `reason`, text and raw payload."""
    message = decode_utf8(F.col("payload")).alias("message")
    rejected = validate_plain(messages).filter(F.col("reason").isNotNull())
    return rejected.select(
        *MESSAGE_ID_COLUMNS, "arrived_at", "payload", "reason", message
    )


def parse_stamped(messages: DataFrame) -> DataFrame:
    """Leniently parse seven-field records, dropping headers and unknown locations.

    `user_id` stays a string and other unparseable fields become null, so no input fails the query.
    The output also includes `time_spent_text`, the raw dwell time, and `field_count`.
    """
    filtered = split_messages(messages).filter(
        (F.col("user_id") != HEADER_USER) & has_known_location()
    )
    return with_pushdown_barrier(
        filtered, "time_stamp", read_send_time(F.col("time_stamp"))
    ).select(
        *MESSAGE_ID_COLUMNS,
        "user_id",
        read_device_time(F.col("check_in_time")).alias("check_in_time"),
        read_number(F.col("latitude")).alias("latitude"),
        read_number(F.col("longitude")).alias("longitude"),
        "location_id",
        read_number(F.col("time_spent")).alias("time_spent"),
        "time_stamp",
        F.col("time_spent").alias("time_spent_text"),
        "field_count",
    )


def classify_stamped(messages: DataFrame) -> DataFrame:
    """Add the `outcome` of lenient parsing: the first failed check, or `complete`."""
    location = F.col("location_id")
    return split_messages(messages).withColumn(
        "outcome",
        F.when(F.col("field_count").isNull(), "undecodable")
        .when(F.col("user_id") == HEADER_USER, "header")
        .when(location.isNull(), "no_location")
        .when(location == UNKNOWN_LOCATION, "unknown_location")
        .when(read_send_time(F.col("time_stamp")).isNull(), "no_time_stamp")
        .when(~is_number(F.col("time_spent")), "no_dwell")
        .otherwise("complete"),
    )


def _typed_for_storage() -> dict[str, Column]:
    return {
        "user_id": read_integer(F.col("user_id"), padded=True),
        "check_in_time": read_device_time(F.col("check_in_time"), require_millis=False),
        "latitude": read_number(F.col("latitude")),
        "longitude": read_number(F.col("longitude")),
        "time_spent": read_integer(F.col("time_spent"), padded=True),
    }


def parse_for_archive(messages: DataFrame) -> DataFrame:
    """Parse messages into typed seven-field records with a rejection `reason` (null if valid).

    Headers and unknown locations are dropped. A valid record needs a user ID, a dwell time and a
    send time.
    """
    is_header = F.col("user_id").eqNullSafe(HEADER_USER)
    is_unknown_location = F.col("location_id").eqNullSafe(UNKNOWN_LOCATION)
    filtered = split_messages(messages).filter(~is_header & ~is_unknown_location)
    timestamped = with_pushdown_barrier(
        filtered, "time_stamp", read_send_time(F.col("time_stamp"))
    )
    return timestamped.withColumns(_typed_for_storage()).withColumn(
        "reason",
        F.when(F.col("field_count").isNull(), "undecodable")
        .when(F.col("user_id").isNull(), "bad_user")
        .when(F.col("time_spent").isNull(), "bad_time_spent")
        .when(F.col("time_stamp").isNull(), "bad_time_stamp"),
    )


def parse_file_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into typed six-field records with a rejection `reason` (null if valid).

    Empty lines and headers are skipped. A valid record needs exactly six fields, a user ID and a
    dwell time.
    """
    line = F.col("line_text")
    records = _with_fields(lines.filter(line != ""), split_record(line), PLAIN_FIELDS)
    typed = records.filter(F.col("user_id") != HEADER_USER).withColumns(
        _typed_for_storage()
    )
    return typed.withColumn(
        "reason",
        F.when(F.col("field_count") != len(PLAIN_FIELDS), "wrong_field_count")
        .when(F.col("user_id").isNull(), "bad_user")
        .when(F.col("time_spent").isNull(), "bad_time_spent"),
    )
