"""Repair and republish messages rejected by strict parsing.

Only unambiguous errors are repaired: padded integers, fractional dwell times, a decimal comma in
the latitude, hemisphere suffixes, and missing coordinates. Users, locations and dwell times are
never imputed, so a message missing any of them stays in quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import read_number
from footfall.functions.text import join_fields
from footfall.operators.parsing import (
    MESSAGE_ID_COLUMNS,
    PLAIN_FIELDS,
    validate_plain,
    split_messages,
)
from footfall.sinks.tables import Table
from footfall.sources.topics import Topic
from footfall.workspace import pin

# Matches `...,30,310734,104.649427,...`: a latitude split by a comma, then a well-formed longitude.
_DECIMAL_COMMA_PATTERN = r"\A([^,]*,[^,]*,-?\d{1,2}),(\d+,-?\d+\.\d+,)"
# Placeholders that producers send for a missing coordinate.
_MISSING_COORDINATE_VALUES = ["", "null", "n/a"]


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Return the repairable rows from `get_rejected_plain`, each with its `repaired` message."""
    normalized = F.regexp_replace("message", _DECIMAL_COMMA_PATTERN, "$1.$2")
    records = split_messages(rejected.withColumn("payload", normalized))
    repaired = join_fields(
        F.trim("user_id"),
        F.col("check_in_time"),
        _normalize_coordinate("latitude", "N", "S"),
        _normalize_coordinate("longitude", "E", "W"),
        F.col("location_id"),
        F.round(read_number(F.col("time_spent"))).try_cast("int"),
    )
    candidates = records.filter(F.col("field_count") == len(PLAIN_FIELDS)).select(
        *MESSAGE_ID_COLUMNS,
        F.col("reason").alias("refused_as"),
        "message",
        repaired.alias("payload"),
    )
    valid = validate_plain(candidates).filter(F.col("reason").isNull())
    return valid.select(*candidates.columns).withColumnRenamed("payload", "repaired")


def replay_repaired_messages(
    rejected: DataFrame, topic: Topic, ledger_path: str
) -> DataFrame:
    """Publish and return the output of `repair_messages`, skipping messages already replayed.

    The table at `ledger_path` tracks published messages. It is updated after publishing, so
    duplicates occur only if the job fails between the two steps. Each source partition is published
    as if it were one file.
    """
    ledger = Table(
        rejected.sparkSession, ledger_path, rejected.select(*MESSAGE_ID_COLUMNS).schema
    )
    repaired = pin(
        repair_messages(rejected.join(ledger.read(), MESSAGE_ID_COLUMNS, "left_anti"))
    )
    topic.publish(
        repaired.select(
            F.col("partition_no").cast("string").alias("file_name"),
            F.col("msg_offset").alias("line_no"),
            F.col("repaired").alias("message"),
        )
    )
    ledger.append(repaired)
    return repaired


def _normalize_coordinate(
    column: str, positive_suffix: str, negative_suffix: str
) -> Column:
    text = F.trim(column)
    stripped = F.regexp_replace(text, rf"(\d){positive_suffix}\z", "$1")
    signed = F.regexp_replace(stripped, rf"\A([\d.]+){negative_suffix}\z", "-$1")
    return F.when(text.isin(_MISSING_COORDINATE_VALUES), "NaN").otherwise(signed)
