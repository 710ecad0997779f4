"""Load check-ins into typed tables and merge corrections incrementally."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.checkins import has
from footfall.functions.clock import DAY, utc_date
from footfall.operators.parsing import LINE_ID_COLUMNS, PLAIN_FIELDS, parse_file_lines
from footfall.operators.skew import look_up
from footfall.operators.spans import build_date_range_filter
from footfall.session import run_concurrently
from footfall.sinks.tables import KeyedTable, Table
from footfall.workspace import on_local_disks, pin

CHECKIN_KEY = ["user_id", "check_in_time", "location_id"]
_VERSION_COLUMNS = ["checkin_id", "time_spent", "time_stamp"]


def load_files(lines: DataFrame, folder: str) -> DataFrame:
    """Load valid CSV lines into `checkins` and rejected ones into `quarantine`; return `checkins`.

    Only lines missing from both tables are appended, so files can be reloaded, in parts and in any
    order. If a previously loaded line has changed, the entire load fails with a `ValueError`.
    """
    spark = lines.sparkSession
    records = parse_file_lines(lines)
    valid = records.filter(F.col("reason").isNull()).select(
        *LINE_ID_COLUMNS, *PLAIN_FIELDS
    )
    rejected = records.filter(has("reason")).select(
        *LINE_ID_COLUMNS, "reason", "line_text"
    )
    checkins = Table(spark, f"{folder}/checkins", valid.schema)
    quarantine = Table(spark, f"{folder}/quarantine", rejected.schema)
    if not (checkins.is_new() and quarantine.is_new()):
        file_names = pin(lines.select("file_name").distinct())
        stored_hashes = _hash_line_contents(checkins.read(), quarantine.read())
        existing = pin(look_up(stored_hashes, file_names, ["file_name"], "left_semi"))
        _validate_lines_unchanged(existing, _hash_line_contents(valid, rejected))
        valid, rejected = (
            df.join(existing, LINE_ID_COLUMNS, "left_anti") for df in (valid, rejected)
        )
    run_concurrently(
        spark, lambda: checkins.append(valid), lambda: quarantine.append(rejected)
    )
    return checkins.read()


def _hash_line_contents(valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return each line's ID columns and a hash of its stored content."""
    fields_json = F.to_json(F.struct(*PLAIN_FIELDS), {"timeZone": "UTC"})
    valid_contents = valid.select(*LINE_ID_COLUMNS, fields_json.alias("content"))
    all_contents = valid_contents.union(rejected.select(*LINE_ID_COLUMNS, "line_text"))
    return all_contents.withColumn("content", F.xxhash64("content"))


def _validate_lines_unchanged(existing: DataFrame, incoming: DataFrame) -> None:
    joined = incoming.join(
        existing.withColumnRenamed("content", "held"), LINE_ID_COLUMNS
    )
    if line := joined.filter(F.col("content") != F.col("held")).first():
        raise ValueError(
            f"line {line.line_no} of {line.file_name} has changed since it was loaded"
        )


def merge_corrections(loads: Iterable[DataFrame], folder: str) -> DataFrame:
    """Upsert one or more loads into the `current` table, one row per check-in, and return it.

    Check-ins are keyed by user, time and location. The version with the latest send time is kept,
    with ties broken by the highest ID. The `versions` table stores the history, partitioned by
    date, so loads can overlap, repeat or arrive out of order. Rows with an incomplete key go to
    `quarantine`.
    """
    tables = [_merge_load(load, folder) for load in loads]
    if not tables:
        raise ValueError("there must be at least one load")
    return tables[-1].read()


def _merge_load(load: DataFrame, folder: str) -> KeyedTable:
    spark = load.sparkSession
    incoming = load.filter(has(*CHECKIN_KEY)).select(*CHECKIN_KEY, *_VERSION_COLUMNS)
    history_columns = [
        *incoming.columns,
        utc_date("check_in_time").alias("check_in_date"),
    ]
    schema = incoming.select(history_columns).schema
    versions = Table(spark, f"{folder}/versions", schema, partition_by="check_in_date")
    quarantine = KeyedTable(spark, f"{folder}/quarantine", load.schema, ["checkin_id"])

    # Keep the full set of columns only for rows that will be quarantined.
    rejected_row = F.when(~has(*CHECKIN_KEY), F.struct("*")).alias("refused")
    existing = _read_existing_versions(versions, incoming).withColumn(
        "offered", F.lit(False)
    )
    # Union and aggregate instead of joining, to handle skew from frequently resent check-ins.
    deduplicated = (
        load.select(*incoming.columns, rejected_row, F.lit(True).alias("offered"))
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*incoming.columns, "refused")
        .agg(F.bool_or("offered").alias("offered"))
    )
    with on_local_disks(deduplicated) as persisted:
        valid = persisted.filter(has(*CHECKIN_KEY))
        updates = _get_latest_for_incoming_keys(valid)
        current = KeyedTable(spark, f"{folder}/current", updates.schema, CHECKIN_KEY)
        # Run one write first to materialize the rows; otherwise all three would compute them.
        quarantine.upsert(
            persisted.filter(has("refused")).select("refused.*").hint("rebalance")
        )
        run_concurrently(
            spark,
            lambda: current.upsert(updates),
            lambda: versions.append(valid.filter("offered").select(history_columns)),
        )
    return current


def _get_latest_for_incoming_keys(versions: DataFrame) -> DataFrame:
    """Return the latest version and version count per incoming key from deduplicated `versions`."""
    return (
        versions.groupBy(*CHECKIN_KEY)
        .agg(
            F.max(F.struct("time_stamp", "checkin_id", "time_spent")).alias("latest"),
            F.count("*").alias("versions"),
            F.bool_or("offered").alias("offered"),
        )
        .filter("offered")
        .select(
            *CHECKIN_KEY, *[f"latest.{name}" for name in _VERSION_COLUMNS], "versions"
        )
    )


def _read_existing_versions(versions: Table, load: DataFrame) -> DataFrame:
    """Read the stored versions of a load's check-ins, pruning partitions to the load's dates."""
    stored = versions.read()
    if not versions.is_new():
        midnight = F.timestamp_seconds(F.unix_date("check_in_date").cast("long") * DAY)
        date_filter = build_date_range_filter(
            load.select(F.col("check_in_time").alias("day")), "day"
        )
        stored = stored.withColumn("day", midnight).filter(date_filter)
        stored = stored.join(
            load.select(*CHECKIN_KEY).distinct(), CHECKIN_KEY, "left_semi"
        )
    return stored.select(*CHECKIN_KEY, *_VERSION_COLUMNS)
