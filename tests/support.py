"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.replay import stream_parquet
from footfall.sources.tables import SCHEMAS
from footfall.sources.topics import FolderTopic

BASE_TIME = datetime(2024, 3, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return `BASE_TIME` plus `seconds`. All test timestamps are naive datetimes in UTC."""
    return BASE_TIME + timedelta(seconds=seconds)


def checkin(location: str | None, seconds: float = 0, **others) -> dict:
    """Build a check-in row, defaulting to user 1 and equal event, send and arrival times."""
    timestamps = dict.fromkeys(
        ["check_in_time", "time_stamp", "arrived_at"], at(seconds)
    )
    return {
        "user_id": 1,
        "location_id": location,
        "time_spent": 10,
        **timestamps,
        **others,
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table. Missing IDs and offsets are sequential; other columns default to null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    numbered_rows = [
        {"checkin_id": n, "partition_no": 0, "msg_offset": n, "line_no": n + 1, **row}
        for n, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df_from_columns(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def message(payload: str | bytes | None, seconds: float = 0, **others) -> dict:
    encoded = payload.encode() if isinstance(payload, str) else payload
    return {"payload": encoded, "arrived_at": at(seconds), **others}


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class Inbox:
    """A streaming source directory, written one file at a time and read one file per micro-batch."""

    def __init__(self, base_dir: Path, table: str = "checkins"):
        self.folder = base_dir / "inbox"
        self.folder.mkdir()
        self.table = table
        self.topic = FolderTopic(str(self.folder))
        self._files = self._rows = 0

    def deliver(self, *batches: list[dict]) -> Inbox:
        for batch in batches:
            ids = range(self._rows, self._rows + len(batch))
            rows = [
                {"checkin_id": n, "msg_offset": n, **row} for n, row in zip(ids, batch)
            ]
            path = self.folder / f"{self._files:04}.parquet"
            pq.write_table(make_arrow_table(self.table, rows), path)
            os.utime(path, (0, 1_700_000_000 + self._files))
            self._files, self._rows = self._files + 1, ids.stop
        return self

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(
            spark, str(self.folder), SCHEMAS[self.table], files_per_batch=1
        )


def delete_last_commits(output_dir: str | Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(statement))


def collect_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = table.select(columns) if columns else table
    return _sort_rows(zip(*map(plain_values, selected.columns)))


def plain_values(column: pa.ChunkedArray) -> list:
    """Convert an Arrow column to a Python list, with timestamps as naive UTC datetimes."""
    is_timestamp = pa.types.is_timestamp(column.type)
    return (column.cast(pa.timestamp("us")) if is_timestamp else column).to_pylist()


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    actual_rows = (
        collect_sorted_tuples(actual)
        if isinstance(actual, DataFrame)
        else _sort_rows(actual)
    )
    expected_rows = (
        collect_sorted_tuples(expected)
        if isinstance(expected, pa.Table)
        else _sort_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_approx_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_estimates_within_tolerance(
    estimates: Mapping,
    exact_counts: Mapping,
    worst: float = 0.25,
    slack: int = 5,
    usual: float = 0.1,
) -> None:
    """Assert that estimated counts are close to the exact counts.

    Counts of one must be exact. Every estimate must be within relative error `worst` or
    absolute error `slack`, and at least 90% of counts above one within relative error `usual`.
    """
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - count), count) for key, count in exact_counts.items()
    ]
    assert min(estimates.values()) > 0
    assert all(error <= max(worst * count, slack) for error, count in errors)
    assert all(error == 0 for error, count in errors if count == 1)
    within_tolerance = [error <= usual * count for error, count in errors if count > 1]
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_file_scans(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Parquet scans executed during it."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_latest_execution_id()
    action()
    # A reused scan appears in several plans with the same metrics, so deduplicate by accumulator ID.
    return len(
        {
            node.metrics().head().accumulatorId()
            for execution_id in range(previous_id + 1, get_latest_execution_id() + 1)
            for node in as_list(status_store.planGraph(execution_id).allNodes())
            if node.name().startswith("Scan parquet")
        }
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [
            f"{value:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(rows, key=sort_key)


def _approx_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
