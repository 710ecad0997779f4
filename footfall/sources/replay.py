"""Replay stored data as a stream, for backfills and testing streaming jobs on historical data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.filesystem import FileSystem
from footfall.session import task_count
from footfall.sources.tables import CHECKIN_SCHEMA, SCHEMAS, read_table, table_path
from footfall.workspace import create_scratch_folder

BATCHES = 3
ALL_FILES = (1 << 31) - 1
_SMALLEST_USEFUL_FILE = 25_000
_BATCH_BYTES_PER_TASK = 512 << 20


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file or a folder of them, oldest first.

    Without `files_per_batch`, micro-batch size is capped based on the session's task count, so
    progress through a large backlog is checkpointed incrementally.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", _BATCH_BYTES_PER_TASK * task_count(spark)
        )
    if FileSystem(spark, path).is_file(path):
        # The file source only accepts folders and globs, so match the single file with a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return reader.parquet(path)


def stream_checkins(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder of typed check-ins, such as the archive. The folder may start out empty."""
    # Declare the partition column up front: the stream fails if one appears after it has started.
    schema = f"{CHECKIN_SCHEMA}, send_date date"
    return stream_parquet(spark, path, schema, files_per_batch).drop("send_date")


def get_batch_count(spark: SparkSession, path: str, least: int = BATCHES) -> int:
    """Return the batch count that keeps `path` within the per-task byte limit (minimum `least`)."""
    total_bytes = FileSystem(spark, path).bytes_in(path)
    return max(least, ceil(total_bytes / (_BATCH_BYTES_PER_TASK * task_count(spark))))


def stream_in_batches(
    spark: SparkSession, path: str, schema: StructType | str, batches: int = BATCHES
) -> DataFrame:
    """Stream the files at `path` in at least `batches` micro-batches, given enough files."""
    if get_batch_count(spark, path, batches) > batches:
        return stream_parquet(spark, path, schema)
    num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return stream_parquet(spark, path, schema, max(num_files // batches, 1))


@contextmanager
def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str],
    batches: int = BATCHES,
) -> Iterator[DataFrame]:
    """Yield a table's `columns` as an unordered stream of roughly `batches` micro-batches.

    Large tables use more batches to stay within the per-batch byte limit. A table with enough
    files is streamed in place; otherwise it is first copied to a scratch folder.
    """
    df = read_table(spark, data_dir, name).select(*columns)
    path = table_path(data_dir, name)
    if len(df.inputFiles()) >= batches:
        yield stream_in_batches(spark, path, SCHEMAS[name], batches).select(*columns)
        return
    batches = get_batch_count(spark, path, batches)
    batch_rows = max(ceil(df.count() / batches), 1)
    with create_scratch_folder(spark, "replay") as folder:
        rows_per_file = ceil(batch_rows / _get_files_per_batch(spark, batch_rows))
        df.write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(
            folder
        )
        num_files = len(FileSystem(spark, folder).names_in(folder))
        yield stream_parquet(spark, folder, df.schema, ceil(num_files / batches))


def split_by_arrival(rows: DataFrame, num_splits: int = 2) -> list[DataFrame]:
    """Split `rows` into DataFrames covering equal `arrived_at` ranges, earliest first."""
    arrival_micros = F.unix_micros("arrived_at")
    min_ts, max_ts = rows.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    if min_ts is None:
        return [rows] * num_splits
    bounds = [
        min_ts + (max_ts + 1 - min_ts) * i // num_splits for i in range(num_splits + 1)
    ]
    bound_cols = [F.timestamp_micros(F.lit(bound)) for bound in bounds]
    return [
        rows.filter((F.col("arrived_at") >= start) & (F.col("arrived_at") < end))
        for start, end in zip(bound_cols, bound_cols[1:])
    ]


def _get_files_per_batch(spark: SparkSession, batch_rows: int) -> int:
    return max(1, min(task_count(spark), batch_rows // _SMALLEST_USEFUL_FILE))
