"""Rate limiting and ordered replay for streaming jobs.

Spark's file source reads whole files in no guaranteed order. Rows are therefore staged as numbered
slices, and each slice is moved into the job's inbox directory once the previous one is committed.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.filesystem import FileSystem
from footfall.operators.ordered import with_position
from footfall.session import default_settings
from footfall.sinks.tables import WriteVersion
from footfall.sources.replay import ALL_FILES, BATCHES, stream_parquet
from footfall.sources.tables import MESSAGE_SCHEMA
from footfall.sources.topics import KafkaTopic, Topic
from footfall.streaming.runner import POLL_SECONDS, OutputConfig, StreamJob
from footfall.workspace import create_scratch_folder

JobStarter = Callable[[DataFrame, OutputConfig], StreamJob]

# Report triggers with no input in the query's progress immediately.
_REPORT_IDLE_TRIGGERS = {"spark.sql.streaming.noDataProgressEventInterval": "0"}
_QUANTILES_PER_SLICE = 32


def follow(
    spark: SparkSession,
    topic: Topic,
    output: OutputConfig,
    max_per_trigger: int | None,
    start: JobStarter,
) -> StreamJob:
    """Start a job on a topic from the earliest offset, or resume it from its checkpoint.

    Kafka enforces `max_per_trigger` natively. For a file-based topic, an extra query reads new
    messages and forwards them in offset order. The job's checkpoint then tracks slices rather than
    the topic, so it cannot be restarted with the rate limit added or removed.
    """
    if max_per_trigger is not None and max_per_trigger < 1:
        raise ValueError("max_per_trigger must be at least 1")
    if isinstance(topic, KafkaTopic):
        return start(topic.stream(spark, max_per_trigger), output)

    reader_path = output.path("reader")
    read_mode = "direct" if max_per_trigger is None else "sliced"
    fs = FileSystem(spark, reader_path)
    if set(fs.names_in(reader_path)) - {read_mode}:
        raise ValueError(
            f"cannot add or remove the rate limit of the job in {output.folder}"
        )
    fs.make_folder(f"{reader_path}/{read_mode}")
    if max_per_trigger is None:
        return start(topic.stream(spark), output)

    replay_driver = _ReplayDriver(
        spark, f"{reader_path}/{read_mode}", MESSAGE_SCHEMA, output, start
    )

    def relay_batch(batch_df: DataFrame, version: WriteVersion) -> None:
        replay_driver.deliver(
            _slice_by_offset(batch_df, max_per_trigger), version.number
        )

    # Files may not be in offset order, so slice all available files together.
    messages = stream_parquet(spark, topic.path, MESSAGE_SCHEMA, ALL_FILES)
    return replace(
        replay_driver.job,
        feeder=output.each_batch(messages, "relay", relay_batch, "append"),
    )


def replay_in_order(
    df: DataFrame,
    order_col: str,
    output: OutputConfig,
    start: JobStarter,
    num_batches: int = BATCHES,
) -> DataFrame:
    """Replay `df` through a job in roughly equal batches by ascending `order_col`; return the result.

    `order_col` must be a non-null timestamp or integer column. Rows are not sorted or shuffled.
    """
    with create_scratch_folder(df.sparkSession, "replay") as folder:
        replay_driver = _ReplayDriver(df.sparkSession, folder, df.schema, output, start)
        try:
            replay_driver.deliver(_slice_by_quantile(df, order_col, num_batches), 0)
            return replay_driver.job.catch_up()
        finally:
            replay_driver.job.stop()


class _ReplayDriver:
    """Runs a streaming `job` and feeds it one slice at a time through its inbox directory."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        output: OutputConfig,
        start: JobStarter,
    ):
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._is_restart = self._files.exists(f"{folder}/inbox")
        self._files.make_folder(f"{folder}/inbox")
        inbox_stream = stream_parquet(spark, f"{folder}/inbox/*", schema, ALL_FILES)
        job_output = replace(
            output, interval_seconds=output.interval_seconds or POLL_SECONDS
        )
        with default_settings(spark, _REPORT_IDLE_TRIGGERS):
            self.job = start(inbox_stream, job_output)

    def deliver(self, sliced_df: DataFrame, delivery_id: int) -> None:
        """Feed rows to the job in `slice` order. Retrying a `delivery_id` sends only what remains."""
        delivery_path = f"{self._folder}/delivery-{delivery_id:012}"
        if not self._files.exists(delivery_path):
            staging_path = self._files.new_folder(self._folder, "_draft").path
            sliced_df.write.partitionBy("slice").mode("append").parquet(staging_path)
            self._files.rename(staging_path, delivery_path)
        if self._is_restart:
            # The first trigger may only retry a batch; the second drains the inbox backlog.
            self._await_trigger_after(0)
            self._await_trigger_after(time.time())
            self._is_restart = False
        for name in sorted(
            self._files.names_in(delivery_path), key=lambda name: (len(name), name)
        ):
            target_path = (
                f"{self._folder}/inbox/{delivery_id}-{name.removeprefix('slice=')}"
            )
            self._files.rename(f"{delivery_path}/{name}", target_path)
            self._await_trigger_after(time.time())

    def _await_trigger_after(self, timestamp: float) -> None:
        for query in self.job.queries:
            while _get_last_trigger_time(query) <= timestamp:
                if query.awaitTermination(POLL_SECONDS):
                    raise InterruptedError(
                        "the job was stopped with slices left to pass on"
                    )


def _get_last_trigger_time(query: StreamingQuery) -> float:
    """Return the start of the last completed trigger in epoch seconds, or 0 if there is none."""
    progress = query.lastProgress
    return datetime.fromisoformat(progress.timestamp).timestamp() if progress else 0


def _slice_by_offset(messages: DataFrame, max_rows: int) -> DataFrame:
    numbered_df = with_position(messages, ["msg_offset", "partition_no"])
    return numbered_df.selectExpr(
        *messages.columns, f"(position - 1) div {max_rows} AS slice"
    )


def _slice_by_quantile(df: DataFrame, order_col: str, num_slices: int) -> DataFrame:
    is_timestamp = dict(df.dtypes)[order_col] == "timestamp"
    order_value = (
        F.unix_micros(order_col) if is_timestamp else F.col(order_col).cast("long")
    )
    num_bins = num_slices * _QUANTILES_PER_SLICE
    quantiles = F.percentile_approx(
        order_value, [i / num_bins for i in range(1, num_bins)], 10 * num_bins
    )
    bin_edges = np.array(df.agg(quantiles).first()[0] or [], np.int64)

    @F.arrow_udf("long")
    def assign_slice(values: pa.Array, salts: pa.Array) -> pa.Array:
        # Use the salt to spread a skewed value across all the quantile bins it spans.
        first, last = (
            bin_edges.searchsorted(values.to_numpy(), side)
            for side in ("left", "right")
        )
        return pa.array(
            (first + salts.to_numpy() % (last - first + 1)) // _QUANTILES_PER_SLICE
        )

    return df.withColumn(
        "slice", assign_slice(order_value, F.xxhash64(F.monotonically_increasing_id()))
    )
