"""SparkSession helpers and the session settings used by this library."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MIN_PIECE_ROWS = "spark.footfall.minPieceRows"
MAX_TASK_ROWS = "spark.footfall.maxTaskRows"
MAX_BROADCAST_BYTES = "spark.footfall.maxBroadcastBytes"

# With artifact isolation, each stream gets its own class loader and recompiles all generated code.
SHARED_ARTIFACT_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    **SHARED_ARTIFACT_SETTINGS,
}


def build_session(
    app_name: str = "footfall",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results are the same on any other session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local or local-cluster mode."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def task_count_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return a task count for `num_rows` that keeps the cores busy and bounds the rows per task.

    Use this when rows fan out after a shuffle, since Spark sizes partitions before the fan-out.
    """
    max_rows = int(spark.conf.get(MAX_TASK_ROWS, "1000000"))
    return max(
        ceil(num_rows / max_rows),
        min(task_count(spark), spark.sparkContext.defaultParallelism),
    )


def cap_task_count(spark: SparkSession, requested: int) -> int:
    """Cap the `requested` task count so that a shuffle uses no more memory than a default one.

    Above Spark's bypass merge threshold, shuffle map tasks sort their entire output in memory.
    """
    threshold = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return requested if task_count(spark) > threshold else min(requested, threshold)


def min_bucket_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is not worth splitting across tasks."""
    return int(spark.conf.get(MIN_PIECE_ROWS, "25000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum decoded size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 << 20)))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that the user has not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, so no write is left running.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
