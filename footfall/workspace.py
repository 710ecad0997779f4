"""Materialize intermediate results, mostly on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from footfall.filesystem import FileSystem, ManagedPath
from footfall.session import default_settings, is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Without this, AQE cannot coalesce the small shuffle partitions of a persisted DataFrame.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_run_folders: dict[tuple[str, str], str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return context.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        folder = FileSystem(spark, shared_folder).new_folder(shared_folder, "footfall")
        folder.remove_on_exit()
        _run_folders[run_key] = folder.path
    return _run_folders[run_key]


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedPath:
    """Create a shared scratch folder, deleted when the application or its `with` block exits."""
    parent = _block_folder.get() or _get_run_folder(spark)
    return FileSystem(spark, parent).new_folder(parent, purpose)


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the `with` block when it exits.

    Useful for applications that run many plans. Results must be consumed inside the block.
    """
    with create_scratch_folder(spark, "block") as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def pin(rows: DataFrame) -> DataFrame:
    """Materialize `rows` by writing them to shared storage and reading them back.

    This truncates the lineage: the rows are computed only once, survive executor loss, and have
    size statistics available to the query planner.
    """
    spark = rows.sparkSession
    return _materialize_to_parquet(
        spark, rows, create_scratch_folder(spark, "pinned").path
    )


@contextmanager
def pinned(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` like `pin`, deleting the files on exit. Useful for micro-batches.

    The rows are read back with `spark` because a streaming query's own session has AQE disabled.
    """
    with create_scratch_folder(spark, "pinned") as folder:
        yield _materialize_to_parquet(spark, rows, folder)


@contextmanager
def on_local_disks(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist `rows` to the executors' local disks and unpersist them on exit.

    This uses no storage memory. As with shuffle files, lost partitions are recomputed.
    """
    with default_settings(rows.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, folder: str
) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
