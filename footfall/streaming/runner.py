"""Start, monitor and stop the queries of a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.filesystem import FileSystem
from footfall.session import (
    SHARED_ARTIFACT_SETTINGS,
    SHUFFLE_PARTITIONS,
    default_settings,
    is_local,
    task_count,
)
from footfall.sinks.tables import KeyedTable, WriteVersion

# Keep state on executor disks instead of the JVM heap, and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted filesystem, Spark's default checkpoint manager spawns several processes per file.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
POLL_SECONDS = 0.05


@dataclass(frozen=True)
class OutputConfig:
    """A job's trigger interval and the directory for its tables and checkpoints.

    Without `interval_seconds`, the job processes all available input and terminates. Restarting
    it with the same directory resumes from its checkpoints.
    """

    folder: str
    interval_seconds: float | None = None

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def each_batch(
        self,
        stream: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame, WriteVersion], bool | None],
        mode: str = "update",
    ) -> StreamingQuery:
        """Start a query that calls `write_batch(batch_df, version)` for every micro-batch.

        After a failure, the last batch is retried with the same version. `write_batch` returns
        False if it detected a retry and did not evaluate the batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if (
                write_batch(batch_df, WriteVersion(f"{name}-{query_id}", batch_id))
                is False
            ):
                # Force evaluation: Spark commits a batch's state only when its rows are consumed.
                batch_df.write.format("noop").mode("append").save()

        return self._start(
            stream,
            name,
            stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        )

    def append_files(
        self, stream: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> StreamJob:
        """Append a stream to the plain Parquet directory `name` with exactly-once semantics."""
        path = self.path(name)
        writer = stream.writeStream.format("parquet").option("path", path)
        query = self._start(stream, name, writer.partitionBy(*partition_by))
        reader = stream.sparkSession.read.schema(stream.schema)
        return StreamJob([query], lambda: reader.parquet(path))

    def keep_current(
        self, updates: DataFrame, name: str, keys: Sequence[str]
    ) -> StreamJob:
        """Upsert each batch's updated groups into the keyed table `name`."""
        table = KeyedTable(updates.sparkSession, self.path(name), updates.schema, keys)
        return StreamJob([self.each_batch(updates, name, table.upsert)], table.read)

    def _start(
        self, stream: DataFrame, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        if self.interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval_seconds:f} seconds")
        writer = writer.option("checkpointLocation", self.path(f"checkpoints/{name}"))
        with default_settings(stream.sparkSession, self._settings(stream.sparkSession)):
            return writer.queryName(self.path(name)).start()

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the default Spark settings for a query. User settings take precedence."""
        # The state partition count is fixed on the first run, and each adds overhead to every batch.
        # Use one per core locally, and at least that many on a cluster, which may still scale up.
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = (
            num_cores if is_local(spark) else max(num_cores, task_count(spark))
        )
        settings = {
            **_STATE_SETTINGS,
            **SHARED_ARTIFACT_SETTINGS,
            SHUFFLE_PARTITIONS: str(num_partitions),
        }
        if FileSystem(spark, self.folder).is_mounted():
            settings |= _MOUNTED_FOLDER_SETTINGS
        return settings


@dataclass(frozen=True)
class StreamJob:
    """A group of streaming queries managed as a unit, with a `read` function for their output.

    The optional `feeder` query supplies input to the others. The job ends when it terminates.
    """

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]
    feeder: StreamingQuery | None = None

    def wait(self) -> DataFrame:
        """Block until the job ends and return its output. If a query fails, stop all and raise."""
        running = list(self.queries)
        try:
            while running and not (
                self.feeder and self.feeder.awaitTermination(POLL_SECONDS)
            ):
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        finally:
            self.stop()
        return self.read()

    def catch_up(self) -> DataFrame:
        """Block until all available input is processed, then stop the job and return its output."""
        try:
            for query in filter(None, [self.feeder, *self.queries]):
                query.processAllAvailable()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        # Stop the feeder last, because it blocks on the other queries while they are running.
        for query in filter(None, [*self.queries, self.feeder]):
            query.stop()
