"""Log progress for each micro-batch and warn when the watermark drops late rows."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

_log = logging.getLogger(__name__)

_TERMINATION_TIMEOUT_SECONDS = 10


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log batch progress for queries that start and terminate within this context."""
    listener = _ProgressListener()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        # Listener events are asynchronous, so wait for the termination event, which arrives last.
        for terminated in listener.ends.values():
            terminated.wait(_TERMINATION_TIMEOUT_SECONDS)
        spark.streams.removeListener(listener)


class _ProgressListener(StreamingQueryListener):
    def __init__(self):
        self.ends: dict[UUID, Event] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self.ends[event.runId] = Event()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        batch_label = f"{progress.name}, batch {progress.batchId}"
        state_mib = (
            sum(state.memoryUsedBytes for state in progress.stateOperators) >> 20
        )
        _log.info(
            "%s: %d rows in %d ms, %d MiB of state in memory",
            batch_label,
            progress.numInputRows,
            progress.batchDuration,
            state_mib,
        )
        num_dropped = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        if num_dropped:
            _log.warning(
                "%s: %d groups got rows after their window had closed",
                batch_label,
                num_dropped,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId in self.ends:
            self.ends[event.runId].set()
