"""Streaming reports over the plain topic, aggregated in processing-time windows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.checkins import has, user_location
from footfall.operators.parsing import parse_plain
from footfall.operators.windows import WINDOW_SECONDS, Windows
from footfall.reports.windowed import TOP_BY_ARRIVAL, location_measures, window_leaders
from footfall.session import run_concurrently
from footfall.sinks.console import print_rows
from footfall.sinks.stores import KeyedStore
from footfall.sinks.tables import Table, WriteVersion
from footfall.sources.topics import Topic
from footfall.streaming.keyed_reports import (
    ReportTables,
    union_reports,
    start_quarantine,
)
from footfall.streaming.pacing import follow
from footfall.streaming.runner import POLL_SECONDS, OutputConfig, StreamJob
from footfall.workspace import pinned

_SCHEMA = (
    "report string, row_key string, window_start timestamp, max_time_spent int, "
    "min_time_spent int, mean_time_spent double, counts bigint"
)


def start_wall_clock_reports(
    spark: SparkSession,
    topic: Topic,
    output: OutputConfig,
    window_seconds: int = WINDOW_SECONDS,
    top_n: int = TOP_BY_ARRIVAL,
    max_per_trigger: int | None = None,
    print_results: bool = False,
    stop_on_malformed: bool = False,
    store: KeyedStore | None = None,
) -> StreamJob:
    """Start a job that reports dwell time, visit counts and top locations once per closed window.

    Rows are upserted into the four `keyed_reports` tables and into `store`, if provided. The
    `reports` table, returned by the job's `read`, holds the history of all windows. Malformed
    messages go to the `quarantine` folder, or fail the job if `stop_on_malformed` is set.

    Messages are assigned to windows by their micro-batch's processing time. The watermark only
    advances when rows arrive, so a heartbeat row is added to every batch to close windows even
    when the topic is idle.
    """
    if output.interval_seconds is None:
        raise ValueError(
            "windows of the processing clock need an output with an interval"
        )
    tables = ReportTables(spark, output, top_n, print_results=False, store=store)
    history = Table(spark, output.path("reports"), _SCHEMA)

    def write_batch(batch_df: DataFrame, write_id: WriteVersion) -> None:
        with pinned(spark, batch_df.filter(has("row_key"))) as closed_df:
            if closed_df.isEmpty():
                return
            locations = closed_df.filter("NOT is_pair").withColumnRenamed(
                "row_key", "location_id"
            )
            pairs = closed_df.filter("is_pair").withColumnRenamed(
                "row_key", "user_location"
            )
            reports = {
                "min_max": locations,
                "mean": locations,
                "location_user_counts": pairs,
                "top_n_locations": window_leaders(locations, "counts", top_n),
            }
            reports_df = union_reports(reports)
            *_, is_first_attempt = run_concurrently(
                spark,
                lambda: tables.write_locations(locations, write_id),
                lambda: tables.add_pair_counts(pairs, write_id),
                lambda: history.append(reports_df, write_id),
            )
            if is_first_attempt and print_results:
                print_rows(reports_df)

    def start_queries(messages: DataFrame, paced_output: OutputConfig) -> StreamJob:
        windowed_df = _aggregate_windows(
            parse_plain(messages, stop_on_malformed), window_seconds
        )
        report_query = paced_output.each_batch(
            windowed_df, "reports", write_batch, "append"
        )
        quarantine_queries = start_quarantine(messages, paced_output, stop_on_malformed)
        return StreamJob([report_query, *quarantine_queries], history.read)

    return follow(spark, topic, output, max_per_trigger, start_queries)


def _aggregate_windows(records: DataFrame, window_seconds: int) -> DataFrame:
    """Aggregate metrics by window and `row_key` (a location, or a user-location if `is_pair`).

    All four reports share one aggregation so that they assign each message to the same window.
    """
    heartbeat = records.sparkSession.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", 1
    )
    heartbeat = heartbeat.option("numPartitions", 1).load().select()
    windows = Windows("processed_at", window_seconds, allowed_delay_seconds=0)
    keyed_df = records.unionByName(heartbeat, allowMissingColumns=True).select(
        "time_spent",
        F.current_timestamp().alias(windows.clock),
        F.posexplode(F.array("location_id", user_location())).alias("level", "row_key"),
    )
    is_pair = (F.col("level") == 1).alias("is_pair")
    return windows.aggregate(keyed_df, [is_pair, "row_key"], *location_measures())


def run_until_drained(
    job: StreamJob, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Run a job until its topic is drained and its last window is emitted; return the results."""
    query, *other_queries = job.queries
    last_window_end = None
    try:
        for bounded_query in filter(None, [job.feeder, *other_queries]):
            bounded_query.processAllAvailable()
        while not query.awaitTermination(POLL_SECONDS):
            progress = query.lastProgress
            if progress is None or "watermark" not in progress.eventTime:
                continue
            # A batch's watermark is the processing time of the previous batch.
            watermark = datetime.fromisoformat(
                progress.eventTime["watermark"]
            ).timestamp()
            topic_progress = progress.sources[0]
            if topic_progress.startOffset != topic_progress.endOffset:
                last_window_end = None
            elif last_window_end is None:
                last_window_end = (watermark // window_seconds + 1) * window_seconds
            elif watermark >= last_window_end:
                break
    finally:
        job.stop()
    return job.read()
