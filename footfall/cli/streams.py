"""Streaming commands that consume from a topic or folder until stopped."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from footfall.cli.shared import (
    Commands,
    add_key_value_option,
    parse_job_parameters,
    session_from_options,
    topic_from_options,
    with_checkins,
    with_output,
    with_parameters,
    with_topic,
)
from footfall.jobs.publish import dump_messages
from footfall.operators.windows import WINDOW_SECONDS, Windows
from footfall.reports.windowed import TOP_BY_ARRIVAL, TOP_BY_SEND_TIME, TRIGGER_SECONDS
from footfall.sinks.stores import KeyedStore, PointStore
from footfall.sources.replay import stream_checkins
from footfall.streaming import (
    alerts,
    enrichment,
    landing,
    leaders,
    users,
    visits,
    wall_clock,
)
from footfall.streaming.keyed_reports import start_keyed_reports
from footfall.streaming.progress import logged_progress
from footfall.streaming.runner import OutputConfig
from footfall.streaming.timeseries_reports import start_timeseries_reports
from footfall.workspace import create_scratch_folder

_CHECKIN_STREAMS = {
    "enriched": enrichment.start_enriched_checkins,
    "visits": visits.start_live_visits,
    "closed-visits": visits.start_closed_visits,
    "visitors": visits.start_sliding_visitors,
    "user-counts": visits.start_user_counts,
    "totals": visits.start_location_totals,
    "daily-visits": visits.start_unique_daily_visits,
    "alerts": alerts.start_surge_alerts,
    "leaders": leaders.start_window_leaders,
    "closed-leaders": leaders.start_closed_leaders,
    "heavy-locations": leaders.start_heavy_locations,
    "sessions": users.start_sessions,
    "last-locations": users.start_last_locations,
    "late-rows": landing.start_late_row_split,
}


def add_commands(commands: Commands) -> None:
    commands.add(_keyed_reports, _with_stream, _with_allowed_delay, _with_keyed_tables)

    parser = commands.add(_timeseries_reports, _with_stream, _with_allowed_delay)
    _add_report_arguments(parser, TOP_BY_SEND_TIME)
    parser.add_argument(
        "--text-order-extremes", action="store_true", help="compare dwell as text"
    )
    parser.add_argument(
        "--rank-changed-groups", action="store_true", help="rank within each batch"
    )
    for setting in ("url", "org", "bucket", "token-file"):
        parser.add_argument(f"--store-{setting}")

    parser = commands.add(_wall_clock_reports, _with_stream, _with_keyed_tables)
    parser.set_defaults(interval=1.0)

    commands.add(_archive, _with_stream)
    commands.add(_copy, _with_stream)

    output_group = commands.add(_dump, with_topic).add_mutually_exclusive_group()
    output_group.add_argument("--output", help="new folder for the text")
    output_group.add_argument(
        "--follow", action="store_true", help="keep printing new messages"
    )

    parser = commands.add(_follow, with_checkins, _with_trigger, with_parameters)
    parser.add_argument("job", choices=list(_CHECKIN_STREAMS))
    parser.add_argument(
        "--files-per-trigger", type=int, help="most files to take at a time"
    )
    parser.add_argument(
        "--export", help="new folder for the result when the job ends, as Parquet"
    )


def _keyed_reports(options: Namespace) -> None:
    """Continuously update four keyed report tables from a topic of six-field messages."""
    with _session_with_progress_logging(options) as spark:
        start_keyed_reports(
            spark,
            topic_from_options(options),
            _build_output(options),
            windows=_build_windows(options, "arrived_at"),
            top_n=options.top_n,
            max_per_trigger=options.max_per_trigger,
            stop_on_malformed=options.stop_on_malformed,
            print_results=options.print_results,
            store=_build_keyed_store(options),
        ).wait()


def _timeseries_reports(options: Namespace) -> None:
    """Write three reports as time-series points from a topic of seven-field messages."""
    point_store = _build_point_store(options)
    with _session_with_progress_logging(options) as spark:
        start_timeseries_reports(
            spark,
            topic_from_options(options),
            _build_output(options),
            windows=_build_windows(options, "time_stamp"),
            top_n=options.top_n,
            max_per_trigger=options.max_per_trigger,
            points=point_store,
            text_order_extremes=options.text_order_extremes,
            rank_changed_groups=options.rank_changed_groups,
        ).wait()


def _wall_clock_reports(options: Namespace) -> None:
    """Compute reports over processing-time windows from a topic of six-field messages."""
    with _session_with_progress_logging(options) as spark:
        job = wall_clock.start_wall_clock_reports(
            spark,
            topic_from_options(options),
            OutputConfig(options.output, options.interval),
            window_seconds=options.window_seconds,
            top_n=options.top_n,
            max_per_trigger=options.max_per_trigger,
            print_results=options.print_results,
            stop_on_malformed=options.stop_on_malformed,
            store=_build_keyed_store(options),
        )
        if options.once:
            wall_clock.run_until_drained(job, options.window_seconds)
        else:
            job.wait()


def _archive(options: Namespace) -> None:
    """Archive a topic of seven-field messages to a typed table partitioned by send date."""
    topic = topic_from_options(options)
    output = _build_output(options)
    with _session_with_progress_logging(options) as spark:
        landing.start_archive(spark, topic, output, options.max_per_trigger).wait()


def _copy(options: Namespace) -> None:
    """Copy a topic to a table, recording the micro-batch that consumed each message."""
    topic = topic_from_options(options)
    output = _build_output(options)
    with _session_with_progress_logging(options) as spark:
        landing.start_copy(spark, topic, output, options.max_per_trigger).wait()


def _dump(options: Namespace) -> None:
    """Dump a topic to text files or the console, starting from the earliest offset."""
    spark = session_from_options(options)
    topic = topic_from_options(options)
    if options.follow:
        output = OutputConfig(
            create_scratch_folder(spark, "dump").path, interval_seconds=1
        )
        landing.start_console_sink(spark, topic, output).awaitTermination()
    else:
        dump_messages(topic.read(spark), options.output)


def _follow(options: Namespace) -> None:
    """Continuously update a table as check-in Parquet files arrive in a folder."""
    start_job = _CHECKIN_STREAMS[options.job]
    parameters = parse_job_parameters(options, start_job)
    with _session_with_progress_logging(options) as spark:
        stream_df = stream_checkins(spark, options.checkins, options.files_per_trigger)
        result_df = start_job(stream_df, _build_output(options), **parameters).wait()
    if options.export:
        result_df.write.parquet(options.export)


def _with_trigger(parser: ArgumentParser) -> None:
    with_output(parser)
    parser.add_argument(
        "--interval",
        type=float,
        default=TRIGGER_SECONDS,
        help="seconds between triggers",
    )
    parser.add_argument(
        "--once", action="store_true", help="end when the input is worked off"
    )


def _with_stream(parser: ArgumentParser) -> None:
    with_topic(parser)
    _with_trigger(parser)
    parser.add_argument(
        "--max-per-trigger", type=int, help="most messages to take at a time"
    )


def _add_report_arguments(parser: ArgumentParser, top_n: int) -> None:
    parser.add_argument("--window-seconds", type=int, default=WINDOW_SECONDS)
    parser.add_argument(
        "--top-n", type=int, default=top_n, help="leading locations per window"
    )


def _with_keyed_tables(parser: ArgumentParser) -> None:
    _add_report_arguments(parser, TOP_BY_ARRIVAL)
    parser.add_argument(
        "--stop-on-malformed", action="store_true", help="fail, do not quarantine"
    )
    parser.add_argument("--print-results", action="store_true")
    parser.add_argument(
        "--store-connector", help="Spark format of a keyed store to copy rows to"
    )
    add_key_value_option(parser, "--store-option", "option of that connector")


def _with_allowed_delay(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--allowed-delay",
        type=int,
        help="seconds after which a window is closed and forgotten (default: never)",
    )


@contextmanager
def _session_with_progress_logging(options: Namespace) -> Iterator[SparkSession]:
    spark = session_from_options(options)
    with logged_progress(spark):
        yield spark


def _build_output(options: Namespace) -> OutputConfig:
    return OutputConfig(options.output, None if options.once else options.interval)


def _build_windows(options: Namespace, time_column: str) -> Windows:
    return Windows(
        time_column, options.window_seconds, allowed_delay_seconds=options.allowed_delay
    )


def _build_keyed_store(options: Namespace) -> KeyedStore | None:
    connector = options.store_connector
    return KeyedStore(connector, dict(options.store_option)) if connector else None


def _build_point_store(options: Namespace) -> PointStore | None:
    connection_args = [options.store_url, options.store_org, options.store_bucket]
    settings = [*connection_args, options.store_token_file]
    if not any(settings):
        return None
    if not all(settings):
        raise SystemExit(
            "a store needs --store-url, --store-org, --store-bucket and a token file"
        )
    return PointStore(
        *connection_args, token=Path(options.store_token_file).read_text().strip()
    )
