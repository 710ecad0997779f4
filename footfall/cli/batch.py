"""Batch commands that process their input and exit."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import datetime

from pyspark.sql import DataFrame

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
from footfall.jobs import (
    chain,
    load,
    maintain,
    points,
    publish,
    rebuild,
    repair,
    rollups,
)
from footfall.plans import all_plans
from footfall.sinks.console import print_rows
from footfall.sinks.stores import FolderStore, KeyedStore
from footfall.sinks.tables import Table, open_table
from footfall.sources.files import read_lines
from footfall.sources.tables import CHECKIN_SCHEMA

_PUBLISHERS = {
    "plain": publish.publish_lines,
    "stamped": publish.publish_stamped,
    "headerless": publish.publish_without_headers,
}
_TABLE_JOBS = {
    "reports": maintain.rebuild_reports,
    "window-report": maintain.publish_window_report,
    "daily": maintain.write_daily_report,
    "extremes": maintain.upsert_extremes,
    "corrections": lambda checkins, folder: load.merge_corrections([checkins], folder),
    "dwell-partials": rollups.store_dwell_partials,
    "visitor-sketches": rollups.store_visitor_sketches,
    "points": points.write_statistics_points,
    "location-points": points.write_location_points,
}
_ROLLUP_JOBS = {
    "dwell": rollups.roll_up_dwell,
    "moving-dwell": rollups.moving_dwell,
    "visitors": rollups.roll_up_visitors,
}


def add_commands(commands: Commands) -> None:
    commands.add(_list)

    parser = commands.add(_run, with_parameters, _with_result)
    parser.add_argument("plan", choices=list(all_plans()), metavar="PLAN")
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )

    parser = commands.add(_show, _with_result)
    parser.add_argument("table", help="folder of the table")

    parser = commands.add(_compact)
    parser.add_argument(
        "table", help="folder of the table; no job may be writing to it"
    )

    parser = commands.add(_publish, _with_files, with_topic)
    parser.add_argument("--form", choices=list(_PUBLISHERS), default="plain")
    parser.add_argument(
        "--lines-per-second", type=float, help="pace of the stamps of each file"
    )

    commands.add(_load, _with_files, with_output)

    parser = commands.add(_replay, _with_files, with_output)
    with_topic(parser, required=False)
    parser.add_argument(
        "--lines-per-second", type=float, default=chain.LINES_PER_SECOND
    )

    parser = commands.add(_paced_replay, _with_files, with_output, with_parameters)
    with_topic(parser, required=False)
    parser.add_argument(
        "--start", required=True, type=datetime.fromisoformat, help="first stamp"
    )
    parser.add_argument(
        "--lines-per-second", type=float, default=chain.LINES_PER_SECOND
    )

    parser = commands.add(_repair, with_topic)
    parser.add_argument(
        "--quarantine", required=True, help="that folder of keyed-reports"
    )
    parser.add_argument(
        "--ledger", help="table of what was sent (default: QUARANTINE-repaired)"
    )

    parser = commands.add(_maintain, with_checkins, with_output, with_parameters)
    parser.add_argument("job", choices=list(_TABLE_JOBS))

    parser = commands.add(_rebuild_store, with_checkins, with_parameters, _with_result)
    store_group = parser.add_mutually_exclusive_group(required=True)
    store_group.add_argument(
        "--store-folder", help="folder that holds the store's tables"
    )
    store_group.add_argument("--store-connector", help="Spark format of the store")
    add_key_value_option(parser, "--store-option", "option of that connector")
    parser.add_argument(
        "--discard-contents", action="store_true", help="confirm their loss"
    )

    parser = commands.add(_backfill, with_checkins, with_output, with_parameters)
    parser.add_argument(
        "--repair-id", required=True, help="name of this delivery of late rows"
    )

    parser = commands.add(_roll_up, with_parameters, _with_result)
    parser.add_argument("report", choices=list(_ROLLUP_JOBS))
    parser.add_argument(
        "table", help="folder of the dwell partials or visitor sketches"
    )


def _list(options: Namespace) -> None:
    """List the built-in plans."""
    for name, plan in all_plans().items():
        print(f"{name:32}{plan.__doc__}")


def _run(options: Namespace) -> None:
    """Run a built-in plan on a data folder and write or preview the result."""
    plan = all_plans()[options.plan]
    parameters = parse_job_parameters(options, plan)
    _write_or_preview(
        plan(session_from_options(options), options.data, **parameters), options
    )


def _show(options: Namespace) -> None:
    """Print a table maintained by a job, or export it as plain Parquet."""
    df = open_table(session_from_options(options), options.table).read()
    if options.output:
        df.write.parquet(options.output)
    else:
        print_rows(df)


def _compact(options: Namespace) -> None:
    """Compact a table and list the folders it no longer references."""
    table = open_table(session_from_options(options), options.table)
    table.rewrite()
    for folder in table.unused_folders():
        print(folder)


def _publish(options: Namespace) -> None:
    """Publish records from CSV files to a topic."""
    if options.lines_per_second and options.form != "stamped":
        raise SystemExit("only stamped messages have a pace")
    lines_df = _read_input_lines(options)
    send_time_args = (
        [publish.fixed_rate_send_time(options.lines_per_second)]
        if options.lines_per_second
        else []
    )
    result = _PUBLISHERS[options.form](
        lines_df, topic_from_options(options), *send_time_args
    )
    if options.form == "headerless":
        print_rows(result)


def _load(options: Namespace) -> None:
    """Load CSV files into a typed table and quarantine invalid lines."""
    load.load_files(_read_input_lines(options), options.output)


def _replay(options: Namespace) -> None:
    """Replay files as timestamped messages through a windowed report into the `totals` table."""
    topic = topic_from_options(options) if options.topic else None
    rate = options.lines_per_second
    totals_df = chain.replay_to_totals(
        _read_input_lines(options), options.output, topic, lines_per_second=rate
    )
    Table(totals_df.sparkSession, f"{options.output}/totals", totals_df.schema).replace(
        totals_df
    )


def _paced_replay(options: Namespace) -> None:
    """Replay files in order through a topic with simulated send times into the `windows` table."""
    topic = topic_from_options(options) if options.topic else None
    replay_clock = publish.ReplayClock(options.start, options.lines_per_second)
    parameters = parse_job_parameters(options, chain.replay_to_windows)
    chain.replay_to_windows(
        _read_input_lines(options), options.output, replay_clock, topic, **parameters
    )


def _repair(options: Namespace) -> None:
    """Repair quarantined six-field messages where possible and republish each one only once."""
    quarantined_df = session_from_options(options).read.parquet(options.quarantine)
    ledger_path = options.ledger or f"{options.quarantine.rstrip('/')}-repaired"
    repair.replay_repaired_messages(
        quarantined_df, topic_from_options(options), ledger_path
    )


def _maintain(options: Namespace) -> None:
    """Rebuild or update stored tables from a table of check-ins."""
    job = _TABLE_JOBS[options.job]
    parameters = parse_job_parameters(options, job)
    job(_read_checkins(options), options.output, **parameters)


def _rebuild_store(options: Namespace) -> None:
    """Overwrite a keyed store from check-ins and write or preview the outcome for each key."""
    if options.store_folder:
        store = FolderStore(options.store_folder)
    else:
        store = KeyedStore(options.store_connector, dict(options.store_option))
    parameters = parse_job_parameters(options, rebuild.rebuild_store)
    parameters.setdefault("discard_contents", options.discard_contents)
    _write_or_preview(
        rebuild.rebuild_store(_read_checkins(options), store, **parameters), options
    )


def _backfill(options: Namespace) -> None:
    """Backfill late-arriving check-ins into a stored window report, once per repair ID."""
    job = maintain.repair_window_report
    parameters = parse_job_parameters(options, job)
    job(_read_checkins(options), options.output, options.repair_id, **parameters)


def _roll_up(options: Namespace) -> None:
    """Roll up stored partial aggregates into coarser periods and write or preview the result."""
    job = _ROLLUP_JOBS[options.report]
    parameters = parse_job_parameters(options, job)
    partials_df = open_table(session_from_options(options), options.table).read()
    _write_or_preview(job(partials_df, **parameters), options)


def _with_files(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--files", required=True, help="path or glob of comma-separated files"
    )


def _with_result(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the result, as Parquet")


def _read_input_lines(options: Namespace) -> DataFrame:
    return read_lines(session_from_options(options), options.files)


def _read_checkins(options: Namespace) -> DataFrame:
    return (
        session_from_options(options)
        .read.schema(CHECKIN_SCHEMA)
        .parquet(options.checkins)
    )


def _write_or_preview(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)
