"""Tests for streaming jobs on typed check-ins: late data, retractions, state and restarts."""

from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from footfall.operators.windows import Windows
from footfall.plans import sql, streams
from footfall.session import SHUFFLE_PARTITIONS
from footfall.sinks.tables import Table, open_table
from footfall.sources.replay import stream_parquet
from footfall.streaming import alerts, landing, leaders, users, visits
from footfall.streaming.runner import OutputConfig
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    Inbox,
    assert_estimates_within_tolerance,
    assert_rows_equal,
    at,
    checkin,
    delete_last_commits,
    make_df,
    run_sql,
    settings,
    collect_sorted_tuples,
)

HOUR = 3600


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path)


@pytest.fixture
def output(tmp_path):
    return OutputConfig(str(tmp_path / "output"))


@pytest.fixture
def run(spark, inbox, output):
    """Return a helper that appends input batches and runs a job until they are processed."""

    def deliver_and_run(start, *batches, **options):
        return start(inbox.deliver(*batches).stream(spark), output, **options).wait()

    return deliver_and_run


@pytest.mark.parametrize(
    "start, statement",
    [
        (visits.start_live_visits, streams.STREAM_VISITS_UPDATE_SQL),
        (visits.start_user_counts, streams.STREAM_UPSERT_USER_COUNTS_SQL),
        (visits.start_location_totals, streams.STREAM_RESUME_LOCATION_TOTALS_SQL),
        (visits.start_unique_daily_visits, streams.STREAM_DEDUP_VISITS_SQL),
        (alerts.start_surge_alerts, streams.STREAM_SURGE_ALERTS_SQL),
        (leaders.start_window_leaders, streams.STREAM_TOP_LOCATIONS_SQL),
        (leaders.start_closed_leaders, streams.STREAM_CLOSED_WINDOW_LEADERS_SQL),
        (users.start_sessions, streams.STREAM_USER_SESSIONS_SQL),
        (users.start_last_locations, streams.STREAM_USER_LAST_LOCATION_SQL),
        (landing.start_late_row_split, streams.STREAM_LATE_ROWS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_replay_after_restart_is_idempotent(
    spark, run, output, awkward_dir, start, statement
):
    tables = generate_edge_case_tables()
    rows, options = tables["checkins"], {}
    if start in (landing.start_late_row_split, leaders.start_closed_leaders):
        rows.sort(key=lambda row: row["arrived_at"])
    if start is visits.start_user_counts:
        options["initial"] = make_df(
            spark, "stored_user_counts", tables["stored_user_counts"]
        )
    run(start, rows[:400], rows[400:1300], **options)
    delete_last_commits(output.folder)
    result_df = run(start, rows[1300:], **options)
    expected = run_sql(awkward_dir, statement)
    assert_rows_equal(result_df.select(*expected.column_names), expected)


def test_restart_reads_only_new_rows_and_writes_only_changed_groups(
    spark, run, inbox, output
):
    run(
        visits.start_live_visits, [checkin("a", 0), checkin("b", 0), checkin("b", HOUR)]
    )
    job = visits.start_live_visits(
        inbox.deliver([checkin("a", 1)]).stream(spark), output
    )
    assert collect_sorted_tuples(job.wait(), "location_id", "num_visits") == [
        ("a", 2),
        ("b", 1),
        ("b", 1),
    ]
    assert [progress.numInputRows for progress in job.queries[0].recentProgress] == [1]
    assert spark.read.parquet(output.path("visits/rows-*")).count() == 3 + 1


def test_state_partitions_use_default_parallelism_unless_configured(
    spark, inbox, tmp_path
):
    def count_state_partitions(name):
        job = visits.start_location_totals(
            inbox.stream(spark), OutputConfig(str(tmp_path / name))
        )
        job.wait()
        return job.queries[0].lastProgress.stateOperators[0].numShufflePartitions

    inbox.deliver([checkin("a")])
    with settings(spark, {SHUFFLE_PARTITIONS: "3"}):
        assert count_state_partitions("chosen") == 3
        spark.conf.unset(SHUFFLE_PARTITIONS)
        assert (
            count_state_partitions("left open") == spark.sparkContext.defaultParallelism
        )


def test_closed_window_is_emitted_once_and_evicted_from_state(spark, run, output):
    batches = [
        [checkin("a", 1)],
        [checkin("a", 9), checkin("b", 45)],
        [checkin("b", 46)],
    ]
    closed_df = run(
        visits.start_closed_visits, *batches, [checkin("too late", 2), checkin("c", 60)]
    )
    assert_rows_equal(closed_df, [(at(0), at(10), "a", 2), (at(40), at(50), "b", 2)])
    state_df = spark.read.format("statestore").load(
        output.path("checkpoints/closed_visits")
    )
    assert collect_sorted_tuples(state_df.select("key.location_id")) == [("c",)]


def test_watermark_bounds_live_visits_state(spark, run, output):
    watermarked_windows = Windows("time_stamp", allowed_delay_seconds=30)
    visits_df = run(
        visits.start_live_visits,
        [checkin("a", 1)],
        [checkin("b", 100)],
        windows=watermarked_windows,
    )
    assert collect_sorted_tuples(visits_df, "location_id") == [("a",), ("b",)]
    state_df = spark.read.format("statestore").load(output.path("checkpoints/visits"))
    assert collect_sorted_tuples(state_df.select("key.location_id")) == [("b",)]


def test_watermark_bounds_deduplication_state(spark, run, output):
    old = checkin("old", 0)
    recent = checkin("recent", 2 * HOUR)
    batches = [old, old], [recent], [recent], [old]
    counts_df = run(
        visits.start_unique_daily_visits, *batches, allowed_delay_seconds=HOUR
    )
    assert collect_sorted_tuples(counts_df, "location_id", "num_visits") == [
        ("old", 1),
        ("recent", 1),
    ]
    state_df = spark.read.format("statestore").load(
        output.path("checkpoints/daily_visits")
    )
    assert collect_sorted_tuples(state_df.select("key.location_id")) == [("recent",)]


def test_closed_windows_include_all_on_time_rows(spark, data_dir):
    columns = "arrived_at, time_stamp, window_start, window_end, location_id"
    rows = collect_sorted_tuples(
        run_sql(data_dir, f"SELECT {columns} FROM {sql.BY_SEND_TIME}")
    )
    delay, max_event_time, on_time_counts = timedelta(seconds=10), rows[0][1], Counter()
    for _, arrival_rows in groupby(rows, key=lambda row: row[0]):
        arrival_rows = list(arrival_rows)
        max_event_time = max(max_event_time, *(row[1] for row in arrival_rows))
        on_time_counts.update(
            row[2:] for row in arrival_rows if row[1] > max_event_time - delay
        )
    total_counts = Counter(row[2:] for row in rows)

    emitted = collect_sorted_tuples(
        streams.stream_visits_closed_windows(spark, data_dir)
    )
    counts = {row[:3]: row[3] for row in emitted}
    assert len(counts) == len(emitted)
    assert all(group[1] <= max_event_time - delay for group in counts)
    assert all(
        group in counts
        for group in on_time_counts
        if group[1] <= max_event_time - delay
    )
    assert all(
        on_time_counts[group] <= count <= total_counts[group]
        for group, count in counts.items()
    )


def test_late_rows_update_top_location_ranking(run):
    first_batch = (
        [checkin("a")] * 3
        + [checkin("b")] * 2
        + [checkin("c")] * 2
        + [checkin("z", HOUR)]
    )
    columns = "top_rank", "location_id", "num_visits"
    initial_df = run(leaders.start_window_leaders, first_batch)
    assert collect_sorted_tuples(initial_df, *columns) == [
        (1, "a", 3),
        (1, "z", 1),
        (2, "b", 2),
    ]
    updated_df = run(leaders.start_window_leaders, [checkin("c")] * 2)
    assert collect_sorted_tuples(updated_df, *columns) == [
        (1, "c", 4),
        (1, "z", 1),
        (2, "a", 3),
    ]


def test_late_rows_trigger_and_retract_alerts(run):
    assert_rows_equal(
        run(alerts.start_surge_alerts, [checkin("a", 70)] * 5), [(at(70), "a", 5, 0)]
    )
    pre_baseline_rows = [checkin("a", 9)] * 4
    baseline_rows = [checkin("a", second) for second in (10, 30, 69)] * 3 + [
        checkin("a", 50)
    ]
    assert_rows_equal(
        run(alerts.start_surge_alerts, pre_baseline_rows + baseline_rows),
        [(at(70), "a", 5, 10)],
    )
    assert_rows_equal(run(alerts.start_surge_alerts, [checkin("a", 20)]), [])
    assert_rows_equal(
        run(alerts.start_surge_alerts, [checkin("a", 79)]), [(at(70), "a", 6, 11)]
    )


def test_late_row_merges_sessions_and_removes_superseded_rows(spark, run, output):
    initial_rows = [
        checkin("a", 0),
        checkin(None, 4 * HOUR, time_spent=None),
        checkin("a", 6 * HOUR + 1),
    ]
    last_session = (1, at(6 * HOUR + 1), at(6 * HOUR + 1), 1, 10)
    assert_rows_equal(
        run(users.start_sessions, initial_rows),
        [
            (1, at(0), at(0), 1, 10),
            (1, at(4 * HOUR), at(4 * HOUR), 1, None),
            last_session,
        ],
    )
    merged_df = run(
        users.start_sessions, [checkin("a", 2 * HOUR)], [checkin("a", -HOUR)]
    )
    assert_rows_equal(merged_df, [(1, at(-HOUR), at(4 * HOUR), 4, 30), last_session])
    assert_rows_equal(
        open_table(spark, output.path("sessions")).read(),
        collect_sorted_tuples(merged_df),
    )


def test_visitor_estimates_are_readable_after_every_batch(spark, run, output):
    def process_batch(*batch):
        run(visits.start_sliding_visitors, list(batch))
        return open_table(spark, output.path("visitors"))

    def get_location_a_counts(table):
        df = table.read().filter("location_id = 'a'")
        return [
            row[1:]
            for row in collect_sorted_tuples(
                df, "window_start", "num_visits", "distinct_users"
            )
        ]

    assert (
        get_location_a_counts(process_batch(checkin("a", 0), checkin("b", 0)))
        == [(1, 1)] * 5
    )
    table = process_batch(checkin("a", 180), checkin("a", 181, user_id=2))
    assert get_location_a_counts(table) == [(1, 1)] * 3 + [(3, 2)] * 2 + [(2, 2)] * 3
    assert table.last_written().count() == 5


def test_compaction_preserves_sessions(run, awkward_dir, monkeypatch):
    monkeypatch.setattr(Table, "max_folders", 2)
    rows = generate_edge_case_tables()["checkins"]
    sessions_df = run(users.start_sessions, *[rows[offset::5] for offset in range(5)])
    assert_rows_equal(
        sessions_df, run_sql(awkward_dir, streams.STREAM_USER_SESSIONS_SQL)
    )


def test_late_row_detection_is_independent_of_batch_boundaries(spark, run, output):
    def make_timed_checkin(location_id, send_seconds, arrival_seconds):
        return checkin(location_id, send_seconds, arrived_at=at(arrival_seconds))

    rows = [
        make_timed_checkin("first", 20, 21),
        make_timed_checkin("no watermark yet", -50, 22),
        make_timed_checkin("ahead", 90, 30),
        make_timed_checkin("late", 9, 31),
        make_timed_checkin("judged before ahead", 10, 39),
        make_timed_checkin("late after ahead", 79, 40),
    ]
    late_df = run(landing.start_late_row_split, *[[row] for row in rows])
    actual = collect_sorted_tuples(late_df, "location_id", "watermark")
    assert actual == [("late", at(10)), ("late after ahead", at(80))]
    assert open_table(spark, output.path("on_time_rows")).read().count() == 4


def test_sliding_visitors_have_exact_visit_counts_and_approximate_user_counts(
    spark, data_dir
):
    expected = run_sql(
        data_dir,
        f"""SELECT date_trunc('minute', time_stamp) - to_minutes(back),
                   date_trunc('minute', time_stamp) + to_minutes(5 - back),
                   location_id, count(*), count(DISTINCT user_id)
            FROM (SELECT *, unnest(range(5)) AS back FROM {sql.BY_SEND_TIME}) GROUP BY 1, 2, 3""",
    )
    actual, expected = collect_sorted_tuples(
        streams.stream_sliding_distinct_users(spark, data_dir)
    ), collect_sorted_tuples(expected)
    assert len(actual) == len(expected)
    assert_estimates_within_tolerance(
        {row[:4]: row[4] for row in actual}, {row[:4]: row[4] for row in expected}
    )


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    estimates = {location: estimate for location, estimate, _ in heavy_hitters}
    assert {row[2] for row in heavy_hitters} == {total}
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for location, estimate in estimates.items():
        assert exact_counts[location] >= 0.004 * total
        assert abs(estimate - exact_counts[location]) <= 0.001 * total


def test_heavy_hitters_stay_within_error_bounds(spark, data_dir):
    statement = f"SELECT location_id, count(*) FROM checkins WHERE {sql.KNOWN_LOCATION} GROUP BY 1"
    exact_counts = run_sql(data_dir, statement)
    assert_heavy_hitters(
        collect_sorted_tuples(streams.stream_heavy_locations(spark, data_dir)),
        dict(collect_sorted_tuples(exact_counts)),
    )


def test_detects_heavy_hitters_in_high_cardinality_input_with_bounded_state(
    spark, inbox, output
):
    bucket = F.col("id") % 1000
    location = (
        F.when(bucket < 5, "just in").when(bucket < 8, "out").when(bucket < 300, "hub")
    )
    input_df = spark.range(0, 600_000, 1, 6).select(
        location.otherwise(F.col("id").cast("string")).alias("location_id")
    )
    input_df.write.mode("append").parquet(str(inbox.folder))
    stream_df = stream_parquet(
        spark, str(inbox.folder), input_df.schema, files_per_batch=2
    )
    heavy_hitters_df = leaders.start_heavy_locations(stream_df, output).wait()
    assert_heavy_hitters(
        collect_sorted_tuples(heavy_hitters_df),
        Counter(input_df.toArrow()["location_id"].to_pylist()),
    )
    state_df = spark.read.format("statestore").load(
        output.path("checkpoints/heavy_locations")
    )
    [(sketch, _)] = state_df.select("value.*").collect()
    assert len(sketch) < 500_000
