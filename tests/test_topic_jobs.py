"""Tests for the streaming jobs on both topics: batching, restarts, failures and options."""

import json
from datetime import datetime, timezone
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from footfall.plans import sql, streams
from footfall.sinks.tables import open_table
from footfall.sources.replay import stream_checkins
from footfall.streaming import landing, visits, wall_clock
from footfall.streaming.keyed_reports import REPORT_COLUMNS, start_keyed_reports
from footfall.streaming.pacing import follow
from footfall.streaming.runner import OutputConfig, StreamJob
from footfall.streaming.timeseries_reports import start_timeseries_reports
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    Inbox,
    assert_estimates_within_tolerance,
    assert_rows_equal,
    at,
    delete_last_commits,
    message,
    run_sql,
    collect_sorted_tuples,
)

EXACT_TIMESERIES_SQL = f"""
WITH records AS (
    SELECT {sql.time_bucket(sql.send_time("f[7]"))} AS window_start, f[5] AS location_id,
           f[1] AS user_id, {sql.number("f[6]")} AS dwell
    FROM {sql.messages("stamped_messages")}
    WHERE f[1] <> 'user' AND f[5] <> '0' AND window_start IS NOT NULL
)
SELECT 'statistics_3', window_start, location_id, user_id, avg(dwell), min(dwell), max(dwell),
       NULL AS users, NULL AS visits
FROM records GROUP BY 2, 3, 4
UNION ALL
SELECT 'dist_users', window_start, location_id, '', NULL, NULL, NULL, count(DISTINCT user_id), NULL
FROM records GROUP BY 2, 3
UNION ALL
SELECT 'top_n_locations_v2', window_start, location_id, '', NULL, NULL, NULL, NULL, count(*)
FROM records GROUP BY 2, 3
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, location_id) <= 2
"""


class FakeStore(dict):
    """In-memory keyed store, indexed by table and key. Upserts to the `refused` table fail."""

    refused = None

    def upsert(self, table, df):
        if table == self.refused:
            raise OSError("the store is down")
        self.setdefault(table, {}).update(
            {row[0]: row.asDict() for row in df.collect()}
        )


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path, "plain_messages")


@pytest.fixture
def output(tmp_path):
    return OutputConfig(str(tmp_path / "output"))


def plain(location, seconds=0, dwell=10):
    return message(f"1,t,1,1,{location},{dwell}", seconds)


def stamped(location, seconds=0, dwell=10, user=1):
    return message(f"{user},t,1,1,{location},{dwell},{at(seconds)}")


def run_with_restart(start_job, inbox, output, table):
    """Run a job over shuffled edge-case messages, with a restart that reprocesses a batch."""
    rows = generate_edge_case_tables()[table]
    Random(6).shuffle(rows)
    inbox.deliver(rows[:300])
    start_job().wait()
    inbox.deliver(rows[300:600])
    start_job().wait()
    delete_last_commits(output.folder)
    inbox.deliver(rows[600:])
    return start_job().wait()


def assert_timeseries(result_df, data_dir):
    actual = collect_sorted_tuples(result_df)
    expected = collect_sorted_tuples(run_sql(data_dir, EXACT_TIMESERIES_SQL))
    assert_rows_equal(
        [row[:7] + row[8:] for row in actual], [row[:7] + row[8:] for row in expected]
    )
    user_counts = [
        {row[:3]: row[7] for row in rows if row[7] is not None}
        for rows in (actual, expected)
    ]
    assert_estimates_within_tolerance(*user_counts)


def read_written_points(output):
    files = sorted(Path(output.path("points")).glob("*/[0-9]*/part-*"))
    return [line for path in files for line in path.read_text().splitlines()]


def test_keyed_reports_handle_out_of_order_data_restarts_and_reprocessed_batch(
    spark, inbox, output, awkward_dir
):
    result_df = run_with_restart(
        lambda: start_keyed_reports(spark, inbox.topic, output),
        inbox,
        output,
        "plain_messages",
    )
    assert_rows_equal(result_df, run_sql(awkward_dir, streams.KEYED_REPORTS_JOB_SQL))
    malformed_source = f"{sql.VALIDATED_PLAIN} WHERE reason IS NOT NULL"
    rejected_sql = f"SELECT msg_offset, payload, reason FROM {malformed_source}"
    quarantine_df = spark.read.parquet(output.path("quarantine"))
    assert_rows_equal(
        quarantine_df.select("msg_offset", "payload", "reason"),
        run_sql(awkward_dir, rejected_sql),
    )


def test_evicted_top_n_location_reverts_to_last_ranked_window(
    spark, inbox, output, capsys
):
    def run_and_collect_top_n():
        options = {"top_n": 1, "print_results": True, "store": store}
        reports_df = start_keyed_reports(spark, inbox.topic, output, **options).wait()
        top_n_df = reports_df.filter("report = 'top_n_locations'")
        return collect_sorted_tuples(top_n_df, "row_key", "window_start", "counts")

    store = FakeStore()
    inbox.deliver(
        [
            plain("a", 0),
            plain("a", 10, dwell=3),
            plain("a", 11, dwell=8),
            plain("b", 20),
        ]
    )
    assert run_and_collect_top_n() == [("a", at(10), 2), ("b", at(20), 1)]
    inbox.deliver(
        [plain("c", 10)] * 3 + [plain("c", 20)] * 2 + [plain("a", 5, dwell=99)]
    )
    assert run_and_collect_top_n() == [("a", at(0), 2), ("c", at(20), 2)]

    assert store["min_max"]["a"] == {"location_id": "a", "max": 8, "min": 3}
    assert store["mean"]["a"] == {"location_id": "a", "mean": 5.5}
    assert store["location_user_counts"]["c-1"] == {"user_location": "c-1", "counts": 2}
    assert store["top_n_locations"]["b"] == {"location_id": "b", "counts": None}
    assert {
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    } == store.keys()


def test_top_n_eviction_is_written_after_store_outage(spark, inbox, output):
    def run_job(*batches):
        inbox.deliver(*batches)
        start_keyed_reports(spark, inbox.topic, output, top_n=1, store=store).wait()

    store = FakeStore()
    run_job([plain("a")])
    store.refused = "top_n_locations"
    with pytest.raises(StreamingQueryException, match="the store is down"):
        run_job([plain("b")] * 2)
    store.refused = None
    run_job()
    counts = {
        location: row["counts"] for location, row in store["top_n_locations"].items()
    }
    assert counts == {"a": None, "b": 2}


def test_state_and_writes_per_trigger_do_not_grow_with_history(spark, inbox, output):
    written_counts = []
    for hour in range(3):
        times = range(3600 * hour, 3600 * hour + 200, 10)
        inbox.deliver(
            [message(f"{n},t,1,1,p{n % 2},5", t) for t in times for n in range(30)]
        )
        start_keyed_reports(spark, inbox.topic, output).wait()
        tables = [open_table(spark, output.path(name)) for name in REPORT_COLUMNS]
        written_counts.append([table.last_written().count() for table in tables])
    assert written_counts == [[2, 2, 30, 2]] * 3
    assert not Path(output.path("checkpoints/pairs/state")).exists()


def test_keyed_reports_can_stop_on_malformed_message(spark, inbox, output):
    # The second message is intentionally malformed.
    inbox.deliver([plain("a"), plain("a", dwell="long")])
    job = start_keyed_reports(
        spark, inbox.topic, output, max_per_trigger=1, stop_on_malformed=True
    )
    with pytest.raises(StreamingQueryException, match="offset 1: bad_time_spent"):
        job.wait()
    assert job.read().count() == 4


def test_timeseries_reports_match_batch_query(spark, data_dir):
    assert_timeseries(streams.timeseries_reports_job(spark, data_dir), data_dir)


def test_rate_limited_timeseries_reports_recover_after_restarts(
    spark, inbox, output, awkward_dir
):
    def start_job():
        return start_timeseries_reports(spark, inbox.topic, output, max_per_trigger=400)

    assert_timeseries(
        run_with_restart(start_job, inbox, output, "stamped_messages"), awkward_dir
    )


def test_points_are_written_only_for_changed_results(spark, inbox, output):
    inbox.deliver(
        [stamped("a b", 1, 9), stamped("c", 15, "n/a"), stamped("a b", 2, 10)]
    )
    start_timeseries_reports(spark, inbox.topic, output, max_per_trigger=2).wait()
    first_window = "window=2024-03-01T00:00:00Z"
    second_window = "window=2024-03-01T00:00:10Z"
    stats_prefix = (
        rf"statistics_3,location_id=a\ b,user=1,{first_window} avg_time_spent="
    )
    assert sorted(read_written_points(output)) == [
        rf"dist_users,location_id=a\ b,{first_window} distinct_users=1i 1709251200000000000",
        rf"dist_users,location_id=a\ b,{first_window} distinct_users=1i 1709251200000000000",
        f"dist_users,location_id=c,{second_window} distinct_users=1i 1709251210000000000",
        f"{stats_prefix}9.0,max_time_spent=9.0,min_time_spent=9.0 1709251200000000000",
        f"{stats_prefix}9.5,max_time_spent=10.0,min_time_spent=9.0 1709251200000000000",
        r"top_n_locations_v2,location_id=a\ b num_visits=1i,top_rank=1i 1709251200000000000",
        r"top_n_locations_v2,location_id=a\ b num_visits=2i,top_rank=1i 1709251200000000000",
        "top_n_locations_v2,location_id=c num_visits=1i,top_rank=1i 1709251210000000000",
    ]


def test_latest_top_n_points_match_report_tables(spark, inbox, output):
    for batch in ("ab", "cccdd", "aaaa"):
        inbox.deliver([stamped(location) for location in batch])
        result_df = start_timeseries_reports(spark, inbox.topic, output).wait()
        delete_last_commits(output.folder)
    lines = [
        line.split() for line in read_written_points(output) if line.startswith("top_n")
    ]
    assert {series[-1]: fields for series, fields, _ in lines} == {
        "a": "num_visits=5i,top_rank=1i",
        "b": "num_visits=1i,top_rank=0i",
        "c": "num_visits=3i,top_rank=2i",
        "d": "num_visits=2i,top_rank=0i",
    }
    top_n_df = result_df.filter("report = 'top_n_locations_v2'")
    assert collect_sorted_tuples(top_n_df, "location_id", "num_visits") == [
        ("a", 5),
        ("c", 3),
    ]


def test_lexicographic_min_max_and_changed_group_ranking_options(spark, inbox, output):
    inbox.deliver(
        [*(stamped("a", 0, dwell) for dwell in (9, 10, "n/a")), stamped("b", 0)]
    )
    inbox.deliver([stamped("c", 10)] * 2 + [stamped("d", 20)])
    options = {"text_order_extremes": True, "rank_changed_groups": True}
    result_df = start_timeseries_reports(spark, inbox.topic, output, **options).wait()
    stats_df = result_df.filter("report = 'statistics_3' AND location_id = 'a'")
    assert collect_sorted_tuples(
        stats_df, "avg_time_spent", "min_time_spent", "max_time_spent"
    ) == [(9.5, 10.0, 9.0)]
    top_n_df = result_df.filter("report = 'top_n_locations_v2'")
    top_locations = collect_sorted_tuples(
        top_n_df, "window_start", "location_id", "num_visits"
    )
    assert top_locations == [(at(0), "a", 3), (at(10), "c", 2)]


@pytest.mark.parametrize("measurement", ["statistics_3", "dist_users"])
def test_single_report_failure_stops_all_queries(spark, inbox, output, measurement):
    class FailingStore:
        def write(self, points_df, write_id):
            if points_df.filter(points_df.point.startswith(measurement)).count():
                raise OSError("the store is full")

    inbox.deliver([stamped("a")])
    live_output = OutputConfig(output.folder, interval_seconds=1)
    job = start_timeseries_reports(
        spark, inbox.topic, live_output, points=FailingStore()
    )
    with pytest.raises(StreamingQueryException, match="the store is full"):
        job.wait()
    assert not any(query.isActive for query in job.queries)


def test_failed_point_writes_are_retried_after_restart(spark, inbox, output):
    class UnavailableStore:
        def write(self, points_df, write_id):
            raise OSError("the store is down")

    inbox.deliver([stamped("a")])
    with pytest.raises(StreamingQueryException, match="the store is down"):
        start_timeseries_reports(
            spark, inbox.topic, output, points=UnavailableStore()
        ).wait()
    start_timeseries_reports(spark, inbox.topic, output).wait()
    measurements = sorted(
        line.partition(",")[0] for line in read_written_points(output)
    )
    assert measurements == ["dist_users", "statistics_3", "top_n_locations_v2"]


def test_archive_writes_each_message_exactly_once_across_restarts(
    spark, inbox, output, awkward_dir
):
    result_df = run_with_restart(
        lambda: landing.start_archive(spark, inbox.topic, output),
        inbox,
        output,
        "stamped_messages",
    )
    expected = run_sql(awkward_dir, streams.STREAM_ARCHIVE_CHECKINS_SQL)
    assert_rows_equal(result_df.select(*expected.column_names), expected)
    assert Path(output.path("archive/send_date=2024-02-29")).is_dir()
    assert {"check_in_time", "latitude"} < set(
        spark.read.parquet(output.path("archive")).columns
    )
    assert (b"\xed\xa0\x80",) in collect_sorted_tuples(
        spark.read.parquet(output.path("quarantine")), "payload"
    )


def test_downstream_job_can_start_on_empty_archive(spark, inbox, output, tmp_path):
    landing.start_archive(spark, inbox.topic, output).wait()
    checkins_df = stream_checkins(spark, output.path("archive"))
    downstream_job = visits.start_location_totals(
        checkins_df, OutputConfig(str(tmp_path / "live"), 0.2)
    )
    inbox.deliver([stamped("pier")])
    landing.start_archive(spark, inbox.topic, output).wait()
    assert collect_sorted_tuples(
        downstream_job.catch_up(), "location_id", "visits"
    ) == [("pier", 1)]


def test_rate_limited_copy_preserves_offset_order_and_resumes_with_new_messages(
    spark, inbox, output
):
    rows = generate_edge_case_tables()["stamped_messages"]
    for batch in (rows[:500], rows[500:], []):
        inbox.deliver(batch[::-1])
        landing.start_copy(spark, inbox.topic, output, max_per_trigger=200).wait()
    messages_df = open_table(spark, output.path("messages")).read()
    copied = collect_sorted_tuples(
        messages_df, "partition_no", "msg_offset", "trigger_no"
    )
    partition_offsets = [(row["partition_no"], row["msg_offset"]) for row in rows]
    assert [row[:2] for row in copied] == sorted(partition_offsets)
    assert copied == sorted(copied, key=lambda row: (row[0], row[2]))
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                messages_df.groupBy("trigger_no").count()
            )
        )
        == 200
    )
    with pytest.raises(ValueError, match="rate limit"):
        landing.start_copy(spark, inbox.topic, output)


def test_rate_limited_live_job_consumes_new_messages(spark, inbox, output):
    inbox.deliver([message("early")] * 3)
    job = landing.start_copy(
        spark, inbox.topic, OutputConfig(output.folder, 0.1), max_per_trigger=2
    )
    job.feeder.processAllAvailable()
    inbox.deliver([message("late")] * 4)
    copied = collect_sorted_tuples(job.catch_up(), "msg_offset", "trigger_no")
    assert copied == list(enumerate([0, 0, 1, 2, 2, 3, 3]))


def test_job_resumes_with_same_rate_limit_after_batch_failure(spark, inbox, output):
    batch_offsets = []
    failures = [OSError("made-up failure")]

    def process_batch(batch_df, write_id):
        if write_id.number == 1 and failures:
            raise failures.pop()
        batch_offsets.append(
            [offset for (offset,) in collect_sorted_tuples(batch_df, "msg_offset")]
        )

    def start_job(messages_df, job_output):
        return StreamJob(
            [job_output.each_batch(messages_df, "taken", process_batch)],
            lambda: batch_offsets,
        )

    inbox.deliver([message("text")] * 7)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        follow(spark, inbox.topic, output, 2, start_job).wait()
    assert follow(spark, inbox.topic, output, 2, start_job).wait() == [
        [0, 1],
        [2, 3],
        [4, 5],
        [6],
    ]


@pytest.mark.parametrize("interval_seconds", [None, 0.1])
def test_catchup_copies_full_backlog_at_most_one_quarter_per_trigger(
    spark, data_dir, interval_seconds
):
    summary = collect_sorted_tuples(
        streams.stream_rate_limited_catchup(spark, data_dir, None, interval_seconds)
    )
    aggregates = (
        "count(*), min(msg_offset), max(msg_offset), sum(octet_length(payload))::BIGINT"
    )
    expected_sql = f"SELECT partition_no, {aggregates} FROM stamped_messages GROUP BY 1"
    expected = run_sql(data_dir, expected_sql)
    assert_rows_equal([row[:5] for row in summary], expected)
    total = sum(row[1] for row in summary)
    [(trigger_count, max_batch_size)] = {row[5:] for row in summary}
    assert (
        max_batch_size <= (total + 3) // 4 and trigger_count * max_batch_size >= total
    )


def test_wall_clock_windows_close_once_even_when_topic_is_idle(
    spark, inbox, output, capsys
):
    inbox.deliver(
        [plain("a", dwell=1), plain("a", dwell=4), plain("b"), message("made-up junk")]
    )
    inbox.deliver([plain("c")] * 4)
    start_time = datetime.now(timezone.utc).replace(tzinfo=None)
    live_output = OutputConfig(output.folder, interval_seconds=0.2)
    options = {"print_results": True, "store": FakeStore()}
    job = wall_clock.start_wall_clock_reports(
        spark, inbox.topic, live_output, 1, 1, 4, **options
    )
    rows = collect_sorted_tuples(wall_clock.run_until_drained(job, window_seconds=1))

    assert all(-1 < (row[2] - start_time).total_seconds() < 120 for row in rows)
    metrics = {
        row[:2]: [value for value in row[3:] if value is not None] for row in rows
    }
    assert len(metrics) == len(rows) == len(capsys.readouterr().out.splitlines())
    assert metrics["min_max", "a"] == [4, 1] and metrics["mean", "a"] == [2.5]
    assert [metrics["location_user_counts", f"{name}-1"] for name in "abc"] == [
        [2],
        [1],
        [4],
    ]
    assert (
        metrics["top_n_locations", "c"] == [4]
        and ("top_n_locations", "b") not in metrics
    )
    for name in REPORT_COLUMNS:
        keys = {key for report, key in metrics if report == name}
        stored_rows = collect_sorted_tuples(open_table(spark, output.path(name)).read())
        assert {row[0] for row in stored_rows} == options["store"][name].keys() == keys
    assert collect_sorted_tuples(
        spark.read.parquet(output.path("quarantine")), "payload"
    ) == [(b"made-up junk",)]


def test_wall_clock_reports_can_stop_on_malformed_message(spark, inbox, output):
    inbox.deliver([message("made-up junk")])
    live_output = OutputConfig(output.folder, interval_seconds=0.2)
    job = wall_clock.start_wall_clock_reports(
        spark, inbox.topic, live_output, stop_on_malformed=True
    )
    with pytest.raises(StreamingQueryException, match="offset 0"):
        job.wait()


def test_wall_clock_reports_count_all_valid_messages(spark, awkward_dir):
    result_df = streams.stream_wall_clock_reports(spark, awkward_dir, window_seconds=1)
    counts_df = (
        result_df.filter("report = 'location_user_counts'")
        .groupBy("row_key")
        .sum("counts")
    )
    valid_groups_sql = f"FROM {sql.VALIDATED_PLAIN} WHERE reason IS NULL GROUP BY 1"
    expected = run_sql(
        awkward_dir,
        f"SELECT location_id || '-' || user_id, count(*) {valid_groups_sql}",
    )
    assert_rows_equal(counts_df, expected)


def test_console_sink_prints_new_messages_incrementally(spark, inbox, output, capsys):
    for text in ("first", "second"):
        inbox.deliver([message(text)])
        landing.start_console_sink(spark, inbox.topic, output).awaitTermination()
        assert json.loads(capsys.readouterr().out)["message"] == text
