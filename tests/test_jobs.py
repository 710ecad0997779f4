"""Tests for batch job outputs and rerun behavior."""

import csv
from collections import defaultdict
from datetime import datetime, timezone
from pathlib import Path
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from footfall.jobs import chain, load, maintain, publish, repair, rollups
from footfall.jobs.points import write_statistics_points
from footfall.operators.parsing import parse_plain, get_rejected_plain
from footfall.operators.windows import BY_SEND_TIME, Windows
from footfall.plans import files, sql, stored, windows
from footfall.reports.timing import is_late
from footfall.reports.windowed import location_statistics
from footfall.sinks.tables import open_table
from footfall.sources.tables import read_checkins, read_table
from footfall.sources.topics import FolderTopic
from footfall.workspace import pin
from tests.awkward_data import HEADER, generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    at,
    checkin,
    count_file_scans,
    make_df,
    message,
    run_sql,
    collect_sorted_tuples,
)

DAY = 86_400


def make_file_lines_df(spark, file_name, *lines):
    rows = [{"file_name": file_name, "line_text": line} for line in lines]
    return make_df(spark, "checkin_file_lines", rows)


def utc_now():
    return datetime.now(timezone.utc).replace(tzinfo=None)


def test_publish_appends_current_timestamp_to_each_message(spark, data_dir):
    started_at = utc_now()
    published = collect_sorted_tuples(files.publish_stamped_messages(spark, data_dir))
    lines = collect_sorted_tuples(read_table(spark, data_dir, "checkin_file_lines"))
    expected_bodies = [
        (*line_key, ",".join(next(csv.reader([line])))) for *line_key, line in lines
    ]
    assert [row[:3] for row in published] == expected_bodies
    timestamps = [started_at, *(row[3] for row in published), utc_now()]
    assert timestamps == sorted(timestamps)
    for *_, body, timestamp, payload in published:
        assert payload == f"{body},{timestamp:%Y-%m-%d %H:%M:%S.%f}"


def test_republish_appends_and_reports_only_new_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    lines_df = make_file_lines_df(spark, "f", HEADER, "caf\u00e9", "", '"user",x')
    for _ in range(2):
        assert collect_sorted_tuples(
            publish.publish_without_headers(lines_df, topic)
        ) == [("f", 2, 2, 5)]
    assert (
        len(set(collect_sorted_tuples(topic.read(spark), "partition_no", "msg_offset")))
        == 4
    )


def test_dump_to_file_or_stdout_tolerates_undecodable_messages(spark, tmp_path, capsys):
    # The first payload is intentionally invalid UTF-8.
    messages_df = make_df(
        spark, "stamped_messages", [message(b"\xff"), message("two\nlines")]
    )
    publish.dump_messages(messages_df, str(tmp_path / "dump"))
    dump_df = spark.read.json(str(tmp_path / "dump"))
    assert collect_sorted_tuples(dump_df, "msg_offset", "message") == [
        (0, None),
        (1, "two\nlines"),
    ]
    publish.dump_messages(messages_df)
    assert ["two" in line for line in capsys.readouterr().out.splitlines()] == [
        False,
        True,
    ]


def test_replay_totals_match_source_files(spark, data_dir):
    records_sql = f"(SELECT string_split(message, ',') AS f FROM {sql.FILE_RECORDS})"
    valid_predicate = "len(f) = 6 AND f[1] <> 'user' AND f[5] <> '0'"
    visits = run_sql(
        data_dir,
        f"SELECT f[5], {sql.number('f[6]')} FROM {records_sql} WHERE {valid_predicate}",
    )
    dwell_by_location = defaultdict(list)
    for location, dwell in collect_sorted_tuples(visits):
        dwell_by_location[location].append(dwell)
    expected = []
    for location, values in dwell_by_location.items():
        non_null_values = [value for value in values if value is not None]
        metrics = [
            agg_fn(non_null_values) if non_null_values else None
            for agg_fn in (fmean, min, max)
        ]
        expected.append((location, len(values), *metrics))
    totals = collect_sorted_tuples(files.replay_files_to_reports(spark, data_dir))
    assert_rows_equal([row[:-1] for row in totals], expected)
    assert all(1 <= row[-1] <= row[1] for row in totals)


def test_send_times_must_be_monotonic(spark, tmp_path):
    lines_df = make_file_lines_df(spark, "f", "a", "b", "c")
    topic = FolderTopic(str(tmp_path))
    send_time = publish.fixed_rate_send_time(
        4, start=F.lit("2024-03-01 00:00:00Z").cast("timestamp")
    )
    timestamps = collect_sorted_tuples(
        publish.publish_stamped(lines_df, topic, send_time), "time_stamp"
    )
    assert timestamps == [(at(0),), (at(0.25),), (at(0.5),)]
    with pytest.raises(ValueError, match="line 3 of f"):
        publish.publish_stamped(
            lines_df, topic, F.timestamp_seconds(F.col("line_no") % 3)
        )


def test_replay_weights_window_means_by_visit_count(spark, tmp_path):
    # Each window spans four lines, so only the long visit is separated from all other visits.
    lines_df = make_file_lines_df(
        spark, "f", *["1,t,1,1,pier,10"] * 4, *[""] * 4, "1,t,1,1,pier,60"
    )
    totals_df = chain.replay_to_totals(lines_df, str(tmp_path), lines_per_second=0.4)
    [(*metrics, window_count)] = collect_sorted_tuples(totals_df)
    assert metrics == ["pier", 5, 20.0, 10.0, 60.0] and window_count in (2, 3)


def test_load_accepts_out_of_order_lines_and_rejects_modified_lines(spark, tmp_path):
    lines = [f"{user},t,1,1,a,5" for user in range(1, 6)]
    lines_df = make_file_lines_df(spark, "f", *lines)
    load.load_files(lines_df.filter("line_no >= 4"), str(tmp_path))
    assert collect_sorted_tuples(
        load.load_files(lines_df, str(tmp_path)), "user_id"
    ) == [(n,) for n in range(1, 6)]
    for modified_line in ("9,t,1,1,a,5", "made-up junk"):
        with pytest.raises(ValueError, match="line 1 of f has changed"):
            load.load_files(
                make_file_lines_df(spark, "f", modified_line, *lines[1:], lines[0]),
                str(tmp_path),
            )
    assert open_table(spark, f"{tmp_path}/checkins").read().count() == 5


def test_merge_corrections_prunes_unaffected_date_partitions(spark, tmp_path):
    history = [
        checkin(location, day * DAY + 5) for day in range(3) for location in "ab"
    ]
    load.merge_corrections([make_df(spark, "checkins", history)], str(tmp_path))
    for unaffected_file in tmp_path.glob(
        "versions/rows-*/check_in_date=2024-03-0[13]/part-*"
    ):
        unaffected_file.write_text("corrupted on purpose")
    corrections_df = make_df(spark, "checkins", [checkin("a", DAY + 5, checkin_id=9)])
    merged_df = load.merge_corrections([corrections_df], str(tmp_path))
    assert collect_sorted_tuples(
        merged_df.filter("versions > 1"), "checkin_id", "versions"
    ) == [(9, 2)]


def test_merge_corrections_scans_input_once_for_all_three_tables(spark, tmp_path):
    checkins_df = pin(
        make_df(spark, "checkins", [checkin("a"), checkin("a"), checkin(None)])
    )
    cached_rdd_ids_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert (
        count_file_scans(
            spark, lambda: load.merge_corrections([checkins_df], str(tmp_path))
        )
        == 1
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids_before


def test_merge_corrections_handles_duplicates_nulls_and_empty_batches(spark, tmp_path):
    null_send_time_row = checkin("a", checkin_id=5, time_stamp=None, time_spent=None)
    corrections = [checkin("a", checkin_id=2, time_spent=minutes) for minutes in (7, 8)]
    null_location_row = checkin(None, checkin_id=3, latitude=1.5)
    first_batch = 2 * [
        null_send_time_row,
        null_location_row,
        checkin("0", checkin_id=4),
    ]
    batches = [
        make_df(spark, "checkins", rows)
        for rows in ([], first_batch, [], [null_send_time_row, *corrections])
    ]
    merged_df = load.merge_corrections(batches, str(tmp_path))
    assert collect_sorted_tuples(merged_df) == [
        (1, at(0), "0", 4, 10, at(0), 1),
        (1, at(0), "a", 2, 8, at(0), 3),
    ]
    versions_df = open_table(spark, f"{tmp_path}/versions").read()
    assert collect_sorted_tuples(versions_df, "checkin_id") == [
        (2,),
        (2,),
        (4,),
        (5,),
        (5,),
    ]
    quarantine_df = open_table(spark, f"{tmp_path}/quarantine").read()
    assert collect_sorted_tuples(quarantine_df) == [
        (3, 1, at(0), 1.5, None, None, 10, at(0), at(0))
    ]


def test_reload_appends_only_new_lines(spark, tmp_path):
    lines = [HEADER, '1,t,1,1,"a,b",5', "x,t,1,1,a,5", "", "1,t,1,1,a", "1,t,1,1,a,5.5"]
    for _ in range(2):
        assert (
            load.load_files(
                make_file_lines_df(spark, "f", *lines), str(tmp_path)
            ).count()
            == 1
        )
    extended_df = make_file_lines_df(spark, "f", *lines, "2,t,1,1,0, 6")
    loaded_df = load.load_files(
        extended_df.union(make_file_lines_df(spark, "g", "3,t,1,1,,7")), str(tmp_path)
    )
    assert collect_sorted_tuples(loaded_df, "user_id", "location_id") == [
        (1, "a,b"),
        (2, "0"),
        (3, ""),
    ]
    assert collect_sorted_tuples(
        open_table(spark, f"{tmp_path}/quarantine").read()
    ) == [
        ("f", 3, "bad_user", lines[2]),
        ("f", 5, "wrong_field_count", lines[4]),
        ("f", 6, "bad_time_spent", lines[5]),
    ]


def test_merge_corrections_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    rows = generate_edge_case_tables()["checkins"]
    Random(4).shuffle(rows)
    batches = [
        make_df(spark, "checkins", batch)
        for batch in (rows[1500:], rows[:900], rows[700:1500])
    ]
    merged_df = load.merge_corrections([*batches, batches[0]], str(tmp_path))
    assert_rows_equal(
        merged_df, run_sql(awkward_dir, stored.MERGE_CHECKIN_CORRECTIONS_SQL)
    )
    null_key_ids = {
        row["checkin_id"] for row in rows if None in map(row.get, load.CHECKIN_KEY)
    }
    quarantine_df = open_table(spark, f"{tmp_path}/quarantine").read()
    assert [
        checkin_id
        for (checkin_id,) in collect_sorted_tuples(quarantine_df, "checkin_id")
    ] == sorted(null_key_ids)


def test_rebuild_overwrites_existing_reports(spark, tmp_path):
    maintain.rebuild_reports(
        make_df(spark, "checkins", [checkin("old", 50)]), str(tmp_path)
    )
    rows = [
        checkin("a", time_spent=4),
        checkin("a"),
        checkin("a", user_id=2, time_spent=None),
    ]
    maintain.rebuild_reports(make_df(spark, "checkins", rows), str(tmp_path))
    group_key = (at(0), at(10), "a")
    expected = {
        "statistics": [
            (*group_key, 1, 7.0, 4, 10, 2),
            (*group_key, 2, None, None, None, 1),
        ],
        "location_user_counts": [(*group_key, 2)],
        "top_n_locations": [(*group_key, 3)],
    }
    for table_name, expected_rows in expected.items():
        assert_rows_equal(
            open_table(spark, f"{tmp_path}/{table_name}").read(), expected_rows
        )


def test_min_max_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    checkins_df = read_checkins(spark, awkward_dir)
    initial_df = read_table(spark, awkward_dir, "stored_min_max")
    first_run = collect_sorted_tuples(
        maintain.upsert_extremes(checkins_df, str(tmp_path), initial_df)
    )
    second_run = collect_sorted_tuples(
        maintain.upsert_extremes(checkins_df, str(tmp_path), initial_df)
    )
    assert {row[-1] for row in first_run} == {"inserted", "updated", "kept"}
    assert [row[:-1] for row in first_run] == [row[:-1] for row in second_run]


def test_backfilled_report_matches_full_recompute(spark, awkward_dir, tmp_path):
    checkins_df = read_checkins(spark, awkward_dir)
    late_predicate = is_late(BY_SEND_TIME, 10)
    repaired_path = str(tmp_path / "repaired")
    recomputed_path = str(tmp_path / "whole")
    maintain.publish_window_report(checkins_df, recomputed_path)
    late_df = checkins_df.filter(late_predicate)
    for _ in range(2):
        maintain.publish_window_report(
            checkins_df.filter(~late_predicate), repaired_path
        )
        assert (
            maintain.repair_window_report(late_df, repaired_path, "monday").count() > 0
        )
        assert (
            maintain.repair_window_report(late_df, repaired_path, "monday").count() == 0
        )
        assert_rows_equal(
            open_table(spark, repaired_path).read(),
            collect_sorted_tuples(open_table(spark, recomputed_path).read()),
        )


def test_daily_rerun_overwrites_only_affected_date_partitions(spark, tmp_path):
    initial_rows = [checkin("a", 0), checkin("a", DAY), checkin("gone", DAY)]
    maintain.write_daily_report(make_df(spark, "checkins", initial_rows), str(tmp_path))
    rerun_df = make_df(spark, "checkins", [checkin("a", DAY)] * 3)
    report_df = maintain.write_daily_report(rerun_df, str(tmp_path))
    actual = collect_sorted_tuples(
        report_df.select(F.day("visit_date"), "location_id", "num_visits")
    )
    assert actual == [(1, "a", 1), (2, "a", 3)]


def test_incremental_daily_report_uses_history_to_identify_returning_users(
    spark, tmp_path
):
    history_df = make_df(
        spark, "checkins", [checkin("a", 0), checkin("a", DAY), checkin("b", DAY)]
    )
    report_df = maintain.write_daily_report(
        history_df, str(tmp_path), since=at(DAY).date()
    )
    user_counts = collect_sorted_tuples(
        report_df, "location_id", "new_users", "returning_users"
    )
    assert user_counts == [("a", 0, 1), ("b", 1, 0)]


@pytest.mark.parametrize(
    "store, roll_up",
    [
        (rollups.store_dwell_partials, rollups.roll_up_dwell),
        (rollups.store_visitor_sketches, rollups.roll_up_visitors),
    ],
    ids=["dwell", "visitors"],
)
def test_rollup_of_incremental_loads_matches_full_load(
    spark, awkward_dir, tmp_path, store, roll_up
):
    rows = generate_edge_case_tables()["checkins"]
    for load_id, batch in [
        ("monday", rows[:900]),
        ("tuesday", rows[900:]),
        ("monday", rows[:900]),
    ]:
        incremental_df = store(
            make_df(spark, "checkins", batch), str(tmp_path / "grown"), load_id
        )
    full_df = store(read_checkins(spark, awkward_dir), str(tmp_path / "whole"))
    assert_rows_equal(roll_up(incremental_df), collect_sorted_tuples(roll_up(full_df)))


@pytest.mark.parametrize("seconds, slide", [(60, 10), (50, 20), (30, 30)])
def test_sliding_windows_from_partials_match_direct_aggregation(
    spark, awkward_dir, tmp_path, seconds, slide
):
    checkins_df = read_checkins(spark, awkward_dir)
    sliding_windows = Windows("arrived_at", seconds, slide)
    partials_df = rollups.store_dwell_partials(checkins_df, str(tmp_path))
    actual_df = rollups.moving_dwell(partials_df, sliding_windows).withColumnRenamed(
        "visits", "counts"
    )
    expected_df = location_statistics(checkins_df, sliding_windows)
    assert_rows_equal(
        actual_df.select(*expected_df.columns), collect_sorted_tuples(expected_df)
    )
    with pytest.raises(ValueError, match="multiples of 10"):
        rollups.moving_dwell(partials_df, Windows("arrived_at", seconds + 5, slide))


def test_repairs_only_unambiguous_messages(spark, tmp_path):
    # All of these messages are intentionally malformed.
    repairable = {
        " 7 ,t,1.5,2.5,pier, 9": "7,t,1.5,2.5,pier,9",
        "7,t,1.5,2.5,pier,9.5": "7,t,1.5,2.5,pier,10",
        "7,t,30,31,104.6,pier,9": "7,t,30.31,104.6,pier,9",
        "7,t,1.5S,2.5E,pier,9": "7,t,-1.5,2.5,pier,9",
        "7,t,,n/a,pier,9": "7,t,NaN,NaN,pier,9",
    }
    unrepairable = [
        "guest,t,1,1,pier,9",
        "7,t,1,1,pier,",
        "7,t,1.5,2.5,a,b,9",
        HEADER,
        b"\xff",
    ]
    messages_df = make_df(
        spark, "plain_messages", map(message, [*repairable, *unrepairable])
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    ledger_path = f"{tmp_path}/ledger"
    repaired_df = repair.replay_repaired_messages(
        get_rejected_plain(messages_df), topic, ledger_path
    )
    assert repair.replay_repaired_messages(
        get_rejected_plain(messages_df), topic, ledger_path
    ).isEmpty()
    assert dict(collect_sorted_tuples(repaired_df, "message", "repaired")) == repairable
    assert parse_plain(topic.read(spark), stop_on_malformed=True).count() == len(
        repairable
    )


def test_rendered_points_match_dwell_statistics(spark, data_dir):
    statistics = collect_sorted_tuples(
        run_sql(data_dir, windows.DWELL_STATS_BY_USER_LOCATION_SQL)
    )
    escapes = str.maketrans({",": r"\,", " ": r"\ ", "=": r"\=", "\t": r"\t"})
    expected = []
    for start, _, user, location, mean_dwell, min_dwell, max_dwell in statistics:
        tag = f",location_id={location.translate(escapes)}" if location else ""
        series_key = f"statistics_3{tag},user={user},window={start.isoformat()}Z"
        expected += (
            []
            if mean_dwell is None
            else [(start, location, user, series_key, mean_dwell, max_dwell, min_dwell)]
        )
    rendered = collect_sorted_tuples(stored.render_statistics_points(spark, data_dir))
    assert_rows_equal([row[:-1] for row in rendered], expected)
    for *_, series_key, mean_dwell, max_dwell, min_dwell, point in rendered:
        fields = [
            field.split("=")
            for field in point.removeprefix(f"{series_key} ").split(",")
        ]
        assert [(name, float(value)) for name, value in fields] == [
            ("avg_time_spent", mean_dwell),
            ("max_time_spent", max_dwell),
            ("min_time_spent", min_dwell),
        ]


def test_points_are_written_one_per_line(spark, tmp_path):
    checkins_df = make_df(spark, "checkins", [checkin("two\nlines"), checkin("")])
    points_df = write_statistics_points(checkins_df, str(tmp_path / "points"))
    output_text = "".join(
        path.read_text() for path in Path(tmp_path).glob("points/part-*")
    )
    assert [
        (line,) for line in sorted(output_text.splitlines())
    ] == collect_sorted_tuples(points_df, "point")
