"""Test file replay with a caller-supplied clock."""

from pyspark.sql import functions as F

from footfall.jobs.chain import replay_to_windows
from footfall.jobs.publish import ReplayClock
from footfall.sources.topics import FolderTopic
from tests.awkward_data import HEADER
from tests.support import assert_rows_equal, at, make_df

LINES = [
    ("b.csv", 7, "3,t,1,2,pier,many"),
    ("b.csv", 2, '3,t,1,2,"pier, north",4'),
    ("b.csv", 1, ""),
    ("a.csv", 1, HEADER),
    ("a.csv", 2, "1,t,1,2,pier, 2.5 "),
    ("a.csv", 9, '"2",t,1,2,"pier",4'),
]


def make_lines_df(spark):
    columns = ["file_name", "line_no", "line_text"]
    return make_df(
        spark, "checkin_file_lines", [dict(zip(columns, line)) for line in LINES]
    )


def test_replay_shares_clock_across_files_and_is_idempotent(strained, tmp_path):
    expected = [
        (at(0), "pier", 2, at(4), at(8), 3.25),
        (at(20), "pier", 1, at(20), at(20), None),
    ]
    for _ in range(2):
        report_df = replay_to_windows(
            make_lines_df(strained), str(tmp_path), ReplayClock(at(0), 0.25)
        )
        assert_rows_equal(report_df, expected)
    assert FolderTopic(f"{tmp_path}/topic").read(strained).count() == len(LINES)
    assert len(list(tmp_path.glob("checkpoints/windows/commits/[0-9]*"))) >= 3


def test_replay_accepts_column_expression_as_clock(spark, tmp_path):
    send_time = F.expr("TIMESTAMP '2024-03-01 00:00:00Z' + line_no * INTERVAL 1 SECOND")
    report_df = replay_to_windows(make_lines_df(spark), str(tmp_path), send_time)
    assert_rows_equal(report_df, [(at(0), "pier", 3, at(2), at(9), 3.25)])
