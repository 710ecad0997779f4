"""Tests that the as-of join of check-ins to min/max dwell times is independent of batch size."""

import pytest

from footfall.sinks.tables import open_table
from footfall.streaming.enrichment import start_enriched_checkins
from footfall.streaming.runner import OutputConfig
from tests.support import (
    Inbox,
    at,
    checkin,
    delete_last_commits,
    make_df,
    collect_sorted_tuples,
)

STORED_ROWS = [
    {
        "location_id": "pier",
        "max_time_spent": None,
        "min_time_spent": 1,
        "written_at": at(25),
    },
    {
        "location_id": "park",
        "max_time_spent": 99,
        "min_time_spent": 98,
        "written_at": at(10),
    },
]
# Check-ins in arrival order, each with its expected (written_at, max_time_spent, min_time_spent).
ARRIVAL_CASES = [
    (checkin("pier", 1, time_spent=5), (None, None, None)),
    (checkin("park", 2, time_spent=4), (None, None, None)),
    (checkin("pier", 3, time_spent=7), (None, None, None)),
    (checkin("park", 10, time_spent=6), (at(10), 4, 4)),
    (checkin("pier", 11, time_spent=None), (at(10), 7, 5)),
    (checkin("pier", 24, time_spent=2), (at(10), 7, 5)),
    (checkin("pier", 25, time_spent=3), (at(25), None, 1)),
    (checkin("pier", 70, time_spent=9), (at(30), 3, 2)),
]


@pytest.mark.parametrize("batch_size", [1, 3])
def test_enriches_each_checkin_exactly_once_with_point_in_time_min_max(
    spark, tmp_path, batch_size
):
    inbox = Inbox(tmp_path)
    output = OutputConfig(str(tmp_path / "out"))
    stored_df = make_df(spark, "stored_min_max", STORED_ROWS)
    rows = [row for row, _ in ARRIVAL_CASES]
    batches = [
        rows[offset : offset + batch_size] for offset in range(0, len(rows), batch_size)
    ]

    start_enriched_checkins(
        inbox.deliver(*batches[:2]).stream(spark), output, stored_df
    ).wait()
    delete_last_commits(output.folder)
    job = start_enriched_checkins(
        inbox.deliver(*batches[2:]).stream(spark), output, stored_df
    )

    actual = collect_sorted_tuples(
        job.wait(), "checkin_id", "written_at", "max_time_spent", "min_time_spent"
    )
    assert actual == [
        (checkin_id, *expected)
        for checkin_id, (_, expected) in enumerate(ARRIVAL_CASES)
    ]
    assert open_table(spark, output.path("memory")).read().count() == 2
