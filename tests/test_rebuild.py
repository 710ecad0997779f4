"""Test rebuilding a keyed store by overwriting it from the archive."""

import pytest
from pyspark.sql import functions as F

from footfall.jobs.rebuild import rebuild_store
from footfall.sinks.stores import FolderStore
from footfall.sinks.tables import open_table
from tests.support import assert_rows_equal, at, checkin, make_df, collect_sorted_tuples

STORED_VALUES = {"pier": 10, "park": None, "closed": 10}


@pytest.fixture
def store(spark, tmp_path):
    rows = [
        {
            "location_id": key,
            "max_time_spent": max_dwell,
            "min_time_spent": 10,
            "written_at": at(999),
        }
        for key, max_dwell in STORED_VALUES.items()
    ]
    store = FolderStore(str(tmp_path))
    store.upsert("min_max", make_df(spark, "stored_min_max", rows))
    return store


def read_stored_locations(spark, store):
    return {
        row.location_id
        for row in open_table(spark, f"{store.path}/min_max").read().collect()
    }


def test_rebuild_removes_stale_keys_and_reports_status_per_key(spark, store):
    rows = [checkin("pier", 1, time_spent=99), checkin("pier", 10), checkin("pier", 19)]
    rows += [checkin("park", user_id=None), checkin("0", user_id=None), checkin(None)]
    archive_df = make_df(spark, "checkins", rows)
    expected = [
        ("min_max", "pier", "unchanged", 10, 10, None, at(20)),
        ("min_max", "park", "changed", 10, 10, None, at(10)),
        ("min_max", "0", "added", 10, 10, None, at(10)),
        ("location_user_counts", "pier-1", "added", None, None, 2, at(20)),
        ("min_max", "closed", "removed", None, None, None, None),
    ]
    assert_rows_equal(rebuild_store(archive_df, store, discard_contents=True), expected)
    assert read_stored_locations(spark, store) == {"pier", "park", "0"}
    expected_on_rerun = [(*row[:2], "unchanged", *row[3:]) for row in expected[:-1]]
    assert_rows_equal(
        rebuild_store(archive_df, store, discard_contents=True), expected_on_rerun
    )


def test_rejected_or_failed_rebuild_leaves_store_unchanged(spark, store):
    archive_df = make_df(spark, "checkins", [checkin("pier")])
    with pytest.raises(ValueError, match="min_max"):
        rebuild_store(archive_df, store)
    failing_df = archive_df.withColumn(
        "user_id", F.raise_error("no users").cast("long")
    )
    with pytest.raises(Exception, match="no users"):
        rebuild_store(failing_df, store, discard_contents=True)
    assert read_stored_locations(spark, store) == set(STORED_VALUES)
