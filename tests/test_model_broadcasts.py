"""Tests that a model's total broadcast size stays within the limit across all iterations."""

from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.models.communities import find_communities
from footfall.models.dwell import DwellModel
from footfall.session import MAX_BROADCAST_BYTES
from tests.support import (
    assert_rows_equal,
    checkin,
    make_df,
    settings,
    collect_sorted_tuples,
)

# Enough to broadcast any user or location table from `checkins` once, but not on every iteration.
BROADCAST_LIMIT_BYTES = 20_000


@pytest.fixture
def checkins(spark):
    rng = Random(4)
    rows = [
        checkin(
            f"place {user % 4} {location}",
            user_id=user,
            time_spent=(1 + user % 7) * (1 + location),
        )
        for user in range(100)
        for location in rng.choices(range(50), k=20)
    ]
    return make_df(spark, "checkins", rows)


def assert_same_within_broadcast_limit(spark, monkeypatch, job):
    """Assert that the job's broadcasts total at most `BROADCAST_LIMIT_BYTES`, with unchanged output."""
    expected = collect_sorted_tuples(job())
    broadcast_dfs = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    with settings(spark, {MAX_BROADCAST_BYTES: str(BROADCAST_LIMIT_BYTES)}):
        assert_rows_equal(job(), expected)
    assert 0 < sum(df.toArrow().nbytes for df in broadcast_dfs) <= BROADCAST_LIMIT_BYTES


def test_dwell_model_iterations_share_one_broadcast_limit(spark, monkeypatch, checkins):
    assert_same_within_broadcast_limit(
        spark, monkeypatch, lambda: DwellModel.fit(checkins).predict(checkins)
    )


def test_community_detection_iterations_share_one_broadcast_limit(
    spark, monkeypatch, checkins
):
    assert_same_within_broadcast_limit(
        spark, monkeypatch, lambda: find_communities(checkins)
    )
