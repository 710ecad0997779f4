"""Test location similarity and encounters against hand-computed and brute-force results."""

import random
from collections import defaultdict
from pathlib import Path

import pytest

from footfall.reports.affinity import encounters_per_user, most_similar_locations
from footfall.session import MAX_TASK_ROWS, MIN_PIECE_ROWS
from tests.support import (
    assert_rows_equal,
    checkin,
    count_file_scans,
    make_df,
    settings,
    collect_sorted_tuples,
)


def find_similar_brute_force(visits, top_n):
    visitors = defaultdict(set)
    for user, location in visits:
        visitors[location].add(user)
    for location, users in visitors.items():
        scores = [
            (
                -len(users & other_users) / len(users | other_users),
                -len(users & other_users),
                other_location,
            )
            for other_location, other_users in visitors.items()
            if other_location != location and users & other_users
        ]
        for rank, (neg_similarity, neg_overlap, other_location) in enumerate(
            sorted(scores)[:top_n], 1
        ):
            yield location, rank, other_location, -neg_overlap, -neg_similarity


# These thresholds yield no high-fanout users, three of them, and more than fit in a bitmask.
@pytest.mark.parametrize("piece_rows", [25_000, 100, 4])
def test_similar_locations_are_exact_for_any_number_of_high_fanout_users(
    spark, piece_rows
):
    rng = random.Random(3)
    fanouts = [100, 60, 40, *(rng.randint(1, 6) for _ in range(120))]
    visits = [
        (user, f"place {location}")
        for user, fanout in enumerate(fanouts)
        for location in rng.sample(range(120 if user < 3 else 70), fanout)
    ]
    checkins_df = make_df(
        spark,
        "checkins",
        [checkin(location, user_id=user) for user, location in 2 * visits],
    )
    with settings(spark, {MIN_PIECE_ROWS: str(piece_rows)}):
        assert_rows_equal(
            most_similar_locations(checkins_df, 3), find_similar_brute_force(visits, 3)
        )


def test_user_visiting_every_location_does_not_cause_pair_explosion(spark):
    checkins_df = spark.range(100_000).selectExpr(
        "lpad(id, 6, '0') AS location_id", "7L AS user_id"
    )
    similar_df = most_similar_locations(checkins_df, 2)
    assert collect_sorted_tuples(
        similar_df.groupBy("top_rank", "similar_location").count()
    ) == [
        (1, "000000", 99_999),
        (1, "000001", 1),
        (2, "000001", 99_998),
        (2, "000002", 2),
    ]


def list_shuffle_files(spark):
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for local_dir in block_manager.localDirsString()
        for file in Path(local_dir).glob("*/*.data")
    }


def test_shuffle_bytes_per_location_pair_stay_small_with_long_ids(spark):
    rng, n_users, fanout = random.Random(5), 40, 100
    locations = [rng.randbytes(64).hex() for _ in range(1000)]
    visits = [
        (user, location)
        for user in range(n_users)
        for location in rng.sample(locations, fanout)
    ]
    checkins_df = make_df(
        spark,
        "checkins",
        [checkin(location, user_id=user) for user, location in visits],
    )
    existing_files = list_shuffle_files(spark)
    actual = collect_sorted_tuples(most_similar_locations(checkins_df))
    shuffle_bytes = sum(
        file.stat().st_size for file in list_shuffle_files(spark) - existing_files
    )
    assert shuffle_bytes < 12 * n_users * fanout**2
    assert_rows_equal(actual, find_similar_brute_force(visits, 5))


def test_locations_with_common_visitors_share_shuffled_lists(spark):
    rng, n_users, fanout = random.Random(6), 100, 40
    clusters = [[rng.randbytes(8).hex() for _ in range(80)] for _ in range(10)]
    visits = [
        (user, location)
        for user in range(n_users)
        for location in rng.sample(clusters[user % 10], fanout)
    ]
    checkins_df = make_df(
        spark,
        "checkins",
        [checkin(location, user_id=user) for user, location in visits],
    )
    existing_files = list_shuffle_files(spark)
    with settings(spark, {MAX_TASK_ROWS: "4000"}):
        actual = collect_sorted_tuples(most_similar_locations(checkins_df))
    shuffle_bytes = sum(
        file.stat().st_size for file in list_shuffle_files(spark) - existing_files
    )
    assert shuffle_bytes < 4 * n_users * fanout**2
    assert_rows_equal(actual, find_similar_brute_force(visits, 5))


def test_similar_locations_ignore_duplicates_and_rows_without_user_or_location(
    strained,
):
    visits = [
        (user, location)
        for user in range(80)
        for location in ("hub", "", " 0")[: user % 3 + 1]
    ]
    visits += [(user, f"corner {user // 2}") for user in range(82)]
    invalid_visits = [(None, "hub"), (1, None), (None, None), (1, "0")]
    rows = [
        checkin(location, user_id=user)
        for user, location in 2 * visits + invalid_visits
    ]
    similar_df = most_similar_locations(make_df(strained, "checkins", rows))
    assert_rows_equal(similar_df, find_similar_brute_force(visits, 5))


def test_encounters_are_overlaps_with_other_users_at_the_same_location(strained):
    rows = [
        checkin("pier", 0, checkin_id=100),
        checkin("pier", 0, checkin_id=100),
        checkin("pier", 60),
        checkin("pier", 570, user_id=2),
        checkin("pier", 1170, user_id=3),
        checkin("park", 0, user_id=3),
        checkin("park", 0, user_id=3),
        checkin("pier", 0, user_id=4, time_spent=1441),
        checkin("0", 0, user_id=4),
    ]
    expected = [(1, 2, 0, 2, 2.0), (2, 1, 0, 2, 2.0), (3, 3, 3, 0, 0.0)]
    assert_rows_equal(
        encounters_per_user(make_df(strained, "checkins", rows)), expected
    )


def test_encounters_in_split_location_are_exact_and_use_three_scans(strained):
    rng = random.Random(8)
    visits = [
        (rng.randrange(4), rng.randrange(90), rng.randint(1, 40)) for _ in range(200)
    ]
    rows = [
        checkin(
            "pier", 60 * start, checkin_id=checkin_id, user_id=user, time_spent=duration
        )
        for checkin_id, (user, start, duration) in enumerate(visits)
    ]
    required_columns = ["user_id", "location_id", "check_in_time", "time_spent"]
    invalid_rows = [checkin("pier") | {name: None} for name in required_columns]
    checkins_df = make_df(strained, "checkins", 2 * rows + invalid_rows)
    actual = []
    n_scans = count_file_scans(
        strained,
        lambda: actual.extend(collect_sorted_tuples(encounters_per_user(checkins_df))),
    )

    expected = defaultdict(list)
    for user, start, duration in visits:
        overlaps = [
            min(start + duration, s + d) - max(start, s)
            for u, s, d in visits
            if u != user
        ]
        encounter_minutes = [minutes for minutes in overlaps if minutes > 0]
        expected[user].append(
            (
                1,
                not encounter_minutes,
                len(encounter_minutes),
                float(sum(encounter_minutes)),
            )
        )
    assert_rows_equal(
        actual,
        [
            (user, *map(sum, zip(*visit_metrics)))
            for user, visit_metrics in expected.items()
        ],
    )
    assert n_scans == 3


def test_no_encounters_without_valid_visits(spark):
    for rows in ([], [checkin(None)]):
        assert (
            collect_sorted_tuples(encounters_per_user(make_df(spark, "checkins", rows)))
            == []
        )


def test_counts_concurrent_visits_without_pair_explosion_or_overflow(spark):
    n_users = 50_000
    checkins_df = make_df(
        spark, "checkins", [checkin("arena", user_id=n) for n in range(n_users)]
    )
    metrics_df = encounters_per_user(checkins_df).drop("user_id").distinct()
    assert collect_sorted_tuples(metrics_df) == [
        (1, 0, n_users - 1, 10.0 * (n_users - 1))
    ]
