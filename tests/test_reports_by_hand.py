"""Test reports on small check-in datasets against hand-computed results."""

from datetime import date, datetime

import pytest

from footfall.reports import activity, movement, quality
from tests.support import assert_rows_equal, checkin, make_df, collect_sorted_tuples

WEEK = 7 * 86_400
UNSET_CLOCK_TIME = datetime(1970, 1, 1, 0, 0, 7)


def test_dwell_outliers_are_detected_per_location_regardless_of_sample_size(spark):
    rows = [checkin("cafe", time_spent=dwell) for dwell in [10, 20] * 40 + [80, 81, 2]]
    rows += [checkin("hotel", time_spent=dwell) for dwell in [600] * 20 + [15]]
    rows += [checkin("kiosk", time_spent=dwell) for dwell in (12, 15, 2147483647, None)]
    outliers_df = quality.find_dwell_outliers(make_df(spark, "checkins", rows)).drop(
        "checkin_id"
    )
    assert collect_sorted_tuples(outliers_df) == [
        ("cafe", 2, 10, 20),
        ("cafe", 81, 10, 20),
        ("hotel", 15, 600, 600),
        ("kiosk", 2147483647, 10, 20),
    ]
    invalid_only_df = make_df(spark, "checkins", [checkin("kiosk", time_spent=-1)])
    assert collect_sorted_tuples(quality.find_dwell_outliers(invalid_only_df)) == [
        (0, "kiosk", -1, None, None)
    ]


def test_retention_cohort_is_week_of_first_valid_visit(spark):
    rows = [
        checkin("a", check_in_time=UNSET_CLOCK_TIME),
        checkin("a", 0),
        checkin("a", 2 * WEEK),
    ]
    rows += [checkin("a", 0, user_id=2), checkin("a", WEEK, user_id=3)]
    rows += [checkin("a", user_id=4, check_in_time=UNSET_CLOCK_TIME)]
    first_week = date(2024, 2, 26)
    second_week = date(2024, 3, 4)
    expected = [
        (first_week, 0, 2, 1.0),
        (first_week, 2, 1, 0.5),
        (second_week, 0, 1, 1.0),
    ]
    assert_rows_equal(activity.retention(make_df(spark, "checkins", rows)), expected)


def test_defects_are_counted_by_type(spark):
    coordinates = {"latitude": 48.2, "longitude": 16.4}
    rows = [
        checkin("a", **coordinates),
        checkin("0", user_id=None, time_spent=0, **coordinates),
        checkin(
            None,
            check_in_time=UNSET_CLOCK_TIME,
            time_spent=None,
            latitude=0.0,
            longitude=0.0,
        ),
        checkin(
            "a", check_in_time=None, time_stamp=datetime(2024, 3, 2), **coordinates
        ),
    ]
    shares = dict(
        collect_sorted_tuples(
            quality.profile_defects(make_df(spark, "checkins", rows)), "defect", "share"
        )
    )
    assert (shares.pop("unknown_location"), shares.pop("no_time_stamp")) == (0.5, 0)
    assert list(shares.values()) == [0.25] * 7


def test_id_variants_map_to_most_frequent_spelling(spark):
    ids = ["caf\u00e9"] * 3 + ["cafe\u0301", "CAF\u00c9 ", "cafe", "b", "B"]
    variants_df = quality.find_id_variants(
        make_df(spark, "checkins", map(checkin, ids))
    )
    expected = [
        ("CAF\u00c9 ", 1, ids[0], 3),
        ("cafe\u0301", 1, ids[0], 3),
        ("b", 1, "B", 1),
    ]
    assert_rows_equal(variants_df, expected)


def test_travel_range_handles_antimeridian_crossing(spark):
    rows = [
        checkin("a", latitude=0.0, longitude=longitude)
        for longitude in (179.0, -179.0, 999.0)
    ]
    ranges_df = movement.travel_ranges(make_df(spark, "checkins", rows))
    [(_, visits, latitude, longitude, km)] = collect_sorted_tuples(ranges_df)
    # One degree of longitude at the equator is 111.2 km.
    assert (visits, latitude, abs(longitude), km) == pytest.approx(
        (2, 0, 180, 111.2), abs=0.02
    )
