"""Validate approximate aggregates and ML models against exact results and holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import islice
from math import log, log1p
from random import Random
from statistics import fmean, median

import numpy as np
import pyarrow.parquet as pq
import pytest

from footfall.models.communities import VisitGraph, find_communities
from footfall.models.dwell import DwellModel
from footfall.models.next_location import NextLocationModel, build_transitions
from footfall.models.recommend import recommend
from footfall.models.regions import learn_regions
from footfall.plans import behaviour, learning, quality, sql, stored, windows
from footfall.sources.tables import read_checkins
from footfall.workspace import temporary_workspace
from tests.support import (
    assert_estimates_within_tolerance,
    assert_rows_equal,
    checkin,
    make_df,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_operators import haversine_metres, solve_stationary_distribution

CUTOFF = datetime(2024, 2, 12)


def select(data_dir, columns, source=sql.CHECKINS, rest=""):
    return collect_sorted_tuples(
        run_sql(data_dir, f"SELECT {columns} FROM {source} {rest}")
    )


def perturb_after_cutoff(source_dir, output_dir, **overrides):
    """Write a copy of the check-ins with column overrides applied at or after the cutoff."""
    rows = pq.read_table(f"{source_dir}/checkins.parquet").to_pylist()
    for row in rows:
        if row["check_in_time"] and row["check_in_time"].replace(tzinfo=None) >= CUTOFF:
            row.update(overrides)
    return write_tables(output_dir, checkins=rows)


def test_approx_distinct_users_per_window_are_within_tolerance(spark, data_dir):
    columns = "window_start, window_end, location_id, count(DISTINCT user_id)"
    exact = select(data_dir, columns, sql.BY_SEND_TIME, "GROUP BY ALL")
    actual = collect_sorted_tuples(windows.distinct_users_approx(spark, data_dir))
    assert len(actual) == len(exact)
    assert_estimates_within_tolerance(
        {row[:3]: row[3] for row in actual}, {row[:3]: row[3] for row in exact}
    )


def test_error_report_compares_estimates_with_exact_counts(spark, tmp_path):
    user_counts = {"one": 1, "three": 3, "many": 300, "more": 400, "most": 512}
    rows = [
        checkin(name, user_id=user)
        for name, count in user_counts.items()
        for user in range(count)
    ]
    invalid_rows = [
        checkin("0"),
        checkin("one", user_id=None),
        checkin("one", time_stamp=None),
    ]
    input_dir = write_tables(tmp_path, checkins=rows * 2 + invalid_rows)
    result_df = windows.distinct_users_approx(spark, input_dir)
    estimates = dict(collect_sorted_tuples(result_df, "location_id", "distinct_users"))
    expected = []
    for bucket_min, names in {
        1: ["one"],
        2: ["three"],
        256: ["many", "more"],
        512: ["most"],
    }.items():
        errors = [
            abs(estimates[name] - user_counts[name]) / user_counts[name]
            for name in names
        ]
        expected.append(
            (bucket_min, len(errors), errors.count(0), fmean(errors), max(errors))
        )
    assert any(row[-1] > 0 for row in expected)
    assert_rows_equal(quality.distinct_users_error(spark, input_dir), expected)


def test_merged_sketches_count_each_user_once_per_period(spark, data_dir):
    period = "date_trunc(grain, visit_date)::DATE"
    columns = f"grain, {period}, location_id, count(*), count(DISTINCT user_id)"
    grains_sql = f"(SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {sql.BY_VISIT_DATE})"
    exact = select(data_dir, columns, grains_sql, "GROUP BY ALL")
    result_df = stored.distinct_users_rollup(spark, data_dir)
    actual = collect_sorted_tuples(
        result_df,
        "grain",
        "period_start",
        "location_id",
        "num_visits",
        "distinct_users",
    )
    assert len(actual) == len(exact)
    estimates, counts = ({row[:4]: row[4] for row in rows} for rows in (actual, exact))
    assert_estimates_within_tolerance(estimates, counts, worst=0.1, slack=4, usual=0.05)


def test_dwell_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    clauses = f"WHERE time_spent IS NOT NULL AND {sql.KNOWN_LOCATION} GROUP BY 1"
    dwell_times = dict(
        select(data_dir, "location_id, list_sort(list(time_spent))", rest=clauses)
    )
    actual = collect_sorted_tuples(learning.dwell_quantiles_approx(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (name, len(values)) for name, values in dwell_times.items()
    ]
    for location, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(dwell_times[location], value)
            upper_rank = bisect_right(dwell_times[location], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank / count <= probability + 0.005
                and upper_rank / count >= probability - 0.005
            )


def test_flow_rank_matches_stationary_distribution(spark, data_dir):
    transitions = run_sql(data_dir, behaviour.LOCATION_TRANSITIONS_SQL)
    edges = collect_sorted_tuples(transitions, "from_location", "to_location", "moves")
    ranked_df = behaviour.location_flow_rank(spark, data_dir)
    scores = dict(collect_sorted_tuples(ranked_df, "location_id", "score"))
    assert scores == pytest.approx(solve_stationary_distribution(edges), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)
    moves_in = Counter()
    for _, target, moves in edges:
        moves_in[target] += moves
    assert (
        Counter(dict(collect_sorted_tuples(ranked_df, "location_id", "moves_in")))
        == moves_in
    )


def test_regions_use_nearest_centroid_and_have_low_inertia(spark, data_dir):
    where_clause = f"WHERE {sql.VALID_POSITION}"
    positions = np.array(select(data_dir, "latitude, longitude", rest=where_clause))
    regions = collect_sorted_tuples(learning.cluster_checkin_regions(spark, data_dir))
    region_ids, latitudes, longitudes, sizes = zip(*regions)
    assert region_ids == tuple(range(1, 9)) and list(longitudes) == sorted(
        set(longitudes)
    )
    distances = np.array(
        [
            haversine_metres(centroid, positions)
            for centroid in zip(latitudes, longitudes)
        ]
    )
    assert np.bincount(distances.argmin(axis=0)).tolist() == list(sizes)

    lat, lon = np.radians(positions).T
    x, y, z = np.sum(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    global_centroid = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    assert (distances.min(axis=0) ** 2).sum() <= 0.1 * (
        haversine_metres(global_centroid, positions) ** 2
    ).sum()


@pytest.mark.parametrize("distinct", [1, 3, 12])
def test_region_count_is_capped_by_distinct_positions(spark, distinct):
    rows = [
        checkin("a", latitude=48.2 + 1e-5 * n**2, longitude=16.4)
        for n in range(distinct)
    ] * 2
    regions = collect_sorted_tuples(learn_regions(make_df(spark, "checkins", rows)))
    assert [region[0] for region in regions] == list(range(1, min(distinct, 8) + 1))
    assert sum(region[3] for region in regions) == len(rows)


def test_dwell_predictions_outperform_median_baseline(spark, sample_dir):
    where_clause = f"WHERE check_in_time < '{CUTOFF}' AND time_spent BETWEEN 1 AND 1440"
    median_dwell = median(
        dwell for (dwell,) in select(sample_dir, "time_spent", rest=where_clause)
    )
    predictions = collect_sorted_tuples(learning.predict_dwell_time(spark, sample_dir))
    eval_pairs = [
        (dwell, predicted)
        for _, dwell, predicted in predictions
        if dwell and 1 <= dwell <= 1440
    ]
    error = fmean(abs(log(predicted / dwell)) for dwell, predicted in eval_pairs)
    assert error <= 0.6 * fmean(
        abs(log(median_dwell / dwell)) for dwell, _ in eval_pairs
    )


def test_dwell_fit_converges_with_confounded_user_and_location_effects(spark):
    # Each user mostly visits one location, so one iteration attributes the user effect to it.
    user_effects = {1: 1, 2: 16}
    location_effects = {1: 20, 2: 5}
    rows = [
        checkin(
            f"place {location}",
            user_id=user,
            time_spent=user_effects[user] * location_effects[location],
        )
        for user in user_effects
        for location in location_effects
        for _ in range(400 if location == user else 100)
    ]
    checkins_df = make_df(spark, "checkins", rows)

    def mean_abs_log_error(**fit_options):
        predictions = collect_sorted_tuples(
            DwellModel.fit(checkins_df, **fit_options).predict(checkins_df)
        )
        return fmean(abs(log(predicted / dwell)) for _, dwell, predicted in predictions)

    assert mean_abs_log_error() < 0.06 and mean_abs_log_error(tolerance=1) > 0.3


def test_dwell_predictions_cover_holdout_set_without_target_leakage(
    strained, awkward_dir, tmp_path
):
    predictions = collect_sorted_tuples(
        learning.predict_dwell_time(strained, awkward_dir)
    )
    where_clause = f"WHERE check_in_time >= '{CUTOFF}'"
    holdout_rows = select(
        awkward_dir, "DISTINCT checkin_id, time_spent", rest=where_clause
    )
    assert [row[:2] for row in predictions] == holdout_rows
    assert all(1 <= row[2] <= 1440 for row in predictions)
    perturbed_dir = perturb_after_cutoff(awkward_dir, tmp_path, time_spent=5)
    perturbed_df = learning.predict_dwell_time(strained, perturbed_dir)
    assert_rows_equal(
        perturbed_df.drop("time_spent"),
        [(checkin_id, predicted) for checkin_id, _, predicted in predictions],
    )


def test_next_location_predictions_use_training_locations_and_outperform_popularity_baseline(
    spark, data_dir, sample_dir
):
    columns = "DISTINCT user_id, check_in_time, checkin_id, location_id"
    visits = select(data_dir, columns, sql.BY_VISIT_DATE)
    training_counts = Counter(
        location for _, time, _, location in visits if time < CUTOFF
    )
    holdout_transitions = [
        (checkin_id, user, previous[3], location)
        for previous, (user, time, checkin_id, location) in zip(visits, visits[1:])
        if previous[0] == user and time >= CUTOFF
    ]
    predictions = collect_sorted_tuples(learning.predict_next_location(spark, data_dir))
    assert_rows_equal([row[:4] for row in predictions], holdout_transitions)
    assert {row[4] for row in predictions} <= training_counts.keys()
    if data_dir == sample_dir:
        [(most_visited, _)] = training_counts.most_common(1)
        hits = sum(row[3] == row[4] for row in predictions)
        assert hits >= 2 * sum(row[3] == most_visited for row in predictions)


@pytest.mark.parametrize("kind", [DwellModel, NextLocationModel])
def test_reloaded_model_reproduces_predictions_after_workspace_cleanup(
    spark, awkward_dir, tmp_path, kind
):
    checkins_df = read_checkins(spark, awkward_dir)
    input_df = (
        build_transitions(checkins_df) if kind is NextLocationModel else checkins_df
    )
    with temporary_workspace(spark):
        model = kind.fit(input_df)
        expected = collect_sorted_tuples(model.predict(input_df))
        model.save(str(tmp_path))
    assert_rows_equal(kind.load(spark, str(tmp_path)).predict(input_df), expected)


def test_recommendations_are_unseen_complete_and_outperform_popularity_baseline(
    spark, data_dir, sample_dir
):
    columns = f"DISTINCT user_id, location_id, check_in_time < '{CUTOFF}'"
    visits = select(data_dir, columns, sql.BY_VISIT_DATE)
    visited, holdout_pairs = defaultdict(set), set()
    for user, location, is_training in visits:
        (
            visited[user].add(location)
            if is_training
            else holdout_pairs.add((user, location))
        )
    user_counts = Counter(
        location for locations in visited.values() for location in locations
    )

    recommended = defaultdict(list)
    for user, rank, location in collect_sorted_tuples(
        learning.recommend_locations(spark, data_dir)
    ):
        recommended[user].append(location)
        assert rank == len(set(recommended[user]))
    assert recommended.keys() <= visited.keys()
    for user, seen in visited.items():
        unseen = user_counts.keys() - seen
        assert set(recommended[user]) <= unseen and len(recommended[user]) == min(
            5, len(unseen)
        )
    if data_dir == sample_dir:
        ranking = sorted(
            user_counts, key=lambda location: (-user_counts[location], location)
        )
        baseline_pairs = {
            (user, location)
            for user, seen in visited.items()
            for location in islice(
                (location for location in ranking if location not in seen), 5
            )
        }
        model_pairs = {
            (user, location) for user in recommended for location in recommended[user]
        }
        assert len(model_pairs & holdout_pairs) >= 1.5 * len(
            baseline_pairs & holdout_pairs
        )


def test_recommendations_cover_users_with_no_overlap_or_few_unseen_locations(spark):
    visited = {1: "abcdefgh", 2: "z", 3: "abcdefghyz", 4: "x"}
    rows = [
        checkin(location_id, user_id=user)
        for user, locations in visited.items()
        for location_id in locations
    ]
    recommended = defaultdict(str)
    for user, _, location in collect_sorted_tuples(
        recommend(make_df(spark, "checkins", rows))
    ):
        recommended[user] += location
    assert recommended == {1: "yzx", 2: "abcde", 3: "x", 4: "abcde"}


def test_forecasts_cover_full_week_and_outperform_naive_baselines(
    spark, data_dir, sample_dir
):
    where_clause = f"WHERE check_in_time IS NOT NULL AND {sql.KNOWN_LOCATION}"
    counts = Counter(
        select(data_dir, "location_id, check_in_time::DATE", rest=where_clause)
    )
    week = [CUTOFF.date() + timedelta(days) for days in range(7)]
    training_locations = {location for location, day in counts if day < week[0]}
    forecasts = collect_sorted_tuples(
        learning.forecast_location_visits(spark, data_dir)
    )
    expected = [
        (location, day, counts[location, day])
        for location in training_locations
        for day in week
    ]
    assert_rows_equal([row[:3] for row in forecasts], expected)
    assert all(0 <= row[3] < float("inf") for row in forecasts)

    def msle(predict):
        return fmean((log1p(predict(row)) - log1p(row[2])) ** 2 for row in forecasts)

    if data_dir == sample_dir:
        seasonal_naive_error = msle(lambda row: counts[row[0], row[1] - timedelta(7)])
        assert msle(lambda row: row[3]) <= 0.8 * min(
            seasonal_naive_error, msle(lambda row: 0)
        )


def test_forecasts_and_recommendations_do_not_leak_holdout_data(
    spark, awkward_dir, tmp_path
):
    perturbed_dir = perturb_after_cutoff(awkward_dir, tmp_path, location_id="A")
    for plan in (learning.forecast_location_visits, learning.recommend_locations):
        results = [
            plan(spark, input_dir).drop("actual_visits")
            for input_dir in (awkward_dir, perturbed_dir)
        ]
        assert_rows_equal(results[0], collect_sorted_tuples(results[1]))


def test_detects_planted_communities_despite_shared_hub(spark):
    rng = Random(9)
    rows = [
        checkin(location, user_id=100 * town + user)
        for town in range(1, 5)
        for user in range(15)
        for location in ["hub"] * 3 + [f"{town}{rng.randrange(10)}" for _ in range(12)]
    ]
    members = collect_sorted_tuples(
        find_communities(make_df(spark, "checkins", rows)), "member_id", "community_id"
    )
    town_communities = {
        (member[0], community) for member, community in members if member != "hub"
    }
    assert (
        len(town_communities)
        == len({community for _, community in town_communities})
        == 4
    )


def test_community_detection_iterates_until_modularity_converges(spark, sample_dir):
    graph = VisitGraph(read_checkins(spark, sample_dir))
    original_choose, calls = graph.choose, []
    graph.choose = lambda side, labels_df: calls.append(side) or original_choose(
        side, labels_df
    )
    converged_df = graph.user_communities(tolerance=1e-4)
    next_iteration_df = original_choose(
        "user", original_choose("location", converged_df)
    )
    before, after = (
        np.sum(collect_sorted_tuples(df, "beyond_chance"))
        for df in (converged_df, next_iteration_df)
    )
    assert calls.count("user") > 2 and after - before <= 1e-4


def test_communities_assign_each_node_once_with_high_modularity(
    spark, data_dir, sample_dir
):
    visits = select(
        data_dir,
        "user_id::VARCHAR, location_id",
        rest=f"WHERE {sql.KNOWN_USER_AND_LOCATION}",
    )
    members = collect_sorted_tuples(learning.visitor_communities(spark, data_dir))
    labels = {row[:2]: row[2] for row in members}
    degrees = Counter()
    internal_degrees = Counter()
    volumes = Counter()
    for user, location in visits:
        nodes = [("user", user), ("location", location)]
        degrees.update(nodes)
        internal_degrees.update(nodes if labels[nodes[0]] == labels[nodes[1]] else [])
        volumes.update((node[0], labels[node]) for node in nodes)
    assert_rows_equal(
        members,
        [
            (*node, labels[node], degrees[node], internal_degrees[node])
            for node in degrees
        ],
    )
    if data_dir == sample_dir:
        distinct_labels = set(labels.values())
        null_model_weight = sum(
            volumes["user", label] * volumes["location", label]
            for label in distinct_labels
        )
        modularity = (
            internal_degrees.total() / degrees.total()
            - null_model_weight / len(visits) ** 2
        )
        assert modularity > 0.5
