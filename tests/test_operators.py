"""Test generic operators against brute-force results, including groups large enough to split."""

import math
from collections import Counter, defaultdict
from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.functions.geo import EARTH_RADIUS_M
from footfall.jobs.rollups import moving_dwell
from footfall.operators.custom import GEOMETRIC_MEAN, Aggregate, aggregate_with
from footfall.operators.graph import connected_components, page_rank
from footfall.operators.grid import label_areas
from footfall.operators.nearest import nearest_sites
from footfall.operators.ordered import with_previous, with_running_sums
from footfall.operators.quantiles import exact_percentiles
from footfall.operators.ranking import top_per_group
from footfall.operators.skew import LookupJoiner, is_broadcastable, look_up
from footfall.operators.spans import build_date_range_filter
from footfall.operators.windows import Windows
from footfall.reports.partials import dwell_partials
from footfall.reports.windowed import location_statistics, location_visits
from footfall.session import MAX_BROADCAST_BYTES, MAX_TASK_ROWS
from footfall.workspace import on_local_disks
from tests.support import (
    assert_rows_equal,
    at,
    checkin,
    make_df_from_columns,
    make_df,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_df_from_tuples(spark, rows, *columns):
    return make_df_from_columns(spark, **dict(zip(columns, map(list, zip(*rows)))))


def make_skewed_rows():
    """Return (key, unique sort key, amount) rows: about half on a hot key, a sixth on null."""
    rng = Random(3)
    keys = rng.choices(["hot", None, *"abcdefghij"], [15, 5, *[1] * 10], k=3000)
    sort_keys = rng.sample(range(-9000, 9000), 3000)
    return list(zip(keys, sort_keys, rng.choices(range(-5, 9), k=3000)))


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return {key: sorted(group_rows) for key, group_rows in groups.items()}


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_windows_include_start_and_exclude_end(spark):
    df = make_df(
        spark, "checkins", [checkin("a", second) for second in (0, 9.999999, 10)]
    )
    assert_rows_equal(
        location_visits(df), [(at(0), at(10), "a", 2), (at(10), at(20), "a", 1)]
    )


def test_windows_support_any_slide_up_to_window_duration(spark):
    df = make_df(spark, "checkins", [checkin("a", 1), checkin("a", 7)])
    sliding_df = location_visits(df, Windows("arrived_at", 15, slide_seconds=10))
    assert_rows_equal(sliding_df, [(at(-10), at(5), "a", 1), (at(0), at(15), "a", 2)])
    tumbling_df = location_statistics(df, Windows("arrived_at", 10, slide_seconds=10))
    assert_rows_equal(tumbling_df, collect_sorted_tuples(location_statistics(df)))
    with pytest.raises(ValueError):
        Windows("arrived_at", 10, slide_seconds=20)


@pytest.mark.parametrize("locations", [2_000, 8_000])
def test_sliding_window_merge_bounds_rows_per_task(spark, locations):
    df = make_df(
        spark, "checkins", [checkin(f"place {n}", n) for n in range(locations)]
    )
    windows = Windows("arrived_at", 60, slide_seconds=10)
    partials_df = windows.panes().aggregate(df, ["location_id"], *dwell_partials())
    with settings(spark, {MAX_TASK_ROWS: "1500"}):
        for merged_df in (
            location_statistics(df, windows),
            moving_dwell(partials_df, windows),
        ):
            assert merged_df.count() == 6 * locations
            assert largest_task_share(merged_df) * 6 * locations < 2_000


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = make_df_from_tuples(
        spark, make_skewed_rows(), "key", "place", "amount"
    ).repartition(4)
    top_df = top_per_group(df, ["key"], ["place"], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    groups = group_by_key(make_skewed_rows())
    assert_rows_equal(
        top_df, [(key, n + 1, *groups[key][n]) for key in groups for n in range(2)]
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_running_sums_match_sequential_computation(request, session):
    df = make_df_from_tuples(
        request.getfixturevalue(session), make_skewed_rows(), "key", "place", "amount"
    )
    expected = []
    for key, group_rows in group_by_key(make_skewed_rows()).items():
        sums = list(accumulate(amount for _, amount in group_rows))
        expected += [
            (key, *row, sums[n], sums[-1], n + 1, len(group_rows))
            for n, row in enumerate(group_rows)
        ]
    amounts = {"amount": F.col("amount"), "rows": F.lit(1)}
    assert_rows_equal(with_running_sums(df, ["key"], ["place"], amounts), expected)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_running_sums_can_exclude_rows_with_same_owner(request, session):
    df = make_df_from_tuples(
        request.getfixturevalue(session), make_skewed_rows(), "key", "place", "amount"
    )
    df = df.withColumn("owner", F.nullif(F.pmod("amount", F.lit(3)), F.lit(0)))
    expected = []
    for key, group_rows in group_by_key(make_skewed_rows()).items():
        for n, (sort_key, row_amount) in enumerate(group_rows):
            other_amounts = [
                0 if amount % 3 == row_amount % 3 else amount
                for _, amount in group_rows
            ]
            expected.append(
                (
                    key,
                    sort_key,
                    row_amount,
                    row_amount % 3 or None,
                    sum(other_amounts[:n]),
                    sum(other_amounts),
                )
            )
    result_df = with_running_sums(
        df, ["key"], ["place"], {"sum": F.col("amount")}, ["owner"]
    )
    assert_rows_equal(result_df, expected)
    assert get_physical_plan(result_df).partition("Exchange")[0].count("Window [") == 2


@pytest.mark.parametrize("session", ["spark", "strained"])
@pytest.mark.parametrize("copies", [2, 2000])
def test_with_previous_handles_split_groups_and_duplicates(request, session, copies):
    input_rows = make_skewed_rows() + make_skewed_rows()[:1] * copies
    df = make_df_from_tuples(
        request.getfixturevalue(session), input_rows, "key", "place", "amount"
    )
    expected = [
        (key, row[0], *previous)
        for key, group_rows in group_by_key(make_skewed_rows()).items()
        for previous, row in zip([(None, None), *group_rows], group_rows)
    ]
    result_df = with_previous(df, ["key"], ["place"])
    assert_rows_equal(
        result_df.selectExpr("key", "place", "previous.place p", "previous.amount a"),
        expected,
    )


def test_running_sums_with_exclusion_avoid_sort_on_shuffle_write(spark):
    df = spark.range(1000).withColumn("key", -F.col("id"))
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        result_df = with_running_sums(
            df, ["key"], ["id"], {"n": F.lit(1)}, ["id"], 10**8
        )
        assert ", 200), REPARTITION_BY_NUM" in get_physical_plan(result_df)


def test_on_local_disks_coalesces_small_input_to_one_partition(spark):
    with on_local_disks(spark.range(100).selectExpr("id % 50 AS key").distinct()) as df:
        assert collect_sorted_tuples(df.select(F.spark_partition_id()).distinct()) == [
            (0,)
        ]


def test_hot_key_is_distributed_across_tasks(strained):
    df = strained.range(40_000).withColumn(
        "key", F.greatest(F.col("id"), F.lit(30_000))
    )
    lookup_df = strained.range(30_000, 40_000).selectExpr("id AS key", "-id AS value")
    with settings(strained, NO_COALESCE_SETTINGS):
        assert largest_task_share(df.repartition("key")) > 0.75
        assert largest_task_share(with_previous(df, ["key"], ["id"])) < 0.3
        assert (
            largest_task_share(with_running_sums(df, ["key"], ["id"], {"n": F.lit(1)}))
            < 0.3
        )
        excluding_self_df = with_running_sums(
            df, ["key"], ["id"], {"n": F.lit(1)}, excluding=["id"]
        )
        assert largest_task_share(excluding_self_df) < 0.3
        assert largest_task_share(look_up(df, lookup_df, ["key"])) < 0.3


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(strained, how):
    df = make_df_from_tuples(strained, make_skewed_rows(), "key", "place", "amount")
    lookup_df = make_df_from_columns(
        strained, key=["hot", "hot", "a", "absent", None], value=[1, 2, 3, 4, 5]
    )
    assert_rows_equal(
        look_up(df, lookup_df, ["key"], how),
        collect_sorted_tuples(df.join(lookup_df, ["key"], how)),
    )


def test_hot_keys_are_detected_from_proxy_without_evaluating_input(strained):
    proxy_df = strained.range(40_000).withColumn(
        "key", F.greatest(F.col("id"), F.lit(30_000))
    )
    lookup_df = strained.range(30_000, 40_000).toDF("key")
    look_up(
        proxy_df.filter("assert_true(id < 0) IS NULL"),
        lookup_df,
        ["key"],
        like=proxy_df,
    )
    with settings(strained, NO_COALESCE_SETTINGS):
        assert (
            largest_task_share(
                look_up(proxy_df.distinct(), lookup_df, ["key"], like=proxy_df)
            )
            < 0.3
        )


def test_broadcast_threshold_uses_decoded_size(spark):
    small_df, large_df = (
        make_df_from_columns(spark, text=["x" * length] * 10) for length in (1, 1000)
    )
    with settings(spark, {MAX_BROADCAST_BYTES: "5000"}):
        assert is_broadcastable(small_df)
        assert not is_broadcastable(large_df)
        assert not is_broadcastable(small_df.select(F.array("text")))


def test_lookup_joiner_broadcasts_only_tiny_tables_once_budget_is_exhausted(spark):
    df, lookup_df, tiny_df = (spark.range(size).toDF("key") for size in (1000, 100, 2))
    with settings(spark, {MAX_BROADCAST_BYTES: "8000"}):
        joiner = LookupJoiner(spark)
    joins = [
        joiner.look_up(df, right_df, ["key"])
        for right_df in (lookup_df, lookup_df, lookup_df, tiny_df)
    ]
    assert ["Broadcast" in get_physical_plan(join) for join in joins] == [
        True,
        True,
        False,
        True,
    ]


@pytest.mark.parametrize(
    "days, is_exact",
    [
        ([], True),
        ([-1, 3, 4, 900], True),
        (range(0, 500, 5), False),
        (range(0, 24_000, 2), False),
    ],
    ids=["none", "few", "scattered", "countless"],
)
def test_date_range_filter_has_no_false_negatives(spark, days, is_exact):
    history_df = spark.range(-4, 48_000).selectExpr(
        "floor(id / 2) day", "timestamp(id * 43200) time"
    )
    target_days_df = make_df_from_columns(spark, day=pa.array(days, pa.int64()))
    noon_times_df = target_days_df.selectExpr("timestamp(day * 86400 + 43200) time")
    matched_days = [
        day
        for (day,) in collect_sorted_tuples(
            history_df.filter(build_date_range_filter(noon_times_df, "time")), "day"
        )
    ]
    assert not Counter([*days, *days]) - Counter(matched_days)
    assert (len(matched_days) == 2 * len(days)) == is_exact


def test_percentiles_are_exact(strained):
    input_rows = [*make_skewed_rows(), ("hot", None, 0), ("single", 4, 0)]
    df = make_df_from_tuples(strained, input_rows, "key", "value", "amount")
    df = df.withColumn("value", F.expr("value div 40"))
    expected = []
    for key, group_rows in group_by_key(
        row for row in input_rows if row[1] is not None
    ).items():
        values = [int(value / 40) for value, _ in group_rows]
        ranks = [math.ceil(len(values) * percent / 100) for percent in (1, 50, 100)]
        expected.append((key, len(values), *(values[rank - 1] for rank in ranks)))
    assert_rows_equal(
        exact_percentiles(df, ["key"], "value", {"a": 1, "b": 50, "c": 100}), expected
    )


@pytest.mark.parametrize("tasks, batch_rows", [(1, 10_000), (7, 13)])
def test_custom_aggregate_is_independent_of_partitioning_and_batch_size(
    spark, tasks, batch_rows
):
    range_and_sum = Aggregate(
        start=(np.inf, -np.inf, 0),
        add=lambda state, x: (
            np.minimum(state[0], x),
            np.maximum(state[1], x),
            state[2] + x,
        ),
        merge=lambda a, b: (
            np.minimum(a[0], b[0]),
            np.maximum(a[1], b[1]),
            a[2] + b[2],
        ),
        result=lambda state: (state[1] - state[0], state[2]),
        state_schema="least double, most double, total bigint",
        result_schema="spread double, total bigint",
    )
    input_rows = [*make_skewed_rows(), ("hot", None, 1)]
    df = make_df_from_tuples(spark, input_rows, "key", "value", "amount").repartition(
        tasks
    )
    builtin_aggs = F.expr("double(max(value) - min(value))"), F.sum("value")
    expected_df = df.groupBy("key", "amount").agg(*builtin_aggs)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert_rows_equal(
            aggregate_with(df, ["key", "amount"], "value", range_and_sum),
            collect_sorted_tuples(expected_df),
        )


def test_geometric_mean_does_not_overflow(spark):
    df = spark.range(50_000).selectExpr("1 AS key", "2147483647 AS value")
    assert_rows_equal(
        aggregate_with(df, ["key"], "value", GEOMETRIC_MEAN),
        [(1, 50_000, 2147483647.0)],
    )


def solve_stationary_distribution(edges, damping=0.85):
    """Compute the random walk's stationary distribution by solving its linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: n for n, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def test_page_rank_converges_with_hubs_dangling_nodes_and_cycles(strained):
    hub_edges = [("hub", f"leaf {n}", n + 1) for n in range(60)]
    hub_edges += [(f"leaf {n}", "hub", 1) for n in range(0, 60, 2)]
    cycle_edges = [
        (f"{size}: {n}", f"{size}: {(n + 1) % size}", 1 + n)
        for size in (2, 3)
        for n in range(size)
    ]
    edges = [*hub_edges, *cycle_edges, ("feeder", "3: 0", 5)]
    ranked_df = page_rank(
        make_df_from_tuples(strained, edges, "source", "target", "weight")
    )
    assert dict(collect_sorted_tuples(ranked_df, "name", "score")) == pytest.approx(
        solve_stationary_distribution(edges), rel=0.01
    )


def test_connected_components_span_long_chains(spark):
    nodes = Random(5).sample(range(1000), 120)
    chains = [nodes[:100], nodes[100:102], nodes[102:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    result_df = connected_components(
        make_df_from_tuples(spark, edges + edges[:3], "one", "other")
    )
    assert_rows_equal(
        result_df, [(node, min(chain)) for chain in chains for node in chain]
    )


@pytest.mark.parametrize("tile_cells", [4, 512])
def test_label_areas_matches_flood_fill(spark, tile_cells):
    rng = Random(8)
    grid = product(range(-15, 15), repeat=2)
    cells = {cell: rng.randint(1, 9) for cell in grid if rng.random() < 0.38}
    expected, unvisited = [], set(cells)
    while unvisited:
        area = [min(unvisited)]
        unvisited.remove(area[0])
        for y, x in area:
            neighbours = unvisited & set(
                product(range(y - 1, y + 2), range(x - 1, x + 2))
            )
            area += neighbours
            unvisited -= neighbours
        area_summary = (*area[0], len(area), sum(map(cells.get, area)))
        expected += [(*cell, cells[cell], *area_summary) for cell in area]
    df = make_df_from_tuples(
        spark, [(*cell, n) for cell, n in cells.items()], "cell_y", "cell_x", "n"
    )
    assert_rows_equal(label_areas(df, "n", tile_cells), expected)


def haversine_metres(origin, destination):
    (lat, lon), (to_lat, to_lon) = np.radians(origin).T, np.radians(destination).T
    lat_term = np.sin((to_lat - lat) / 2) ** 2
    lon_term = np.sin((to_lon - lon) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(lat_term + np.cos(lat) * np.cos(to_lat) * lon_term))
    )


@pytest.mark.parametrize("sites_per_cube", [4, 10_000])
def test_nearest_sites_matches_brute_force_search(spark, sites_per_cube):
    rng = Random(13)

    def generate_points(count):
        def jitter_point(latitude, longitude, lat_delta, lon_delta):
            wrapped_lon = (
                longitude + rng.uniform(-lon_delta, lon_delta) + 180
            ) % 360 - 180
            return latitude + rng.uniform(-lat_delta, lat_delta), wrapped_lon

        town = (48.2, 16.4, 0.02, 0.02)
        dense_cluster = (48.2, 16.4, 0.0001, 0.0001)
        antimeridian = (-17.0, 180.0, 0.004, 0.004)
        pole = (89.998, 0.0, 0.002, 180.0)
        return [
            jitter_point(*area)
            for area in (town, dense_cluster, antimeridian, pole)
            for _ in range(count)
        ]

    site_points, query_points = generate_points(80), generate_points(60)
    site_points += site_points[::7]
    expected = []
    for query_point in query_points:
        distances = haversine_metres(query_point, site_points)
        if distances.min() <= 200:
            expected.append(
                (
                    *query_point,
                    int(distances.argmin()),
                    round(float(distances.min()), 3),
                )
            )
    site_rows = [(n, *site_point) for n, site_point in enumerate(site_points)]
    sites_df = make_df_from_tuples(spark, site_rows, "site", "latitude", "longitude")
    query_df = make_df_from_tuples(spark, query_points * 2, "latitude", "longitude")
    result_df = nearest_sites(query_df, sites_df, 200, sites_per_cube)
    assert len(expected) < len(query_points)
    rounded_df = result_df.withColumn("distance_m", F.round("distance_m", 3))
    assert sorted(collect_sorted_tuples(rounded_df)) == sorted(expected)


def test_operators_handle_empty_input(strained):
    empty_df = make_df_from_columns(
        strained, one=pa.array([], pa.int64()), other=pa.array([], pa.int64())
    )
    assert with_previous(empty_df, ["one"], ["other"]).count() == 0
    assert look_up(empty_df, strained.range(3).toDF("one"), ["one"]).count() == 0
    assert connected_components(empty_df).count() == 0
