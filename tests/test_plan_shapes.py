"""Guard the core reports' physical plans against scalability regressions."""

import re

import pytest

from footfall.plans import all_plans
from tests.support import get_physical_plan, settings

# Expected shuffle count and scanned columns for each plan.
EXPECTED_PLAN_SHAPES = {
    "visits_by_location": (1, {"location_id", "arrived_at"}),
    "visits_by_location_user": (1, {"user_id", "location_id", "arrived_at"}),
    "dwell_min_max_by_location": (1, {"location_id", "time_spent", "arrived_at"}),
    "dwell_mean_by_location": (1, {"location_id", "time_spent", "arrived_at"}),
    "sliding_dwell_stats": (2, {"location_id", "time_spent", "arrived_at"}),
    "dwell_stats_by_user_location": (
        1,
        {"user_id", "location_id", "time_spent", "time_stamp"},
    ),
    "distinct_users_approx": (1, {"user_id", "location_id", "time_stamp"}),
    "top_locations_per_window": (2, {"location_id", "arrived_at"}),
    "top_changed_groups": (3, {"user_id", "location_id", "time_stamp", "arrived_at"}),
}


@pytest.mark.parametrize("name", EXPECTED_PLAN_SHAPES)
def test_report_prunes_filters_and_aggregates_before_shuffle(spark, sample_dir, name):
    expected_shuffles, expected_columns = EXPECTED_PLAN_SHAPES[name]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(all_plans()[name](spark, sample_dir))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == expected_columns
    assert "IsNotNull(location_id)" in plan
    assert (
        plan.count("Exchange hashpartitioning")
        == plan.count("Exchange")
        == expected_shuffles
    )
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert "Python" not in plan


def test_sliding_windows_explode_panes_instead_of_input_rows(spark, sample_dir):
    plan = get_physical_plan(all_plans()["sliding_dwell_stats"](spark, sample_dir))
    final_stage, _, upstream_stages = plan.partition("Exchange")
    assert "Generate" in final_stage and not re.search(
        "Generate|Expand", upstream_stages
    )
