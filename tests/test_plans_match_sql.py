"""Check that each plan with a reference SQL query returns the same result as that query."""

import re
import sys

import pytest

from footfall.plans import all_plans
from tests.support import assert_rows_equal, get_physical_plan, run_sql

PLANS = all_plans()
SQL_STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_reference_sql(spark, data_dir, name):
    result_df = PLANS[name](spark, data_dir)
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert len(expected) > 0
    assert result_df.columns == expected.column_names
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_physical_plan(result_df)
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, empty_dir, name):
    options = {"window_seconds": 1} if name == "stream_wall_clock_reports" else {}
    expected = (
        run_sql(empty_dir, SQL_STATEMENTS[name]) if name in SQL_STATEMENTS else []
    )
    assert_rows_equal(PLANS[name](spark, empty_dir, **options), expected)
