"""Predefined plans. Each takes a SparkSession and a data directory, and returns a DataFrame.

Plans run the reports and jobs on the directory's tables with standard parameters. Intermediate job
output goes to a scratch directory on shared storage that lasts for the application's lifetime.

Where a plan's result can be expressed in SQL, a constant next to it holds the equivalent DuckDB
query. These reference queries are not written to scale; the tests use them to verify the plans.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = ["files", "windows", "stored", "streams", "quality", "behaviour", "learning"]


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
