"""Partial aggregates of dwell time that can be stored and merged losslessly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aggregate function used to merge each partial column.
MERGE_FUNCTIONS = {
    "visits": "sum",
    "dwell_count": "sum",
    "total_time_spent": "sum",
    "min_time_spent": "min",
    "max_time_spent": "max",
}


def dwell_partials() -> list[Column]:
    """Return partial aggregate expressions. Means are not mergeable, so sum and count are kept."""
    return [
        F.count("*").alias("visits"),
        F.count("time_spent").alias("dwell_count"),
        F.sum("time_spent").alias("total_time_spent"),
        F.min("time_spent").alias("min_time_spent"),
        F.max("time_spent").alias("max_time_spent"),
    ]


def merge_partials() -> list[Column]:
    """Return expressions that merge `dwell_partials` rows into one row with the same columns."""
    return [
        F.call_function(func, F.col(name)).alias(name)
        for name, func in MERGE_FUNCTIONS.items()
    ]


def mean_of_partials() -> Column:
    """Return the mean dwell time from partial aggregates, or null if there are no dwell values."""
    return F.try_divide("total_time_spent", "dwell_count")
