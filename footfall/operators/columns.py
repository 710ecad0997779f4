"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace a column without its expression being inlined into downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which could, for example, split and parse a message many times. Wrapping the
    expression in a generator blocks this predicate pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
