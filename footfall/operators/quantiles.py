"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordered import with_running_sums
from footfall.workspace import pin


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value_col` for each group.

    Percentile p is the smallest value with at least p percent of the values at or below it.
    `value_count` is the number of non-null values in the group. Spark's built-in exact percentile
    holds a whole group in memory; this uses cumulative counts over the sorted distinct values.
    """
    value_counts = pin(
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative_counts = with_running_sums(
        value_counts, keys, [value_col], {"count": F.col("count")}
    )
    running_count = F.col("running_count")
    total_count = F.col("total_count")
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("value_count"),
        *[
            F.min(
                F.when(
                    running_count * 100 >= total_count * percentile, F.col(value_col)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ],
    )
