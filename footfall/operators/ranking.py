"""Top-N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows of each group, numbered from 1 in `top_rank`.

    Spark applies the limit both before and after the shuffle (up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default), so each task emits at most
    `top_n` rows per group, regardless of group size.
    """
    if top_n < 1:
        raise ValueError("top_n must be at least 1")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank.alias("top_rank"), *non_key_cols).filter(
        F.col("top_rank") <= top_n
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).select(*df.columns)


def stable_max_by(value_col: str, weight_col: str) -> Column:
    """Like `max_by(value_col, weight_col)`, but ties always go to the smallest value."""
    return F.min(F.struct(-F.col(weight_col), value_col))[value_col]
