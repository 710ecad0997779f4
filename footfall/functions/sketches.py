"""Mergeable, bounded-size sketches for approximate aggregation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A HyperLogLog sketch with k registers has a relative standard error of 1.04 / sqrt(k).
_ERROR_FACTOR = 1.04
_LG_CONFIG_K_RANGE = range(4, 22)


def build_hll_sketch(column: str, relative_error: float) -> Column:
    """Aggregate a column into a HyperLogLog sketch with at most the given relative standard error.

    At low cardinality the sketch stores a plain list of hashes, so the many groups with few
    visitors take only a few bytes and are counted exactly.
    """
    min_error = _ERROR_FACTOR / math.sqrt(2 ** _LG_CONFIG_K_RANGE[-1])
    if not min_error <= relative_error < 1:
        raise ValueError(f"relative_error must lie between {min_error:.5f} and 1")
    lg_config_k = math.ceil(2 * math.log2(_ERROR_FACTOR / relative_error))
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    hashed_value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed_value, max(lg_config_k, _LG_CONFIG_K_RANGE[0]))


def estimate_sketch_cardinality(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of insertion order.

    An unmerged sketch estimates from its update history, which depends on row order. Merging it
    with itself makes the estimate depend only on its contents.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_distinct(column: str, relative_error: float = 0.05) -> Column:
    """Aggregate a column into an approximate distinct count.

    `approx_count_distinct` would shuffle hundreds of bytes even for the smallest group, and count
    two repeat visitors whose hashes share a register as one in every window containing both.
    """
    return estimate_sketch_cardinality(build_hll_sketch(column, relative_error))


def approx_top_k(column: str, k: int, max_items_tracked: int) -> Column:
    """Aggregate a column into its top `k` (item, count) pairs using `max_items_tracked` counters.

    The error in each count is at most 3 / `max_items_tracked` of the total row count.
    """
    return F.call_function(
        "approx_top_k", F.col(column), F.lit(k), F.lit(max_items_tracked)
    )
