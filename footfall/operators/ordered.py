"""Skew-tolerant window functions over ordered groups.

A standard window function sends a whole group to one task. Here an oversized group is
range-partitioned into buckets at sampled split points. The window runs within each bucket, and the
small amount of state needed from earlier buckets (a last row or a sum) is carried forward. If no
group is oversized, the plan is the standard window function.

The input is read more than once, so pin it if it is expensive to compute. `order_by` sorts
ascending, nulls first.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.operators.columns import with_pushdown_barrier
from footfall.operators.skew import GroupSample, max_bucket_count, rows_per_bucket
from footfall.session import cap_task_count

_BUCKET_KEYS = ["_group", "_piece"]
_SUM_FRAME_ENDS = {"running": Window.currentRow, "total": Window.unboundedFollowing}


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `previous`, the preceding row in the same group, as a struct without the keys.

    It is null for the first row of a group. Rows are deduplicated on `keys` and `order_by`.
    """
    fields = [
        *order_by,
        *[name for name in df.columns if name not in [*keys, *order_by]],
    ]
    current = F.struct(*fields)

    def deduplicate_and_lag(source: DataFrame, *partition_cols: str) -> DataFrame:
        # Lagging and comparing individual fields is twice as fast as using a struct.
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        lags = {f"_lag_{name}": F.lag(name).over(window) for name in fields}
        source = source.withColumns(
            {**lags, "_follows": F.lag(F.lit(True)).over(window)}
        )
        has_previous = F.col("_follows").isNotNull()
        is_duplicate = reduce(
            and_, [F.col(name).eqNullSafe(F.col(f"_lag_{name}")) for name in order_by]
        )
        previous = F.struct(*[F.col(f"_lag_{name}").alias(name) for name in fields])
        deduplicated = source.filter(~(has_previous & is_duplicate))
        return deduplicated.withColumn("previous", F.when(has_previous, previous)).drop(
            *lags
        )

    split_points = _choose_split_points(df, keys, order_by)
    if split_points is None:
        return deduplicate_and_lag(df, *keys)

    # Duplicates cannot be split across buckets, but a heavily duplicated row will be sampled as a
    # split point. Keep the split points and drop the input rows equal to them before the shuffle.
    combined = df.unionByName(
        split_points.withColumn("_is_cut", F.lit(True)), allowMissingColumns=True
    )
    is_split_point_duplicate = F.col("_is_cut").isNull() & F.get(
        "_cuts", "_piece"
    ).eqNullSafe(current)
    bucketed = (
        _assign_buckets(combined, split_points, keys, current)
        .filter(~is_split_point_duplicate)
        .select(
            *df.columns,
            "_piece",
            F.get("_cuts", F.col("_piece") - 1).alias("_cut_before"),
        )
    )
    # A bucket starts right after a split point, so that split point precedes its first row.
    previous = F.coalesce("previous", "_cut_before").alias("previous")
    return deduplicate_and_lag(bucketed, *keys, "_piece").select(*df.columns, previous)


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    excluding: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add `running_<name>` and `total_<name>` for each measure. Measures must not be null.

    The running sum includes the current row, and the total covers the whole group. The running sum
    of the constant 1 is the row number.

    With `excluding`, each row's sums omit the rows that match it on those columns, such as all
    rows of the same user. Pass `row_count` to avoid counting the input.
    """
    row_count = df.count() if row_count is None else row_count
    split_points = _choose_split_points(
        df.select(*keys, *order_by), keys, order_by, row_count
    )
    if excluding:
        return _with_sums_excluding_owner(
            df, split_points, keys, order_by, measures, excluding, row_count
        )
    if split_points is None:
        return df.withColumns(
            _window_sums(measures, Window.partitionBy(*keys).orderBy(*order_by))
        )

    bucketed = _assign_buckets(df, split_points, keys, F.struct(*order_by)).drop(
        "_cuts"
    )
    bucket_sums = _window_sums(
        measures, Window.partitionBy(*keys, "_piece").orderBy(*order_by)
    )
    # Small enough to broadcast: one row per bucket of a split group, at most two per split point.
    subtotals = _bucket_subtotals(
        bucketed.filter(F.col("_group").isNotNull()), ["_group"], measures
    )
    offsets = F.broadcast(_bucket_offsets(subtotals, ["_group"], measures))
    sums = [
        (F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name)
        for name in bucket_sums
    ]
    return (
        bucketed.withColumns(bucket_sums)
        .join(offsets, _BUCKET_KEYS, "left")
        .select(*df.columns, *sums)
    )


def with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `position`, a 1-based global row number. `order_by` must have no ties."""
    # Put all rows in one group; a literal key would be optimised away.
    single_group = df.withColumn("_all", F.pmod(F.hash(order_by[-1]), F.lit(1)))
    numbered = with_running_sums(single_group, ["_all"], order_by, {"rows": F.lit(1)})
    return numbered.select(*df.columns, F.col("running_rows").alias("position"))


def with_range_buckets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `piece`, a bucket index that splits each group into contiguous, task-sized ranges.

    Pass `like` to sample the split points from a cheaper DataFrame with a similar distribution
    over `keys` and `order_by`.
    """
    split_points = _choose_split_points(
        (df if like is None else like).select(*keys, *order_by), keys, order_by
    )
    if split_points is None:
        return df.withColumn("piece", F.lit(0))
    bucketed = _assign_buckets(df, split_points, keys, F.struct(*order_by))
    return bucketed.select(*df.columns, F.col("_piece").alias("piece"))


def _window_sums(
    measures: Mapping[str, Column], window: WindowSpec
) -> dict[str, Column]:
    return {
        f"{kind}_{name}": F.sum(measure).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )
        for name, measure in measures.items()
        for kind, end in _SUM_FRAME_ENDS.items()
    }


def _bucket_subtotals(
    bucketed: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    return bucketed.groupBy(*keys, "_piece").agg(*sums)


def _bucket_offsets(
    subtotals: DataFrame, keys: Sequence[str], names: Iterable[str]
) -> DataFrame:
    """For each bucket, sum earlier buckets as `_running_<name>` and all others as `_total_<name>`."""
    group_window = Window.partitionBy(*keys)
    sums = [
        (F.sum(name).over(window) - F.col(name)).alias(f"_{kind}_{name}")
        for name in names
        for kind, window in [
            ("running", group_window.orderBy("_piece")),
            ("total", group_window),
        ]
    ]
    return subtotals.select(*keys, "_piece", *sums)


def _with_sums_excluding_owner(
    df: DataFrame,
    split_points: DataFrame | None,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    owner_keys: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Add each row's group sums minus those of rows with the same `owner_keys`, in one shuffle.

    The per-owner offsets from other buckets are too large to broadcast. They are shuffled with the
    data as offset rows that sort first in each bucket: one for the group, and one for each owner
    in the bucket.
    """
    terms = {
        f"_{kind}_{name}": measure
        for name, measure in measures.items()
        for kind in _SUM_FRAME_ENDS
    }
    frame_ends = {
        f"{kind}_{name}": end
        for name in measures
        for kind, end in _SUM_FRAME_ENDS.items()
    }
    if split_points is None:
        entries = df.withColumns({**terms, "_piece": F.lit(0), "_balance": F.lit("")})
    else:
        bucketed = _assign_buckets(df, split_points, keys, F.struct(*order_by))
        owner_subtotals = _bucket_subtotals(
            bucketed.filter(F.col("_group").isNotNull()), [*keys, *owner_keys], measures
        )
        group_subtotals = _bucket_subtotals(
            owner_subtotals, keys, {name: F.col(name) for name in measures}
        )
        entries = bucketed.withColumns({**terms, "_balance": F.lit("")})
        for level, subtotals, extra_keys in [
            ("group", group_subtotals, []),
            ("owner", owner_subtotals, owner_keys),
        ]:
            offsets = _bucket_offsets(subtotals, [*keys, *extra_keys], measures)
            offsets = offsets.withColumn("_balance", F.lit(level))
            entries = entries.unionByName(offsets, allowMissingColumns=True)

    def build_sums(*partition_cols: Column | str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("_balance"), *order_by
        )
        return {
            name: F.sum(f"_{name}").over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, end in frame_ends.items()
        }

    # Each task sorts its rows twice, so size partitions to one bucket instead of the usual share.
    spark = df.sparkSession
    num_partitions = cap_task_count(
        spark, row_count // rows_per_bucket(spark, row_count) + 1
    )
    owner_sums = build_sums(*owner_keys, *keys, "_piece", F.col("_balance") == "group")
    group_sums = build_sums(*keys, "_piece")
    return (
        entries.repartition(num_partitions, *keys, "_piece")
        .withColumns(owner_sums)
        .filter("_balance != 'owner'")
        .withColumns({name: group_sums[name] - F.col(name) for name in frame_ends})
        .filter("_balance != 'group'")
        .select(*df.columns, *frame_ends)
    )


def _choose_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
) -> DataFrame | None:
    """Return the rows after which oversized groups are split, or None if there are none."""
    if not keys:
        raise ValueError(
            "there must be a key; a stored constant column makes one group of all"
        )
    sample = GroupSample(df, row_count)
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    flagged = sample.rows.withColumn("_ends_piece", position % sample.per_piece == 0)
    return sample.freeze(flagged.filter("_ends_piece").drop("_ends_piece"))


def _assign_buckets(
    df: DataFrame, split_points: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Add the bucket index `_piece`, the number of the group's split points below `sort_key`.

    Rows of a split group also get its keys as `_group` and its sorted boundaries as `_cuts`.
    """
    group = F.struct(*keys)
    boundaries = F.sort_array(F.collect_list(sort_key)).alias("_cuts")
    group_boundaries = split_points.groupBy(group.alias("_group")).agg(boundaries)
    df = df.join(F.broadcast(group_boundaries), group == F.col("_group"), "left")

    # Unroll the binary search to keep it in whole-stage codegen. Predicate pushdown must be
    # blocked, because a pushed filter's expression would triple in size at every step.
    bucket = F.col("_piece")
    df = df.withColumn("_piece", F.lit(0))
    for bit in reversed(range(max_bucket_count(df.sparkSession).bit_length())):
        candidate = bucket + (1 << bit)
        is_past_boundary = F.get("_cuts", candidate - 1) < sort_key
        df = df.withColumn(
            "_piece", F.when(is_past_boundary, candidate).otherwise(bucket)
        )
    return with_pushdown_barrier(df, "_piece", bucket)
