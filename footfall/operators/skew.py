"""Skew detection and skew-tolerant joins using broadcasting or key salting."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from footfall.session import max_broadcast_bytes, min_bucket_rows, task_count

_BUCKETS_PER_TASK = 4
_SAMPLES_PER_BUCKET = 64
_SAMPLE_SEED = 7
_BYTES_PER_VALUE = 16
# Cap each table at this fraction of the remaining broadcast budget to leave room for small tables.
_BROADCAST_BUDGET_FRACTION = 0.25


def max_bucket_count(spark: SparkSession) -> int:
    """Return an upper bound on the bucket count across all groups: twice the expected maximum."""
    return 2 * _BUCKETS_PER_TASK * task_count(spark) - 1


def rows_per_bucket(spark: SparkSession, row_count: int) -> int:
    """Return the target bucket size, given the total row count across all groups."""
    return max(
        row_count // (_BUCKETS_PER_TASK * task_count(spark)), min_bucket_rows(spark)
    )


class GroupSample:
    """A sample used to decide which groups to split, and into how many buckets.

    A bucket holds a quarter of the average rows per task and is represented by `per_piece` sampled
    rows, so the sample size scales with the task count rather than the data. The sample affects
    only partitioning, never results. Pass `row_count` to avoid counting the input.
    """

    def __init__(self, rows: DataFrame, row_count: int | None = None):
        total_rows = rows.count() if row_count is None else row_count
        bucket_rows = rows_per_bucket(rows.sparkSession, total_rows)
        self.fits_one_piece = total_rows <= bucket_rows
        self.per_piece = min(_SAMPLES_PER_BUCKET, bucket_rows)
        self.rows = rows.sample(self.per_piece / bucket_rows, _SAMPLE_SEED)

    def freeze(self, splits: DataFrame) -> DataFrame | None:
        """Materialise a split plan (at most one row per bucket) locally, or return None if empty.

        This gives every use and every task retry the same plan. The limit puts a hard bound on its
        size; dropping a split only makes a bucket larger.
        """
        if self.fits_one_piece:
            return None
        spark = splits.sparkSession
        arrow_table = splits.limit(max_bucket_count(spark)).toArrow()
        return (
            spark.createDataFrame(arrow_table, splits.schema)
            if len(arrow_table)
            else None
        )


def decoded_size(df: DataFrame) -> float:
    """Eagerly measure a DataFrame's decoded size in bytes. Returns infinity for nested schemas."""
    row_bytes = F.lit(_BYTES_PER_VALUE * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            return inf
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def is_broadcastable(df: DataFrame) -> bool:
    """Eagerly check whether a flat DataFrame's decoded size fits the session's broadcast limit."""
    return decoded_size(df) <= max_broadcast_bytes(df.sparkSession)


def look_up(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    known_small: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, whose join keys may be heavily skewed, to a lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise hot keys are salted across several tasks, and the
    matching lookup rows are replicated for each salt. The salt is a hash of the whole row so that
    it is deterministic on retry; collapse exact duplicates beforehand.

    Measuring size and skew scans the inputs eagerly, so pin expensive inputs or avoid the scans.
    Set `known_small` if this or a larger table has already passed `is_broadcastable`. Pass `like`
    to detect hot keys on a cheaper DataFrame with the same keys, such as the input to earlier joins.
    """
    if known_small or is_broadcastable(lookup_table):
        return rows.join(F.broadcast(lookup_table), list(keys), how)
    hot_keys = _find_hot_keys(rows if like is None else like, keys)
    salted_rows, replicated_lookup, join_keys = _salt_join_inputs(
        rows, lookup_table, keys, hot_keys
    )
    return salted_rows.join(replicated_lookup, join_keys, how).drop("_salt")


class LookupJoiner:
    """Runs many lookup joins, such as one per training iteration, under a shared broadcast budget.

    Every broadcast goes through the driver, so the session's limit applies to their combined size.
    A table that no longer fits falls back to a shuffle join, as in `look_up`.
    """

    def __init__(self, spark: SparkSession):
        self._allowance = max_broadcast_bytes(spark)
        self._hot: dict[tuple, DataFrame | None] = {}

    def look_up(
        self,
        rows: DataFrame,
        lookup_table: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        size: float | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join `rows` to a lookup table with few rows per key.

        Pass `size`, the `decoded_size` of this or a larger table, to skip measuring it. The hot
        keys of `like` are computed once and cached across calls.
        """
        size = decoded_size(lookup_table) if size is None else size
        if self.has_room_for(size):
            self._allowance -= size
            return rows.join(F.broadcast(lookup_table), list(keys), how)
        cache_key = (rows if like is None else like, tuple(keys))
        if cache_key not in self._hot:
            self._hot[cache_key] = _find_hot_keys(*cache_key)
        salted_rows, replicated_lookup, join_keys = _salt_join_inputs(
            rows, lookup_table, keys, self._hot[cache_key]
        )
        # Without the hint, Spark would still auto-broadcast a table that is small on disk.
        return salted_rows.join(
            replicated_lookup.hint("shuffle_hash"), join_keys, how
        ).drop("_salt")

    def has_room_for(self, size: float) -> bool:
        """Return whether the remaining budget allows broadcasting a table of this decoded size."""
        return size <= _BROADCAST_BUDGET_FRACTION * self._allowance


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each hot key, or None if there are no hot keys."""
    sample = GroupSample(rows.select(*keys))
    salt_count = F.ceil(F.count("*") / sample.per_piece).alias("_salts")
    by_hash = sample.rows.groupBy(F.xxhash64(*keys).alias("_hot"))
    return sample.freeze(by_hash.agg(salt_count).filter("_salts > 1"))


def _salt_join_inputs(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt `hot_keys` on both sides of a join, and return both sides and the join keys."""
    if hot_keys is None:
        return rows, lookup_table, list(keys)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged = df.join(
            F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_hot"), "left"
        )
        return flagged.withColumn("_salt", salt).drop("_hot", "_salts")

    salt_count = F.coalesce("_salts", F.lit(1))
    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), salt_count))
    replicated_lookup = add_salt(
        lookup_table, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_rows, replicated_lookup, [*keys, "_salt"]
