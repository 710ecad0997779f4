"""DataFrame idioms that the operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start bigint, end bigint>>"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def attach(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, of which one key may hold any share, to a table with few rows per key.

    Nulls match each other. The keys are compared as one struct, so that both sides reach the join
    straight from a shuffle even when `table` is an aggregate by the same keys. Only then does
    adaptive execution split the partitions of hot keys. Unlike `look_up`, this runs no job.
    """
    others = [name for name in table.columns if name not in keys]
    keyed = table.select(F.struct(*keys).alias("_key"), *others)
    return rows.join(keyed, F.struct(*keys) == F.col("_key"), how).drop("_key")


def total_text_bytes(docs: DataFrame) -> int:
    """The size of all texts, by which operators divide their work into parts of bounded size."""
    return docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
