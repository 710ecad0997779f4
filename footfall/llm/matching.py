"""Match small records by hash, for workloads where each text produces hundreds of them.

One Spark row per record would take more space than the text itself. Instead, each task packs its
records into one row per hash bucket for the shuffle, and only the matches are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.arrays import is_duplicated, is_run_start, iter_sorted_groups
from footfall.session import task_count

_RECORD_BATCH_SIZE = 500_000


@dataclass(frozen=True)
class Matcher:
    """Defines how records with the same hash are matched.

    `record` and `finding` are the structured dtypes of input records and output matches. A record's
    first field is `hash`. `settle` takes the records with a duplicate hash, sorted by all fields,
    and returns the matches plus the few records that still need comparing across tasks. It runs as
    a map-side combiner and again after the shuffle, so even the most frequent hash contributes only
    a few records per batch.
    """

    record: np.dtype
    finding: np.dtype
    settle: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def build_structured_array(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from fields in dtype order. All but the first may be scalars."""
    result = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        result[name] = values
    return result


def match_records(
    df: DataFrame,
    emit_records: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
    ],
    matcher: Matcher,
    expected_records: int,
) -> DataFrame:
    """Match records by hash and return one row per match.

    `emit_records` converts batches of `df` into (known matches, records) pairs. `df` must be sorted
    within partitions so that task retries are deterministic: a retried task must combine the same
    records and send the same output to every bucket.
    """
    n_tasks = task_count(df.sparkSession)
    n_buckets = n_tasks * (expected_records // (n_tasks * _RECORD_BATCH_SIZE) + 1)
    match_dtype = matcher.finding
    schema = pa.schema(
        [(name, pa.from_numpy_dtype(match_dtype[name])) for name in match_dtype.names]
    )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for known_matches, records in _coalesce_batches(emit_records(batches)):
            matches, unresolved = _resolve_matches(records, matcher)
            matches = np.concatenate([known_matches, matches])
            matches = matches[np.argsort(matches[match_dtype.names[0]], stable=True)]
            # Matches need no further comparison, so distribute them evenly regardless of hash.
            bucket_ids = np.arange(len(matches)) * n_buckets // max(
                len(matches), 1
            ) + len(records)
            yield _serialize_buckets(matches, bucket_ids % n_buckets, is_finding=True)
            yield _serialize_buckets(
                unresolved, unresolved["hash"] % n_buckets, is_finding=False
            )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_sorted_groups(batches, "bucket"):
            packed_table = pa.Table.from_batches(list(group))
            matches, _ = _resolve_matches(
                _deserialize_buckets(packed_table, matcher.record, is_finding=False),
                matcher,
            )
            for part in (
                matches,
                _deserialize_buckets(packed_table, match_dtype, is_finding=True),
            ):
                yield pa.record_batch(
                    [part[name].copy() for name in match_dtype.names], schema
                )

    packed_df = df.mapInArrow(
        map_partition, "bucket int, is_finding boolean, planes binary"
    )
    shuffled_df = packed_df.repartitionById(
        n_tasks, F.col("bucket")
    ).sortWithinPartitions("bucket")
    return shuffled_df.mapInArrow(reduce_partition, from_arrow_schema(schema))


def _coalesce_batches(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, ...]]:
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        size += sum(map(len, batch))
        if size >= _RECORD_BATCH_SIZE:
            yield tuple(map(np.concatenate, zip(*pending)))
            pending, size = [], 0
    if pending:
        yield tuple(map(np.concatenate, zip(*pending)))


def _resolve_matches(
    records: np.ndarray, matcher: Matcher
) -> tuple[np.ndarray, np.ndarray]:
    has_duplicate_hash = is_duplicated(records["hash"])
    candidates = records[has_duplicate_hash]
    order = np.lexsort([candidates[name] for name in reversed(candidates.dtype.names)])
    matches, unresolved = matcher.settle(candidates[order])
    return matches, np.concatenate([records[~has_duplicate_hash], unresolved])


def _serialize_buckets(
    items: np.ndarray, bucket_ids: np.ndarray, is_finding: bool
) -> pa.RecordBatch:
    """Serialize items into one row per bucket.

    Items from the same document stay adjacent and are transposed into byte planes, so every field
    except the hashes compresses well.
    """
    order = np.argsort(bucket_ids, stable=True)
    bucket_starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    parts = np.split(
        items.view(np.uint8).reshape(-1, items.itemsize).take(order, 0), bucket_starts
    )[1:]
    columns = {
        "bucket": bucket_ids[order[bucket_starts]].astype(np.int32),
        "is_finding": np.full(len(bucket_starts), is_finding),
        "planes": pa.array([part.T.tobytes() for part in parts], pa.binary()),
    }
    return pa.record_batch(columns)


def _deserialize_buckets(
    packed_table: pa.Table, dtype: np.dtype, is_finding: bool
) -> np.ndarray:
    payloads = packed_table["planes"].filter(
        packed_table["is_finding"].to_numpy() == is_finding
    )
    planes = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in [b"", *payloads.to_pylist()]
    ]
    return np.frombuffer(np.concatenate(planes, axis=1).T.tobytes(), dtype)
