"""User-defined aggregates, specified by an initial state and add, merge and result functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

State = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class Aggregate:
    """A mergeable aggregate over one column.

    A state is a tuple matching `state_schema`, and `result` returns a tuple matching
    `result_schema`. The functions are vectorised: written as if for one group, but called with
    NumPy arrays holding many states. `merge` must be associative and commutative, with `start` as
    its identity.
    """

    start: tuple
    add: Callable[[State, np.ndarray], State]
    merge: Callable[[State, State], State]
    result: Callable[[State], State]
    state_schema: str
    result_schema: str


# Sum logarithms, because the raw product overflows after a few hundred values.
GEOMETRIC_MEAN = Aggregate(
    start=(0, 0.0),
    add=lambda state, value: (state[0] + 1, state[1] + np.log(value)),
    merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
    result=lambda state: (state[0], np.exp(state[1] / state[0])),
    state_schema="value_count bigint, log_sum double",
    result_schema="value_count bigint, geometric_mean double",
)


def aggregate_with(
    df: DataFrame, keys: Sequence[str], value_col: str, aggregate: Aggregate
) -> DataFrame:
    """Apply `aggregate` to the non-null values of each group.

    As with a built-in aggregate, each task partially aggregates its rows to one state per group
    before the shuffle, and the states are merged after it. No group is materialised in memory.
    """
    keys = list(keys)
    key_fields = list(df.select(*keys).schema)
    state_schema = StructType(
        key_fields + list(StructType.fromDDL(aggregate.state_schema))
    )
    result_schema = StructType(
        key_fields + list(StructType.fromDDL(aggregate.result_schema))
    )
    state_fields = list(to_arrow_schema(state_schema))[len(keys) :]
    result_fields = list(to_arrow_schema(result_schema))[len(keys) :]

    def build_row_states(batch: pa.RecordBatch) -> pa.RecordBatch:
        initial_state = tuple(np.full(len(batch), field) for field in aggregate.start)
        state = aggregate.add(
            initial_state, batch[value_col].to_numpy(zero_copy_only=False)
        )
        return _build_record_batch(batch.select(keys), state_fields, state)

    def partial_aggregate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_sorted_states(map(build_row_states, batches), keys, aggregate)

    def final_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _merge_sorted_states(batches, keys, aggregate):
            yield _build_record_batch(
                batch.select(keys),
                result_fields,
                aggregate.result(_extract_state(batch, keys)),
            )

    values = (
        df.select(*keys, value_col)
        .dropna(subset=[value_col])
        .sortWithinPartitions(*keys)
    )
    partial_states = values.mapInArrow(partial_aggregate, state_schema.toNullable())
    shuffled_states = partial_states.repartition(*keys).sortWithinPartitions(*keys)
    return shuffled_states.mapInArrow(final_aggregate, result_schema.toNullable())


def _merge_sorted_states(
    batches: Iterator[pa.RecordBatch], keys: list[str], aggregate: Aggregate
) -> Iterator[pa.RecordBatch]:
    """Merge key-sorted states into one per key, carrying each batch's last group into the next."""
    pending = []
    for batch in filter(len, batches):
        merged = _merge_adjacent_states(
            pa.concat_batches([*pending, batch]), keys, aggregate
        )
        pending = [merged.slice(len(merged) - 1)]
        yield merged.slice(0, len(merged) - 1)
    yield from pending


def _merge_adjacent_states(
    batch: pa.RecordBatch, keys: list[str], aggregate: Aggregate
) -> pa.RecordBatch:
    """Merge each run of equal keys by pairwise tree reduction, vectorised across all runs."""
    is_run_start = np.zeros(len(batch), bool)
    is_run_start[0] = True
    for column in batch.select(keys).columns:
        codes = pc.dictionary_encode(column, null_encoding="encode").indices.to_numpy()
        is_run_start[1:] |= codes[1:] != codes[:-1]
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    run_end = np.append(run_starts[1:], len(batch))[run_ids]

    state = _extract_state(batch, keys)
    left, stride = np.arange(len(batch)), 1
    while True:
        is_pair_start = (left - run_starts[run_ids[left]]) % (2 * stride) == 0
        left = left[is_pair_start & (left + stride < run_end[left])]
        if not len(left):
            break
        pairs = [
            tuple(field[indices] for field in state)
            for indices in (left, left + stride)
        ]
        for field, merged in zip(state, aggregate.merge(*pairs), strict=True):
            field[left] = merged
        stride *= 2
    fields = list(batch.schema)[len(keys) :]
    return _build_record_batch(
        batch.select(keys).take(run_starts),
        fields,
        tuple(field[run_starts] for field in state),
    )


def _extract_state(batch: pa.RecordBatch, keys: list[str]) -> State:
    columns = batch.columns[len(keys) :]
    return tuple(
        column.to_numpy(zero_copy_only=False, writable=True) for column in columns
    )


def _build_record_batch(
    keys: pa.RecordBatch, fields: list[pa.Field], values: State
) -> pa.RecordBatch:
    arrays = [
        pa.array(value, field.type) for field, value in zip(fields, values, strict=True)
    ]
    names = [*keys.schema.names, *(field.name for field in fields)]
    return pa.RecordBatch.from_arrays([*keys.columns, *arrays], names)
