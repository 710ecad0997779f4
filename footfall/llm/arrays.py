"""NumPy views of Arrow text columns, and array utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are several times larger than the text; at this size they fit in CPU cache.
CHUNK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_RANGE_BATCH_SIZE = 1 << 15


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `target_bytes` bytes of `column`."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from split_runs(batch, counts_to_offsets(sizes)[:-1] // target_bytes)


def split_runs(batch: pa.RecordBatch, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield one slice of `batch` for each run of equal labels."""
    run_starts = np.flatnonzero(is_run_start(labels))
    for start, end in zip(run_starts, [*run_starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of slices for each group. Batches must be sorted by the integer `key`."""
    slices = (
        part for batch in batches for part in split_runs(batch, batch[key].to_numpy())
    )
    return (group for _, group in groupby(slices, lambda part: part[key][0].as_py()))


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, treating nulls as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with `values[offsets[i]:offsets[i + 1]]` as row i."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [
        None,
        byte_offsets,
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_structs(column: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and field arrays keyed by name."""
    elements = column.flatten()
    counts = pc.list_value_length(column).fill_null(0).to_numpy()
    fields = {
        field.name: (
            values if field.type == pa.binary() else values.to_numpy().astype(np.int64)
        )
        for field, values in zip(elements.type, elements.flatten())
    }
    return counts_to_parent_indices(counts), fields


def build_span_lists(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    """Build a list of (`start`, `end`) structs per row. Spans must be sorted by `row_ids`."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)), spans
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `counts` with a leading zero."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return an array with each index i repeated `counts[i]` times."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of all values that occur more than once."""
    order = np.argsort(values)
    duplicate_positions = np.flatnonzero(~is_run_start(values[order]))
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_positions]] = mask[order[duplicate_positions - 1]] = True
    return mask


def merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row; return them sorted by row and start."""
    order = np.lexsort((starts, row_ids))
    row_ids, starts = row_ids[order], starts[order]
    row_base = row_ids.astype(np.int64) << 33
    running_max_end = np.maximum.accumulate(row_base + ends[order]) - row_base
    is_new_span = is_run_start(row_ids)
    is_new_span[1:] |= starts[1:] > running_max_end[:-1]
    return (
        row_ids[is_new_span],
        starts[is_new_span],
        running_max_end[np.roll(is_new_span, -1)],
    )


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a length-`size` mask of covered positions. Spans must be sorted and not overlap."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def remove_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    row_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Remove spans from a flattened column. Spans must already be merged and index into `data`."""
    removed_bytes = np.bincount(row_ids, ends - starts, len(offsets) - 1).astype(
        np.int64
    )
    return build_binary_array(
        data[~span_coverage_mask(len(data), starts, ends)],
        offsets - counts_to_offsets(removed_bytes),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    blocks = sliding_uint64(data)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _RANGE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _RANGE_BATCH_SIZE)
        sizes = ends[batch] - starts[batch]
        block_counts = (sizes + 7) >> 3
        range_ids = counts_to_parent_indices(block_counts)
        block_offsets = counts_to_offsets(block_counts)
        byte_offsets = (np.arange(block_offsets[-1]) - block_offsets[range_ids]) << 3
        remaining = sizes[range_ids] - byte_offsets
        values = (
            blocks[starts[batch][range_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        prefix_sums = counts_to_offsets(
            mix64(values + mix64(remaining.view(np.uint64))).view(np.int64)
        )
        hashes[batch] = np.diff(prefix_sums[block_offsets]).view(np.uint64)
    return hashes


class WordSpans(NamedTuple):
    """Byte ranges of the words in a batch of texts, with the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Tokenize a flattened column on ASCII whitespace and return the word spans."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's shingles of `shingle_size` words; return the hashes and per-text offsets."""
    num_windows = max(len(word_hashes) - shingle_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(shingle_size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[shift : shift + num_windows]
    shingle_counts = np.maximum(np.diff(offsets) - shingle_size + 1, 0)
    return mix64(
        hashes[concat_ranges(offsets[:-1], shingle_counts)]
    ), counts_to_offsets(shingle_counts)


def count_before(mask: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Count the true values in `mask` before each position."""
    return np.searchsorted(np.flatnonzero(mask), positions)


def code_points_before(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return positions - count_before((data & 0xC0) == 0x80, positions)
