"""Word shingles and their document frequencies across all distinct texts.

Texts are hash-partitioned into blocks and shingles into buckets, both of bounded size. Each block
sends a 32-bit fingerprint per shingle to that shingle's bucket, and receives counts only for those
that also occur in another text. Shingles that collide on both bucket and fingerprint are counted
together. This overcounts about one in 7,000 shingles at any scale, and never undercounts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.matching import build_structured_array
from footfall.session import task_count

_BLOCK_BYTES = 4 << 20
_DOC_FREQUENCY_DTYPE = np.dtype([("index", "<u4"), ("texts", "<f4")])


class ShingleBlock(NamedTuple):
    """The row index into `keys`, hash and term frequency of each distinct (text, shingle) pair."""

    keys: pa.Array
    owners: np.ndarray
    hashes: np.ndarray
    occurrences: np.ndarray


def map_shingles_with_frequencies(
    texts: DataFrame,
    shingle_size: int,
    total_bytes: int,
    map_func: Callable[[ShingleBlock, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `map_func` to each block and the document frequencies of its shingles.

    `texts` must have `text` and `key` columns, with identical texts sharing a key. `total_bytes`
    is the combined size of the texts. A text with fewer than `shingle_size` words yields one
    shingle, or none if it has no words.
    """
    num_partitions = max(
        task_count(texts.sparkSession), total_bytes // _BLOCK_BYTES + 1
    )

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(map(_deduplicate_rows, batches), "text"):
            yield pa.record_batch(
                {"key": chunk["key"], "words": _hash_words(chunk["text"], shingle_size)}
            )

    def build_frequency_requests(rows: pa.Table) -> pa.Table:
        hashes = _build_shingle_block(rows, shingle_size).hashes
        buckets, bucket_starts = np.unique(
            _assign_buckets(hashes, num_partitions), return_index=True
        )
        fingerprints = arrays.build_binary_array(
            hashes.astype(np.uint32), np.append(bucket_starts, len(hashes))
        )
        block_ids = pa.repeat(rows["block"][0], len(buckets))
        return pa.table({"asker": block_ids, "bucket": buckets, "bits": fingerprints})

    def process_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _build_shingle_block(rows, shingle_size)
        bucket_starts = np.searchsorted(
            _assign_buckets(block.hashes, num_partitions),
            responses["bucket"].to_numpy(),
        )
        packed, byte_offsets = arrays.flatten_bytes(responses["counts"])
        counts = packed.view(_DOC_FREQUENCY_DTYPE)
        sizes = np.diff(byte_offsets) // _DOC_FREQUENCY_DTYPE.itemsize
        frequencies = np.ones(len(block.hashes))
        frequencies[np.repeat(bucket_starts, sizes) + counts["index"]] = counts["texts"]
        return map_func(block, frequencies)

    hashed_df = texts.select("key", "text").mapInArrow(
        hash_words, "key binary, words binary"
    )
    blocks = hashed_df.withColumn(
        "block", F.pmod(F.xxhash64("key"), F.lit(num_partitions))
    ).groupBy("block")
    requests_by_bucket = blocks.applyInArrow(
        build_frequency_requests, "asker bigint, bucket bigint, bits binary"
    ).groupBy("bucket")
    responses_df = requests_by_bucket.applyInArrow(
        _compute_document_frequencies, "asker bigint, bucket bigint, counts binary"
    )
    return blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
        process_block, schema
    )


def _deduplicate_rows(rows: pa.RecordBatch) -> pa.RecordBatch:
    codes = rows["key"].dictionary_encode().indices.to_numpy()
    return rows.take(np.unique(codes, return_index=True)[1])


def _hash_words(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Hash each word to 32 bits, zero-padding any text with words to at least one full shingle."""
    data, offsets = arrays.flatten_bytes(texts)
    words = arrays.find_words(data, offsets)
    word_counts = np.diff(words.offsets)
    padded_offsets = arrays.counts_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, shingle_size), 0)
    )
    hashes = np.zeros(padded_offsets[-1], np.uint32)
    hashes[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
        arrays.hash_byte_ranges(data, words.starts, words.ends)
    )
    return arrays.build_binary_array(hashes, padded_offsets)


def _build_shingle_block(rows: pa.Table, shingle_size: int) -> ShingleBlock:
    """Build a block's shingles, sorted by hash so their order is independent of row order."""
    texts = _deduplicate_rows(pa.concat_batches(rows.to_batches()))
    packed_words, byte_offsets = arrays.flatten_bytes(texts["words"])
    hashes, offsets = arrays.hash_shingles(
        packed_words.view(np.uint32), byte_offsets // 4, shingle_size
    )
    order = np.argsort(hashes, stable=True)
    hashes = hashes[order]
    doc_indices = arrays.counts_to_parent_indices(np.diff(offsets))[order]
    run_starts = np.flatnonzero(arrays.is_run_start(hashes, doc_indices))
    occurrences = np.diff(run_starts, append=len(hashes))
    return ShingleBlock(
        texts["key"], doc_indices[run_starts], hashes[run_starts], occurrences
    )


def _assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def _compute_document_frequencies(questions: pa.Table) -> pa.Table:
    fingerprints, byte_offsets = arrays.flatten_bytes(questions["bits"])
    _, inverse, counts = np.unique(
        fingerprints.view(np.uint32), return_inverse=True, return_counts=True
    )
    shared_indices = np.flatnonzero(counts[inverse] > 1)
    offsets = np.searchsorted(shared_indices, byte_offsets // 4)
    local_indices = shared_indices - np.repeat(byte_offsets[:-1] // 4, np.diff(offsets))
    packed = arrays.build_binary_array(
        build_structured_array(
            _DOC_FREQUENCY_DTYPE, local_indices, counts[inverse[shared_indices]]
        ),
        offsets,
    )
    responses = questions.select(["asker", "bucket"]).append_column("counts", packed)
    return responses.filter(np.diff(offsets) > 0)
