"""Exact substring deduplication using a suffix array built from a prefix-free parse.

1. Split texts into phrases at triggers (see `phrases`). Equal substrings contain the same first
   trigger, so no repeat can start in a phrase whose closing trigger is unique. Dropping those
   phrases leaves the repetitive part of the corpus.
2. Range-partition the remaining phrases by closing trigger, each with as much of the following
   parse as a comparison can read. A very frequent trigger spans multiple partitions.
3. For each block, combine the suffix arrays of the dictionary and the parse to sort the text's
   suffixes, which makes repeats adjacent.
4. A trigger at a block boundary may continue in the next block. Match its distinct substrings
   across blocks using 128-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.frames import SPANS_TYPE, attach, total_text_bytes, text_or_empty
from footfall.llm.matching import Matcher, match_records, build_structured_array
from footfall.llm.phrases import PhraseParser

# Texts are keyed by hash and size, so identical texts share all matches.
_TEXT_KEY_COLUMNS = ["digest", "n_bytes"]
# A run of `count` consecutive substring start positions, beginning at `start`.
_POSITION_FIELDS = [
    ("digest", "<i8"),
    ("n_bytes", "<i8"),
    ("start", "<i4"),
    ("count", "<i4"),
]
_STARTS_DTYPE = np.dtype(_POSITION_FIELDS)
_PHRASE_DTYPE = np.dtype([("hash", "<u8"), *_POSITION_FIELDS])
_FINGERPRINT_DTYPE = np.dtype(
    [("hash", "<u8"), ("rest_of_hash", "<u8"), *_POSITION_FIELDS]
)

_EXCERPT_SCHEMA = "trigger bigint, digest bigint, n_bytes bigint, start int, count int, excerpt binary"


def remove_exact_repeats(
    docs: DataFrame, length: int = 200, block_bytes: int = 80 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including those that overlap or repeat within one text. Substrings
    never cross text boundaries. Returns one row per input row with `doc_id`, `n_bytes`, `spans`
    (the maximal removed byte ranges, end-exclusive) and `kept`, which is binary because a removal
    may split a multi-byte character. `block_bytes` bounds the memory used to sort one block and
    does not affect the result.

    Null text is treated as empty. Every row is a separate document regardless of `doc_id`, so
    duplicate rows count as repeats. Each text, however long, is held in memory by a single task.
    Other columns are ignored.
    """
    parser = PhraseParser(length)
    text = text_or_empty().cast("binary")
    key_columns = [
        F.xxhash64(text).alias("digest"),
        F.length(text).cast("long").alias("n_bytes"),
    ]
    texts_df = docs.select("doc_id", *key_columns, text.alias("text"))
    estimated_phrases = 2 * total_text_bytes(docs) // parser.gap

    def join_positions(positions_df: DataFrame, how: str) -> DataFrame:
        # Both joins read all columns of `texts_df` so that they can reuse one shuffle.
        positions_agg = F.collect_set(F.struct("start", "count")).alias("places")
        return attach(
            texts_df,
            positions_df.groupBy(*_TEXT_KEY_COLUMNS).agg(positions_agg),
            _TEXT_KEY_COLUMNS,
            how,
        )

    trigger_matcher = Matcher(_PHRASE_DTYPE, _STARTS_DTYPE, _find_duplicate_records)
    sorted_df = texts_df.drop("doc_id").sortWithinPartitions(*_TEXT_KEY_COLUMNS)
    candidates_df = match_records(
        sorted_df,
        partial(_emit_trigger_records, parser),
        trigger_matcher,
        estimated_phrases,
    )
    excerpts_df = join_positions(candidates_df, "inner").mapInArrow(
        partial(_extract_candidate_excerpts, parser), _EXCERPT_SCHEMA
    )

    sort_keys = ["trigger", *_TEXT_KEY_COLUMNS, "start", "count"]
    partitioned_df = excerpts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    search = partial(
        _search_blocks, parser, max(block_bytes // (length * parser.gap), 1)
    )
    repeats_df = match_records(
        partitioned_df,
        search,
        Matcher(_FINGERPRINT_DTYPE, _STARTS_DTYPE, _find_duplicate_records),
        estimated_phrases,
    )

    schema = texts_df.select(
        "doc_id", "n_bytes", F.lit(None).cast(SPANS_TYPE).alias("spans")
    ).schema
    return join_positions(repeats_df, "left").mapInArrow(
        partial(_remove_repeated_spans, length),
        schema.toNullable().add("kept", "binary"),
    )


def _find_duplicate_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of records with a duplicate hash, and one representative per hash."""
    is_first = arrays.is_run_start(
        *(records[name] for name in records.dtype.names[: -len(_POSITION_FIELDS)])
    )
    is_distinct = arrays.is_run_start(*(records[name] for name in records.dtype.names))
    duplicates = records[is_distinct & ~(is_first & np.roll(is_first, -1))]
    return (
        build_structured_array(
            _STARTS_DTYPE, *(duplicates[name] for name in _STARTS_DTYPE.names)
        ),
        records[is_first],
    )


def _extract_phrases(
    parser: PhraseParser, chunk: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each phrase's row index and valid substring starts, keyed by closing trigger hash."""
    phrase_rows, triggers = parser.triggers(data, offsets)
    starts = np.where(
        arrays.is_run_start(phrase_rows), offsets[phrase_rows], np.roll(triggers, 1)
    )
    counts = np.minimum(triggers, offsets[phrase_rows + 1] - parser.length + 1) - starts
    hashes = arrays.hash_byte_ranges(data, triggers, triggers + parser.window)
    text_keys = (chunk[name].to_numpy()[phrase_rows] for name in _TEXT_KEY_COLUMNS)
    phrases = build_structured_array(
        _PHRASE_DTYPE, hashes, *text_keys, starts - offsets[phrase_rows], counts
    )
    return phrase_rows[counts > 0], phrases[counts > 0]


def _emit_trigger_records(
    parser: PhraseParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in arrays.chunks(batches, "text"):
        yield np.empty(0, _STARTS_DTYPE), _extract_phrases(
            parser, chunk, *arrays.flatten_bytes(chunk["text"])
        )[1]


def _extract_candidate_excerpts(
    parser: PhraseParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate phrases with their trailing context. A null excerpt marks a known repeat.

    Identical texts arrive together, so their excerpts are deduplicated before the shuffle, as are
    those of periodic text.
    """
    for chunk in arrays.chunks(batches, "text"):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        phrase_rows, phrases = _extract_phrases(parser, chunk, data, offsets)
        rows, positions = arrays.flatten_structs(chunk["places"])
        is_candidate = np.isin(
            offsets[phrase_rows] + phrases["start"], offsets[rows] + positions["start"]
        )
        phrase_rows = phrase_rows[is_candidate]
        phrases = phrases[is_candidate]

        starts = offsets[phrase_rows] + phrases["start"]
        ends = starts + phrases["count"] + parser.length - 1
        raw, seen = data.tobytes(), {}
        bounds = enumerate(zip(starts.tolist(), ends.tolist()))
        first_indices = np.array(
            [seen.setdefault(raw[start:end], i) for i, (start, end) in bounds], np.int64
        )
        yield _build_excerpt_batch(
            phrases[list(seen.values())], pa.array(list(seen), pa.binary())
        )

        is_duplicate = arrays.is_duplicated(first_indices)
        starts = phrases["start"][is_duplicate]
        counts = phrases["count"][is_duplicate]
        rows, starts, ends = arrays.merge_spans(
            phrase_rows[is_duplicate], starts, starts + counts
        )
        digests, sizes = (chunk[name].to_numpy()[rows] for name in _TEXT_KEY_COLUMNS)
        known_repeats = build_structured_array(
            _PHRASE_DTYPE,
            digests.view(np.uint64),
            digests,
            sizes,
            starts,
            ends - starts,
        )
        yield _build_excerpt_batch(np.unique(known_repeats), None)


def _build_excerpt_batch(
    phrases: np.ndarray, excerpts: pa.Array | None
) -> pa.RecordBatch:
    columns = {name: phrases[name].copy() for name, _ in _POSITION_FIELDS}
    columns["excerpt"] = (
        pa.nulls(len(phrases), pa.binary()) if excerpts is None else excerpts
    )
    return pa.record_batch({"trigger": phrases["hash"].astype(np.int64), **columns})


def _search_blocks(
    parser: PhraseParser, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        known_repeats = batch.filter(batch["excerpt"].is_null())
        fields = (known_repeats[name].to_numpy() for name in _STARTS_DTYPE.names)
        yield build_structured_array(_STARTS_DTYPE, *fields), np.empty(
            0, _FINGERPRINT_DTYPE
        )
        candidates = batch.filter(batch["excerpt"].is_valid())
        for block_start in range(0, len(candidates), block_rows):
            yield _search_block(parser, candidates.slice(block_start, block_rows))


def _search_block(
    parser: PhraseParser, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's repeats and fingerprints of substrings that may repeat in adjacent blocks."""
    data, offsets = arrays.flatten_bytes(block["excerpt"])
    positions, matches_previous = parser.sorted_suffixes(data, offsets)
    rows = arrays.counts_to_parent_indices(np.diff(offsets))[positions]
    triggers, digests, sizes, starts = (
        block[name].to_numpy() for name in ["trigger", *_TEXT_KEY_COLUMNS, "start"]
    )
    text_positions = positions - offsets[rows] + starts[rows]

    is_repeat = matches_previous | np.roll(matches_previous, -1)
    selected_rows, span_starts, span_ends = arrays.merge_spans(
        rows[is_repeat], text_positions[is_repeat], text_positions[is_repeat] + 1
    )
    repeats = build_structured_array(
        _STARTS_DTYPE,
        digests[selected_rows],
        sizes[selected_rows],
        span_starts,
        span_ends - span_starts,
    )

    on_boundary = ~matches_previous & np.isin(triggers, triggers[[0, -1]])[rows]
    raw = data.tobytes()
    selected_rows = rows[on_boundary]
    substrings = (
        raw[start : start + parser.length] for start in positions[on_boundary].tolist()
    )
    hash_halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, substrings)), "<u8"
    ).reshape(-1, 2)
    return repeats, build_structured_array(
        _FINGERPRINT_DTYPE,
        *hash_halves.T,
        digests[selected_rows],
        sizes[selected_rows],
        text_positions[on_boundary],
        1,
    )


def _remove_repeated_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches, "text"):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        rows, positions = arrays.flatten_structs(chunk["places"])
        repeat_ends = positions["start"] + positions["count"] + length - 1
        rows, starts, ends = arrays.merge_spans(rows, positions["start"], repeat_ends)
        row_offsets = offsets[rows]
        remaining_text = arrays.remove_spans(
            data, offsets, rows, row_offsets + starts, row_offsets + ends
        )
        spans = arrays.build_span_lists(rows, starts, ends, len(chunk))
        output_batch = chunk.select(["doc_id", "n_bytes"]).append_column("spans", spans)
        yield output_batch.append_column("kept", remaining_text)
