"""Cutting passages that an earlier document already holds, exactly or nearly.

1. Tokens are word shingles. The compact windows of several hash functions are joined by their
   intervals (`compact_windows`), and each joined window is linked to one of an earlier document
   that agrees on all those hashes. Links form chains, so no document becomes a hub.
2. At the earlier document, the links of one alignment are joined into stretches, whose tokens go
   to the later one.
3. There every passage of a stretch is verified by the Jaccard similarity of the two token sets.
4. Where many documents share a signature, the linked one need not be the one with the copy. So
   every passage that still stands is sought among all earlier ones of its signature (`partners`),
   in tiles of bounded size. Windows that proved to be exact copies leave that to their originals.
5. The partners found there are links too, and are verified with their surroundings as in 2 and 3.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.compact_windows import build_compact_windows, intersect_windows
from footfall.llm.frames import SPANS_TYPE, attach, text_or_empty
from footfall.llm.matching import Matcher, match_records, build_structured_array
from footfall.llm.partners import SimilarPassageSearch
from footfall.session import task_count

# Documents are ordered by id, and by the hash of their text where ids are equal or null.
_DOC_KEY_COLUMNS = ["doc", "digest"]
_MAX_DOC_ID = (1 << 63) - 1
# The `count` passages that begin at consecutive words from `start` on.
_POSITION_FIELDS = [
    ("doc", "<i8"),
    ("digest", "<i8"),
    ("start", "<i4"),
    ("count", "<i4"),
]
_WINDOW_DTYPE = np.dtype([("hash", "<u8"), *_POSITION_FIELDS, ("to_centre", "<i4")])
# The later document's words lie `shift` places after their counterparts in the earlier one.
# A link without later passages only marks its window as one whose signature is shared.
_LATER_POSITION_FIELDS = [(f"later_{name}", kind) for name, kind in _POSITION_FIELDS]
_LINK_DTYPE = np.dtype([*_POSITION_FIELDS, *_LATER_POSITION_FIELDS, ("shift", "<i4")])
# Of a window's passages, all that still stand are among the `standing` after the first `skipped`.
_MEMBER_DTYPE = np.dtype(
    [("hash", "<i8"), *_POSITION_FIELDS, ("skipped", "<i4"), ("standing", "<i4")]
)
# As `standing`, this marks a run of copies, which is not a window and has no signature.
_COPIED_MARKER = -1

_SEGMENT_SCHEMA = (
    "doc bigint, digest bigint, start bigint, end bigint, origin bigint, tokens binary"
)
_TILE_ASSIGNMENT_SCHEMA = "tile bigint, doc bigint, digest bigint, start int, skipped int, standing int, tokens binary"
_LINK_SCHEMA = (
    "doc bigint, digest bigint, start int, count int, "
    "later_doc bigint, later_digest bigint, later_start int, later_count int, shift int"
)
_BYTES_PER_WORD = 6
_VERIFY_BATCH_SIZE = 1 << 14
_SEARCH_BATCH_SIZE = 1 << 11


@dataclass(frozen=True)
class PassageRules:
    """Passages of `words` words are copies if their sets of shingles reach `similarity`.

    They are compared if they agree on all `hashes_per_band` min-hashes of one of `bands` bands.
    `tile_windows`, the windows on either side of a tile, bounds memory only.
    """

    words: int = 50
    shingle: int = 5
    similarity: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2
    tile_windows: int = 1 << 13

    def __post_init__(self):
        if (
            not 1 <= self.shingle <= self.words
            or min(self.bands, self.hashes_per_band) < 1
        ):
            raise ValueError(
                "a passage needs at least one shingle, one band and one hash"
            )
        if self.tile_windows < 1:
            raise ValueError("a tile needs at least one window")

    @property
    def width(self) -> int:
        """The shingles in a passage."""
        return self.words - self.shingle + 1


def remove_duplicate_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Cut from `text` the passages of which a document with a smaller `doc_id` holds a copy.

    A cut begins and ends with shingles that both documents hold, and leaves the white space around
    it. No passage survives word for word in two documents. A near copy is found whenever it shares
    a signature with its source, which more bands make likelier, however many other documents share
    it too. Repeats within one document stay.

    Every row is returned with all its columns, and with `n_words`, `n_removed_words` and
    `removed_spans` (code points of the original text, end excluded), which replace columns of those
    names. Null, empty and short texts stay as they are. Null ids come last, and equal ids are
    ordered by a hash of the text. Rows equal in id and text are one document and get one result.
    A task holds one long text whole.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    text = text_or_empty()
    measures = [F.count_distinct(doc) < F.count("*"), F.sum(F.octet_length(text))]
    ids_repeat, size = docs.agg(*measures).first()
    # Every record carries the digest. Where ids suffice it is zero, which compresses to nothing.
    digest = F.xxhash64(text) if ids_repeat else F.lit(0).cast("long")
    texts = docs.select(
        doc.alias("doc"),
        digest.alias("digest"),
        F.col("text").cast("string").alias("text"),
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )
    per_word = 2 * rules.bands * rules.hashes_per_band / rules.width
    windows = int(per_word * (size or 0) / _BYTES_PER_WORD)
    tasks = task_count(docs.sparkSession)

    def with_items(items: DataFrame, how: str) -> DataFrame:
        # All joins take all columns of `texts`, so that one shuffle of the texts serves them.
        keys = [name for name in items.columns if name in (*_DOC_KEY_COLUMNS, "salt")]
        listed = F.collect_set(F.struct(*items.drop(*keys).columns)).alias("items")
        if ids_repeat or "salt" in keys:
            return attach(
                texts,
                items.groupBy(*keys).agg(listed).drop("salt"),
                _DOC_KEY_COLUMNS,
                how,
            )
        # No key can be hot, so the items are joined where they are grouped, in one shuffle.
        keyed = (
            items.withColumn("_key", F.struct(*_DOC_KEY_COLUMNS))
            .groupBy("_key")
            .agg(listed)
        )
        return texts.join(
            keyed, F.struct(*_DOC_KEY_COLUMNS) == F.col("_key"), how
        ).drop("_key")

    def stretches_of(links: DataFrame) -> DataFrame:
        return with_items(links, "inner").mapInArrow(
            partial(_extract_linked_segments, rules), _SEGMENT_SCHEMA
        )

    by_signature = Matcher(_WINDOW_DTYPE, _LINK_DTYPE, _link_windows)
    in_order = texts.drop("row").sortWithinPartitions(*_DOC_KEY_COLUMNS)
    links = match_records(
        in_order, partial(_emit_window_records, rules), by_signature, windows
    )
    in_company = Matcher(_MEMBER_DTYPE, _MEMBER_DTYPE, _find_shared_windows)
    linked = with_items(stretches_of(links), "inner").sortWithinPartitions(
        F.struct(*_DOC_KEY_COLUMNS)
    )
    checked = match_records(
        linked, partial(_verify_candidates, rules), in_company, windows
    )
    is_copy = F.col("standing") == _COPIED_MARKER

    members = with_items(
        _find_unresolved_windows(checked.filter(~is_copy), rules.tile_windows), "inner"
    )
    seats = members.mapInArrow(
        partial(_assign_windows_to_tiles, rules), _TILE_ASSIGNMENT_SCHEMA
    )
    tiles = seats.repartition(tasks, "tile").sortWithinPartitions(
        "tile", *_DOC_KEY_COLUMNS, "start"
    )
    partners = tiles.mapInArrow(partial(_link_similar_passages, rules), _LINK_SCHEMA)
    # A whole family of copies may name one original, whose links must not gather in one row.
    salt = F.pmod(F.xxhash64("later_doc", "later_digest"), F.lit(tasks))
    end = (F.col("start") + F.col("count")).alias("end")
    copies = checked.filter(is_copy).select(
        *_DOC_KEY_COLUMNS, "start", end, F.col("start").alias("origin")
    )
    further = stretches_of(partners.withColumn("salt", salt))
    copies = copies.unionByName(further, allowMissingColumns=True)

    added = {"n_words": "long", "n_removed_words": "long", "removed_spans": SPANS_TYPE}
    blanks = [F.lit(None).cast(kind).alias(name) for name, kind in added.items()]
    schema = texts.select("row", "text", *blanks).schema
    row = F.col("row")
    for name in ["text", *added]:
        row = row.withField(name, F.col(name))
    cut = with_items(copies, "left").mapInArrow(
        partial(_remove_duplicate_spans, rules), schema
    )
    return cut.select(row.alias("row")).select("row.*")


def _compute_shingle_tokens(
    rules: PassageRules, chunk: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(chunk["text"])
    words = arrays.find_words(data, offsets)
    word_hashes = arrays.hash_byte_ranges(data, words.starts, words.ends)
    return arrays.hash_shingles(word_hashes, words.offsets, rules.shingle)


def _get_document_keys(chunk: pa.RecordBatch, rows: np.ndarray) -> list[np.ndarray]:
    return [chunk[name].to_numpy()[rows] for name in _DOC_KEY_COLUMNS]


def _compute_window_signatures(
    rules: PassageRules, tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bands = (
        np.arange(rules.bands * rules.hashes_per_band).reshape(rules.bands, -1).tolist()
    )
    joined = [
        intersect_windows(
            tokens,
            [build_compact_windows(tokens, offsets, rules.width, n) for n in seeds],
        )
        for seeds in bands
    ]
    windows, signatures = map(np.hstack, zip(*joined))
    order = np.argsort(windows[0], stable=True)
    return windows[:, order], signatures[order]


def _emit_window_records(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in arrays.chunks(batches, "text"):
        tokens, offsets = _compute_shingle_tokens(rules, chunk)
        (starts, ends, centres), signatures = _compute_window_signatures(
            rules, tokens, offsets
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        place = [
            *_get_document_keys(chunk, rows),
            starts - offsets[rows],
            ends - starts,
        ]
        yield np.empty(0, _LINK_DTYPE), build_structured_array(
            _WINDOW_DTYPE, signatures, *place, centres - starts
        )


def _find_predecessors(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per hash: the first document's records, the others, and for those one of the one before."""
    records = records[
        arrays.is_run_start(*(records[name] for name in records.dtype.names))
    ]
    opens_document = arrays.is_run_start(
        *(records[name] for name in ["hash", *_DOC_KEY_COLUMNS])
    )
    documents = np.cumsum(opens_document) - 1
    firsts = np.flatnonzero(opens_document)
    is_later = ~arrays.is_run_start(records["hash"])[firsts][documents]
    return (
        records[~is_later],
        records[is_later],
        records[firsts[documents[is_later] - 1]],
    )


def _link_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    earliest, later, earlier = _find_predecessors(windows)
    places = [side[name] for side in (earlier, later) for name, _ in _POSITION_FIELDS]
    shifts = (
        later["start"] + later["to_centre"] - earlier["start"] - earlier["to_centre"]
    )
    is_further = ~arrays.is_run_start(earliest["hash"]) & np.isin(
        earliest["hash"], later["hash"]
    )
    further = [earliest[name][is_further] for name, _ in _POSITION_FIELDS]
    marks = build_structured_array(
        _LINK_DTYPE, *further, *[0] * len(_LATER_POSITION_FIELDS), 0
    )
    return (
        np.concatenate([build_structured_array(_LINK_DTYPE, *places, shifts), marks]),
        earliest,
    )


def _find_shared_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    earliest, later, _ = _find_predecessors(windows)
    return (
        np.concatenate([earliest[np.isin(earliest["hash"], later["hash"])], later]),
        earliest,
    )


def _extract_linked_segments(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The linked passages of both documents, from `start` up to `end`.

    The later document also gets the earlier one's `tokens`, a passage further on either side, and
    as `origin` its own position of the first of them.
    """
    names = [column.split()[0] for column in _SEGMENT_SCHEMA.split(",")]
    margin = rules.width
    for chunk in arrays.chunks(batches, "text"):
        tokens, offsets = _compute_shingle_tokens(rules, chunk)
        rows, links = arrays.flatten_structs(chunk["items"])
        spans = np.stack([rows, links["start"], links["start"] + links["count"]])
        own, *bounds = arrays.merge_spans(*spans[:, links["count"] > 0])
        no_tokens = [bounds[0], pa.nulls(len(own), pa.binary())]
        yield pa.record_batch(
            [*_get_document_keys(chunk, own), *bounds, *no_tokens], names
        )

        is_pair = links["later_count"] > 0
        rows, links = rows[is_pair], {
            name: values[is_pair] for name, values in links.items()
        }
        keys = np.stack(
            [rows, links["later_doc"], links["later_digest"], links["shift"]]
        )
        order = np.lexsort(keys)
        opens = arrays.is_run_start(*keys[:, order])
        starts = links["later_start"][order]
        counts = links["later_count"][order]
        alignments, starts, ends = arrays.merge_spans(
            np.cumsum(opens) - 1, starts - margin, starts + counts + margin
        )
        rows, docs, digests, shifts = keys[:, order[opens][alignments]]
        firsts = np.maximum(starts - shifts, 0)
        sizes = (
            np.minimum(ends - shifts + rules.width - 1, np.diff(offsets)[rows]) - firsts
        )
        sent = tokens[arrays.concat_ranges(offsets[rows] + firsts, sizes)].astype(
            np.uint32
        )
        with_tokens = [
            firsts + shifts,
            arrays.build_binary_array(sent, arrays.counts_to_offsets(sizes)),
        ]
        yield pa.record_batch(
            [docs, digests, starts + margin, ends - margin, *with_tokens], names
        )


def _verify_candidates(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The passages that prove to be copies, and the linked windows that are no exact ones."""
    for chunk in arrays.chunks(batches, "text"):
        tokens, offsets = _compute_shingle_tokens(rules, chunk)
        rows, stretches = arrays.flatten_structs(chunk["items"])
        is_copy, is_exact, is_linked = np.zeros((3, len(tokens)), bool)
        similar, equal = _find_duplicate_starts(rules, tokens, offsets, rows, stretches)
        is_copy[similar] = is_exact[equal] = True

        owners = arrays.counts_to_parent_indices(np.diff(offsets))
        copies = np.flatnonzero(is_copy)
        at, starts, ends = arrays.merge_spans(owners[copies], copies, copies + 1)
        place = [*_get_document_keys(chunk, at), starts - offsets[at], ends - starts]
        found = build_structured_array(
            _MEMBER_DTYPE, np.zeros(len(at)), *place, 0, _COPIED_MARKER
        )

        at, starts, ends = arrays.merge_spans(
            rows, stretches["start"], stretches["end"]
        )
        is_linked[arrays.concat_ranges(offsets[at] + starts, ends - starts)] = True
        (starts, ends, _), signatures = _compute_window_signatures(
            rules, tokens, offsets
        )
        linked, exact, standing = (
            arrays.counts_to_offsets(flags)[[starts, ends]]
            for flags in (is_linked, is_exact, ~is_copy)
        )
        counts, at = ends - starts, owners[starts]
        left = np.append(np.flatnonzero(~is_copy), 0)
        firsts = left[standing[0]]
        lasts = left[standing[1] - 1]
        sought = np.stack([firsts - starts, lasts + 1 - firsts]) * (
            standing[1] > standing[0]
        )
        place = [*_get_document_keys(chunk, at), starts - offsets[at], counts]
        windows = build_structured_array(
            _MEMBER_DTYPE, signatures.view(np.int64), *place, *sought
        )
        yield found, windows[
            (linked[1] - linked[0] == counts) & (exact[1] - exact[0] < counts)
        ]


def _find_unresolved_windows(windows: DataFrame, tile_windows: int) -> DataFrame:
    """The windows that seek a partner or may be one, with the `blocks` of their signature."""
    document = F.struct(*_DOC_KEY_COLUMNS)
    signatures = windows.groupBy("hash").agg(
        F.min(document).alias("first"),
        F.max(F.when(F.col("standing") > 0, document)).alias("last"),
        F.ceil(F.count("*") / tile_windows).alias("blocks"),
    )
    met = attach(windows, signatures.filter(F.col("last") > F.col("first")), ["hash"])
    return met.filter(document <= F.col("last")).drop("first", "last")


def _assign_windows_to_tiles(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Each window with its tokens, once for every tile: a signature has one per pair of blocks."""
    for chunk in arrays.chunks(batches, "text"):
        tokens, offsets = _compute_shingle_tokens(rules, chunk)
        rows, windows = arrays.flatten_structs(chunk["items"])
        windows |= dict(zip(_DOC_KEY_COLUMNS, _get_document_keys(chunk, rows)))
        lots = arrays.mix64((windows["doc"] ^ windows["digest"]).view(np.uint64))
        own = (
            arrays.mix64(lots + windows["start"].view(np.uint64)).view(np.int64)
            % windows["blocks"]
        )
        for other in range(windows["blocks"].max(initial=0)):
            at = np.flatnonzero(windows["blocks"] > other)
            pair = np.minimum(own[at], other) << 32 | np.maximum(own[at], other)
            sizes = windows["count"][at] + rules.width - 1
            sent = tokens[
                arrays.concat_ranges(offsets[rows[at]] + windows["start"][at], sizes)
            ]
            columns = {
                "tile": windows["hash"][at]
                ^ arrays.mix64(pair.view(np.uint64)).view(np.int64),
                **{name: windows[name][at] for name in _DOC_KEY_COLUMNS},
                **{
                    name: np.int32(windows[name][at])
                    for name in ("start", "skipped", "standing")
                },
                "tokens": arrays.build_binary_array(
                    sent.astype(np.uint32), arrays.counts_to_offsets(sizes)
                ),
            }
            yield pa.record_batch(columns)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by `tile`, in batches that split no tile."""
    waiting, size, last = [], 0, None
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        firsts = np.maximum.accumulate(
            np.arange(len(tiles)) * arrays.is_run_start(tiles)
        )
        for part in arrays.split_runs(batch, -firsts // _SEARCH_BATCH_SIZE):
            if size >= _SEARCH_BATCH_SIZE and part["tile"][0].as_py() != last:
                yield pa.concat_batches(waiting)
                waiting, size = [], 0
            waiting.append(part)
            size = size + len(part)
            last = part["tile"][-1].as_py()
    if waiting:
        yield pa.concat_batches(waiting)


def _link_similar_passages(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Links from standing passages to their partners. They mark no passage of the earlier side."""
    for seats in _rebatch_by_tile(batches):
        tokens, offsets = arrays.flatten_bytes(seats["tokens"])
        tokens = tokens.view(np.uint32)
        offsets = offsets // 4
        tiles, docs, digests, starts, skipped, standing = map(
            np.asarray, seats.columns[:-1]
        )
        groups = np.cumsum(arrays.is_run_start(tiles))
        documents = np.cumsum(arrays.is_run_start(docs, digests))
        search = SimilarPassageSearch(
            tokens, offsets, groups, documents, rules.width, rules.similarity
        )
        positions = np.stack(
            search.partners(arrays.concat_ranges(offsets[:-1] + skipped, standing))
        )

        later, earlier = rows = np.searchsorted(offsets, positions, "right") - 1
        ours, theirs = positions - offsets[rows] + starts[rows]
        shifts = ours - theirs
        at = np.flatnonzero(
            arrays.is_run_start(*rows, shifts, ours - np.arange(len(ours)))
        )
        source = [docs[earlier[at]], digests[earlier[at]], 0, 0]
        copy = [
            docs[later[at]],
            digests[later[at]],
            ours[at],
            np.diff(at, append=len(ours)),
        ]
        links = build_structured_array(_LINK_DTYPE, *source, *copy, shifts[at])
        yield pa.record_batch({name: links[name].copy() for name in _LINK_DTYPE.names})


def _find_duplicate_starts(
    rules: PassageRules,
    tokens: np.ndarray,
    offsets: np.ndarray,
    rows: np.ndarray,
    stretches: dict,
) -> tuple[np.ndarray, np.ndarray]:
    """Where in `tokens` a passage resembles its counterpart in a stretch, and where it is equal."""
    received, bounds = arrays.flatten_bytes(stretches["tokens"])
    received = received.view(np.uint32)
    bounds = bounds // 4
    origins = stretches["origin"]
    firsts = np.maximum(origins, 0)
    sizes = np.minimum(origins + np.diff(bounds), np.diff(offsets)[rows]) - firsts
    positions = arrays.concat_ranges(offsets[rows] + firsts, sizes)
    ours = tokens[positions].astype(np.uint32)
    theirs = received[arrays.concat_ranges(bounds[:-1] + firsts - origins, sizes)]

    starts = arrays.concat_ranges(
        arrays.counts_to_offsets(sizes)[:-1], np.maximum(sizes - rules.width + 1, 0)
    )
    shared = ours == theirs
    equal_so_far = arrays.counts_to_offsets(shared)
    is_exact = equal_so_far[starts + rules.width] - equal_so_far[starts] == rules.width
    is_copy = is_exact.copy()

    stretch = arrays.counts_to_parent_indices(sizes) << 32
    known = np.sort(stretch | theirs)
    sought = (stretch | ours)[~shared]
    shared[~shared] = known.take(np.searchsorted(known, sought), mode="clip") == sought
    doubtful = np.flatnonzero(
        ~is_copy & shared[starts] & shared[starts + rules.width - 1]
    )
    for part in np.array_split(doubtful, len(doubtful) // _VERIFY_BATCH_SIZE + 1):
        passages = starts[part, None] + np.arange(rules.width)
        is_copy[part] = (
            _jaccard_similarity(ours[passages], theirs[passages]) >= rules.similarity
        )
    return positions[starts[is_copy]], positions[starts[is_exact]]


def _jaccard_similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The similarity of the sets in corresponding rows."""

    def distinct(rows: np.ndarray) -> np.ndarray:
        return np.count_nonzero(np.diff(np.sort(rows, axis=1), axis=1), axis=1) + 1

    union = distinct(np.hstack([one, other]))
    return (distinct(one) + distinct(other) - union) / union


def _find_duplicate_spans(rules: PassageRules, chunk: pa.RecordBatch) -> np.ndarray:
    """Row, start and end of each run of copies. A stretch without tokens is known to be one."""
    rows, stretches = arrays.flatten_structs(chunk["items"])
    is_known = np.asarray(stretches["tokens"].is_null())
    known = np.stack([rows, stretches["start"], stretches["end"]])[:, is_known]
    doubted = np.unique(rows[~is_known])
    if not len(doubted):
        return known
    chunk = chunk.take(doubted)
    tokens, offsets = _compute_shingle_tokens(rules, chunk)
    found, _ = _find_duplicate_starts(
        rules, tokens, offsets, *arrays.flatten_structs(chunk["items"])
    )
    at = np.searchsorted(offsets, found, "right") - 1
    return np.hstack(
        [known, [doubted[at], found - offsets[at], found - offsets[at] + 1]]
    )


def _remove_duplicate_spans(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches, "text"):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        words = arrays.find_words(data, offsets)
        rows, starts, ends = _find_duplicate_spans(rules, chunk)
        rows, firsts, ends = arrays.merge_spans(rows, starts, ends + rules.words - 1)
        base = words.offsets[rows]
        in_bytes = words.starts[base + firsts], words.ends[base + ends - 1]
        origins, *in_chars = arrays.code_points_before(
            data, np.stack([offsets[rows], *in_bytes])
        )
        kept = arrays.remove_spans(data, offsets, rows, *in_bytes).view(pa.string())
        columns = {
            "row": chunk["row"],
            "text": pc.if_else(chunk["text"].is_valid(), kept, None),
            "n_words": np.diff(words.offsets),
            "n_removed_words": np.bincount(rows, ends - firsts, len(chunk)).astype(
                np.int64
            ),
            "removed_spans": arrays.build_span_lists(
                rows, *(in_chars - origins), len(chunk)
            ),
        }
        yield pa.record_batch(columns)
