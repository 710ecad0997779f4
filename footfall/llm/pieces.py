"""SentencePiece encoding and decoding, with Viterbi states shared across words.

No piece crosses the start of a word (including its leading spaces), so a task encodes each
distinct word once. Visiting a chunk's new words in sorted order is a depth-first traversal of
their trie, so the forward states of a common prefix are computed once for all words that share it.

For a unigram model, a state holds the best total score. For a BPE model, a transition is allowed
only if merging the characters of the two adjacent pieces reproduces those pieces. Exactly one path
consists of such transitions, and it equals the result of merging the whole word (Berglund and
van der Merwe, 2023).
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from footfall.llm import arrays

_WORD_START_MARKER = "▁"
# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# Larger chunks allow more reuse of words and prefixes.
_CHUNK_BYTES = 4 << 20
_DECODE_BATCH_SIZE = 1 << 18
_STEP_CACHE_SIZE = 1 << 18
_MAX_CACHE_BYTES = 32 << 20
_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})

# The score of the best path to a position, its last piece, and that piece's ids in reverse order.
State = tuple[float, str, tuple[int, ...]]


def read_model(path: str | None = None) -> bytes:
    """Read and validate a model file, by default `$TOKENIZER_DIR/piece_bpe_32k.model`."""
    model = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ).read_bytes()
    Encoder(model)
    return model


def encode_pieces(docs: DataFrame, model: bytes, column: str = "text") -> DataFrame:
    """Add an `ids` column with the piece ids of `column`, without BOS or EOS.

    The ids match those of the SentencePiece library. Null text gives null and empty text gives an
    empty array. Invalid UTF-8 bytes are treated as U+FFFD. An existing `ids` column is replaced.
    No shuffle is needed. Each text is loaded whole into a single task, however long it is.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        record_batches = (pa.record_batch({"text": texts}) for texts in batches)
        for chunk in arrays.chunks(record_batches, "text", _CHUNK_BYTES):
            yield encoder.encode(chunk["text"])

    # Mark the UDF as nondeterministic so it runs once, however many columns use the ids.
    text = F.make_valid_utf8(F.col(column).cast("string"))
    return docs.withColumn("ids", encode.asNondeterministic()(text))


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """Decode a column of piece ids to text, preserving nulls.

    The result is the original text after the model's normalisation, with U+2581 as a space. Control
    pieces are dropped, and null or out-of-range ids decode to the unknown piece's surface form.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for id_lists in batches:
            chunk_indices = id_lists.offsets.to_numpy()[:-1] // _DECODE_BATCH_SIZE
            for chunk in arrays.split_runs(
                pa.record_batch({"ids": id_lists}), chunk_indices
            ):
                yield decoder.decode(chunk["ids"])

    return F.make_valid_utf8(decode(ids).cast("string"))


class Encoder:
    """Unigram and BPE encoder. Rejects models with user-defined pieces or pieces spanning words."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        piece_types = proto.SentencePiece
        normalizer_spec = proto.normalizer_spec
        trainer_spec = proto.trainer_spec
        normal_pieces = (
            (piece.score, piece.piece.replace(_WORD_START_MARKER, " "), (piece_id,))
            for piece_id, piece in enumerate(proto.pieces)
            if piece.type == piece_types.NORMAL
        )
        self._pieces: dict[str, State] = {state[1]: state for state in normal_pieces}
        if (
            trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE)
            or any(
                piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for piece in proto.pieces
            )
            or any(" " in piece.lstrip(" ") for piece in self._pieces)
        ):
            raise ValueError(
                "this needs a unigram or BPE model of plain pieces within words"
            )

        self._is_bpe = trainer_spec.model_type == trainer_spec.BPE
        self._bytes = [
            piece_id
            for piece_id, piece in enumerate(proto.pieces)
            if piece.type == piece_types.BYTE
        ]
        self._unknown = trainer_spec.unk_id
        self._unknown_score = min(self._pieces.values())[0] - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:n] for piece in self._pieces for n in range(len(piece) + 1)
        }
        self._prefix = " " * normalizer_spec.add_dummy_prefix
        needs_normaliser = (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        )
        self._normaliser = (
            SentencePieceProcessor(model_proto=model) if needs_normaliser else None
        )
        self._splits_lines = bool(self._bytes) and not any(
            "\n" in piece for piece in self._pieces
        )
        self._advance = lru_cache(_STEP_CACHE_SIZE)(self._advance)
        self._may_follow = lru_cache(_STEP_CACHE_SIZE)(self._may_follow)
        self._merges = lru_cache(_STEP_CACHE_SIZE)(self._merges)
        self._known = _WORD_IDS_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = arrays.flatten_bytes(self._marked(texts.fill_null("")))
        is_space = data == ord(" ")
        is_line_break = (data == ord("\n")) & self._splits_lines
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (
            (is_space[1:] & ~is_space[:-1]) | is_line_break[1:] | is_line_break[:-1]
        )
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = (
            arrays.build_binary_array(data, word_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        text_offsets = ids_per_word.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(
            text_offsets, ids_per_word.values, mask=texts.is_null()
        )

    def walk(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield piece ids for sorted words. The stacks hold one entry per node on the trie path."""
        step = self._bpe_step if self._is_bpe else self._unigram_step
        states = [(0.0, "", ())]
        suffixes = [""]
        previous_word = ""
        for word in words:
            prefix_length = 0
            for char, previous_char in zip(word, previous_word):
                if char != previous_char:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :], suffixes[prefix_length + 1 :]
            for next_char in word[prefix_length:]:
                suffix, candidates = self._advance(suffixes[-1] + next_char)
                suffixes.append(suffix)
                states.append(step(states, candidates))
            previous_word = word
            yield self._traced(states)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return piece ids for distinct words, cached across chunks until the cache fills up."""
        cache = (
            self._known
            if self._known.nbytes < _MAX_CACHE_BYTES
            else _WORD_IDS_SCHEMA.empty_table()
        )
        cache_hits = cache.filter(pc.is_in(cache["word"], words))
        new_words = words.filter(pc.invert(pc.is_in(words, cache_hits["word"]))).sort()
        ids, offsets = array("i"), array("i", [0])
        for piece_ids in self.walk(new_words.to_numpy(zero_copy_only=False)):
            ids.fromlist(piece_ids)
            offsets.append(len(ids))
        id_lists = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
        new_entries = pa.table([new_words, id_lists], schema=_WORD_IDS_SCHEMA)
        self._known, lookup = (
            pa.concat_tables([table, new_entries]) for table in (cache, cache_hits)
        )
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _marked(self, texts: pa.Array) -> pa.Array:
        if self._normaliser:
            texts = pa.array(
                map(self._normaliser.normalize, texts.to_pylist()), pa.string()
            )
        else:
            prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
            texts = pc.binary_join_element_wise(prefixes, texts.cast(pa.string()), "")
        return pc.replace_substring(texts, _WORD_START_MARKER, " ")

    def _advance(self, text: str) -> tuple[str, list[State]]:
        """Return the longest suffix of `text` that is a piece prefix, and the pieces it ends with."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = [
            self._pieces[suffix] for suffix in suffixes if suffix in self._pieces
        ]
        if text[-1] not in self._pieces:
            byte_fallback_ids = self._bytes and tuple(
                self._bytes[byte] for byte in text[-1].encode()[::-1]
            )
            candidates.append(
                (self._unknown_score, text[-1], byte_fallback_ids or (self._unknown,))
            )
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )

    def _unigram_step(self, states: list[State], candidates: list[State]) -> State:
        scored = (
            (states[-len(piece)][0] + score, piece, ids)
            for score, piece, ids in candidates
        )
        return max(scored, key=lambda state: state[0])

    def _bpe_step(self, states: list[State], candidates: list[State]) -> State:
        for candidate in candidates:
            if self._may_follow(states[-len(candidate[1])][1], candidate[1]):
                return candidate
        raise AssertionError("merging always ends in some piece")

    def _traced(self, states: list[State]) -> list[int]:
        """Backtrack to get the best path's ids, collapsing consecutive unknown pieces into one."""
        reversed_ids, end = [], len(states) - 1
        while end:
            _, piece, ids = states[end]
            if (
                self._bytes
                or ids[0] != self._unknown
                or reversed_ids[-1:] != [self._unknown]
            ):
                reversed_ids += ids
            end -= len(piece)
        return reversed_ids[::-1]

    def _may_follow(self, previous_piece: str, piece: str) -> bool:
        """Check that BPE merges `piece` into one symbol without merging across the boundary."""
        left = self._merges(previous_piece)
        right = self._merges(piece)
        left_index = right_index = 0
        while previous_piece:
            (left_score, _, last), (right_score, first, _) = (
                left[left_index],
                right[right_index],
            )
            boundary_merge = self._pieces.get(last + first)
            if boundary_merge and left_score < boundary_merge[0] >= right_score:
                return False
            if right_score > left_score:
                right_index += 1
            elif left_score > -math.inf:
                left_index += 1
            else:
                break
        return right[-1][1] == piece

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each BPE merge stage."""
        symbols = list(piece) or [""]
        stages = []
        missing = (-math.inf,)
        while True:
            scores = [
                self._pieces.get(a + b, missing)[0]
                for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            stages.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return stages
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class Decoder:
    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        piece_types = proto.SentencePiece

        def get_surface_form(piece) -> bytes:
            if piece.type == piece_types.BYTE:
                return bytes.fromhex(piece.piece[3:5])
            special_surfaces = {
                piece_types.CONTROL: "",
                piece_types.UNKNOWN: proto.trainer_spec.unk_surface,
            }
            return special_surfaces.get(
                piece.type, piece.piece.replace(_WORD_START_MARKER, " ")
            ).encode()

        self._surfaces = pa.array(map(get_surface_form, proto.pieces), pa.binary())
        self._unknown = proto.trainer_spec.unk_id
        is_word_start = [
            piece.piece.startswith(_WORD_START_MARKER) for piece in proto.pieces
        ]
        self._holds_prefix = (
            np.array(is_word_start) & proto.normalizer_spec.add_dummy_prefix
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, piece_offsets = arrays.flatten_bytes(self._surfaces.take(ids))
        offsets = piece_offsets[
            arrays.counts_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
        ]
        rows = np.flatnonzero(np.diff(offsets))
        rows = rows[
            self._holds_prefix[
                ids[np.searchsorted(piece_offsets, offsets[rows], "right") - 1]
            ]
        ]
        texts = arrays.remove_spans(
            data, offsets, rows, offsets[rows], offsets[rows] + 1
        )
        return pc.if_else(id_lists.is_valid(), texts, None)
