"""Format conversations as ChatML training text with a loss mask.

A turn is `<|im_start|>role\\ntext<|im_end|>\\n`. Text is escaped by inserting one backslash wherever
`<` and `|` are separated by zero or more backslashes. This prevents control token injection, leaves
all other text unchanged, and round-trips exactly.

Each batch of turns is assembled column by column: segment lengths are converted to byte offsets,
and each column is scattered into a single Arrow output buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm import arrays
from footfall.llm.frames import SPANS_TYPE, attach, text_or_empty
from footfall.workspace import pin

START, END = "<|im_start|>", "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL
)
_ESCAPED_CONTROL_PATTERN = re.compile(r"<\\(\\*+)\|")
_ROLE_ESCAPE_PATTERN = re.compile(r"\\(.)")

_DIGEST_BATCH_SIZE = 4096
_FORMATTED_SCHEMA = f"part bigint, n_parts bigint, text string, loss_spans {SPANS_TYPE}"
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    turns_per_part: int = 4096,
) -> DataFrame:
    """Format turns as ChatML, returning `conv_id`, `part`, `n_parts`, `text` and `loss_spans`.

    Loss spans are end-exclusive code point ranges covering the text of `trained_roles`, including
    the end marker if `train_on_end` is set. Each range of `turns_per_part` turn numbers becomes a
    separate row, so a very long conversation does not have to fit in one task. Concatenating the
    rows in `part` order gives the full conversation.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, and ties are
    broken by role and text. Duplicate rows are kept as repeated turns. Rows with a null `conv_id`
    form one conversation. Other columns are ignored.
    """
    role, text = (F.make_valid_utf8(text_or_empty(name)) for name in ("role", "text"))
    part = F.expr(f"turn div {int(turns_per_part)}")
    part_aggs = [
        F.count_distinct(part).alias("n_parts"),
        F.max(part).alias("last_part"),
    ]
    part_stats_df = pin(
        turns.groupBy("conv_id").agg(*part_aggs).where("n_parts > 1 OR last_part != 0")
    )
    assigned_df = attach(
        turns.select("conv_id", "turn", "role", "text"),
        part_stats_df,
        ["conv_id"],
        "left",
    )
    assigned_df = assigned_df.select(
        "conv_id",
        F.coalesce(part, "last_part", F.lit(0)).alias("part"),
        F.coalesce("n_parts", F.lit(1)).alias("n_parts"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    sort_keys = ["conv_id", "part", F.asc_nulls_last("turn"), "role", "text"]
    single_line_role = F.replace(
        F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")
    )
    escaped_df = (
        assigned_df.repartition("conv_id", "part")
        .sortWithinPartitions(*sort_keys)
        .withColumn("is_trained", F.col("role").isin(*trained_roles))
        .withColumns(
            {"role": _escape(single_line_role), "text": _escape(F.col("text"))}
        )
    )
    assemble = partial(_assemble_parts, len(END) * train_on_end)
    return escaped_df.mapInArrow(
        assemble, _schema_with_conv_id(turns, _FORMATTED_SCHEMA)
    )


def unescape(text: str) -> str:
    """Reverse the control token escaping in a turn's text."""
    return _ESCAPED_CONTROL_PATTERN.sub(r"<\1|", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse ChatML text back into its original (role, text) pairs."""
    return [
        (
            _ROLE_ESCAPE_PATTERN.sub(lambda m: m[1].replace("n", "\n"), unescape(role)),
            unescape(text),
        )
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation digests from formatted text, for validation against the source.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline. `loss_chars`
    and `loss_sha256` cover the unescaped text in the loss spans. Only multi-part conversations are
    shuffled, and they are hashed incrementally, one part at a time.
    """
    schema = _schema_with_conv_id(formatted_df, _DIGEST_SCHEMA)
    compute_digests = partial(_compute_digest_batches, to_arrow_schema(schema))
    single_part_df = formatted_df.where("n_parts = 1")
    multi_part_df = formatted_df.where("n_parts > 1").repartition("conv_id")
    sorted_df = multi_part_df.sortWithinPartitions("conv_id", "part")
    return single_part_df.mapInArrow(compute_digests, schema).union(
        sorted_df.mapInArrow(compute_digests, schema)
    )


def _schema_with_conv_id(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType(
        [*df.select("conv_id").schema, *StructType.fromDDL(fields_ddl)]
    ).toNullable()


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def _find_part_starts(turns: pa.RecordBatch) -> np.ndarray:
    ids = pc.dictionary_encode(
        turns["conv_id"], null_encoding="encode"
    ).indices.fill_null(0)
    return np.flatnonzero(arrays.is_run_start(ids.to_numpy(), turns["part"].to_numpy()))


def _assemble_parts(
    beyond: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assemble turns into parts, buffering each chunk's last part as it may continue in the next."""
    pending = []
    for chunk in arrays.chunks(batches, "text"):
        turns = pa.concat_batches([*pending, chunk])
        last_part_start = _find_part_starts(turns)[-1]
        pending = [turns.slice(last_part_start)]
        if last_part_start:
            yield _assemble_batch(turns.slice(0, last_part_start), beyond)
    yield from (_assemble_batch(turns, beyond) for turns in pending)


def _assemble_batch(turns: pa.RecordBatch, beyond: int) -> pa.RecordBatch:
    def repeat_literal(text: str) -> pa.Array:
        return pa.repeat(text, len(turns))

    columns = [
        repeat_literal(START),
        turns["role"],
        repeat_literal("\n"),
        turns["text"],
        repeat_literal(f"{END}\n"),
    ]
    segments = [arrays.flatten_bytes(column) for column in columns]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in segments])
    offsets = arrays.counts_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)
    total_bytes = offsets[-1]
    output = np.frombuffer(pa.allocate_buffer(total_bytes), np.uint8)
    for index, (data, _) in enumerate(segments):
        output[arrays.concat_ranges(starts[:, index], lengths[:, index])] = data

    part_starts = _find_part_starts(turns)
    part_offsets = np.append(starts[part_starts, 0], total_bytes)
    trained_rows = np.flatnonzero(turns["is_trained"].to_numpy(zero_copy_only=False))
    part_indices = np.searchsorted(part_starts, trained_rows, "right") - 1
    byte_offsets = np.stack(
        [
            part_offsets[part_indices],
            starts[trained_rows, 3],
            starts[trained_rows, 4] + beyond,
        ]
    )
    part_char_offsets, *spans = arrays.code_points_before(output, byte_offsets)
    return (
        turns.select(["conv_id", "part", "n_parts"])
        .take(part_starts)
        .append_column(
            "text", arrays.build_binary_array(output, part_offsets).view(pa.string())
        )
        .append_column(
            "loss_spans",
            arrays.build_span_lists(
                part_indices, *(spans - part_char_offsets), len(part_starts)
            ),
        )
    )


def _compute_digest_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for chunk in arrays.chunks(batches, "text") for row in chunk.to_pylist()
    )
    results = (
        (conv_id, *_compute_conversation_digest(parts))
        for conv_id, parts in groupby(rows, lambda row: row["conv_id"])
    )
    for batch in batched(results, _DIGEST_BATCH_SIZE):
        yield pa.record_batch(list(zip(*batch)), schema=schema)


def _compute_conversation_digest(parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
