"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"]
# Intermediate column names used by the operators, plus one name that needs quoting.
_CONFLICTING_COLUMNS = (
    "row key _key doc digest items places size draw times counts limits kept component class_id "
    "outline layout host path part shard n_words ids a.b"
).split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds give non-overlapping word sequences."""
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(words: Sequence[str], *positions: int, mark: str = "") -> list[str]:
    return [
        f"edit{mark}{i}" if i in positions else word for i, word in enumerate(words)
    ]


def words_of(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def get_ngrams(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], parts: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, arrow_schema)
    ).repartition(parts)


def documents(spark: SparkSession, rows: Iterable[tuple], parts: int = 3) -> DataFrame:
    """Create a documents DataFrame from tuples. Omitted trailing columns are null."""
    return table(spark, DOCUMENT_SCHEMA, rows, parts)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in _CONFLICTING_COLUMNS})


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    return {row[key_col]: row[value_col] for row in records(df)}


def get_smallest_sample_dir(sample_dir: str) -> str:
    return os.path.join(os.path.dirname(sample_dir), "sf0.001")
