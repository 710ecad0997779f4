"""CSV parsing and formatting. Fields are unquoted in messages and optionally quoted in files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quoted content ends at the closing quote or end of line; a doubled quote is an escaped quote.
# The quantifiers are possessive, so that a field of any length is matched without recursion.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'


def decode_utf8(payload: Column) -> Column:
    """Decode the payload as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def split_message(message: Column, max_splits: int) -> Column:
    """Split on the first `max_splits` commas, keeping the remainder as the last element."""
    return F.split(message, ",", max_splits + 1)


def join_fields(*fields: Column) -> Column:
    """Join fields with commas, writing nulls as empty strings to preserve field positions."""
    return F.concat_ws(
        ",", *[F.coalesce(field.cast("string"), F.lit("")) for field in fields]
    )


def split_record(line: Column) -> Column:
    """Split a CSV line into any number of fields, unquoting them without trimming whitespace."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def unquote_record(line: Column) -> Column:
    """Convert a CSV line to a message by unquoting its fields and joining them with commas."""
    return F.when(line.contains('"'), F.array_join(split_record(line), ",")).otherwise(
        line
    )


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)
