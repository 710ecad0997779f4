"""Time-series points in line protocol: `measurement,tag=value field=value timestamp`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.numbers import is_finite

# Escape sequences for the characters that line protocol reserves in tag values.
_TAG_ESCAPES = {
    ",": r"\,",
    " ": r"\ ",
    "=": r"\=",
    "\t": r"\t",
    "\r": r"\r",
    "\n": r"\n",
}


def series_key(
    measurement: str, tags: Mapping[str, Column], guarded: bool = False
) -> Column:
    """Build a series key with tags sorted by name. Null and empty tags are omitted.

    Line protocol cannot represent a trailing backslash: it would escape the separator, and the
    store would reject the line. If `guarded`, a space is appended for the backslash to escape.
    """
    formatted_tags = [_format_tag(name, tags[name], guarded) for name in sorted(tags)]
    return F.concat_ws(",", F.lit(measurement), *formatted_tags)


def float_field(name: str) -> Column:
    """Format a column as a float field, omitting null, NaN and infinity, which stores reject."""
    value = F.col(name).cast("double")
    return F.when(is_finite(value), F.concat(F.lit(f"{name}="), value.cast("string")))


def integer_field(name: str) -> Column:
    return F.concat(F.lit(f"{name}="), F.col(name).cast("string"), F.lit("i"))


def to_line_protocol(
    series: Column, fields: list[Column], time: Column | None = None
) -> Column:
    """Serialize a point, with `time` in nanoseconds if given; null if all fields are null."""
    nanos = (
        []
        if time is None
        else [F.concat(F.unix_micros(time).cast("string"), F.lit("000"))]
    )
    line = F.concat_ws(" ", series, F.concat_ws(",", *fields), *nanos)
    return F.when(F.coalesce(*fields).isNotNull(), line)


def _format_tag(name: str, value: Column, guarded: bool) -> Column:
    text = escaped = value.cast("string")
    for char, escape in _TAG_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(char), F.lit(escape))
    padding = [F.when(text.endswith("\\"), " ").otherwise("")] if guarded else []
    return F.when(text != "", F.concat(F.lit(f"{name}="), escaped, *padding))
