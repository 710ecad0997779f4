"""Console sink for inspecting job output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_rows(df: DataFrame, label: str = "") -> None:
    """Print every row as a line of JSON, fetching one partition at a time."""
    line = F.concat_ws(" ", F.lit(label or None), F.to_json(F.struct(*df.columns)))
    for (text,) in df.select(line).toLocalIterator():
        print(f"{text}\n", end="")
