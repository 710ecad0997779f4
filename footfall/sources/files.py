"""Read CSV export files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.skew import look_up
from footfall.sources.tables import LINE_SCHEMA
from footfall.workspace import pin


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under a path or glob as `file_name`, `line_no` (1-based) and `line_text`.

    A path ending in `.parquet` is read as a table that already has this schema.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LINE_SCHEMA).parquet(path)

    # Large files are split into blocks across tasks. IDs are consecutive within a block, so a line
    # number is its ID plus a per-block offset. This avoids sending a whole file through one task.
    lines_df = pin(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("counter"),
            F.col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("counter").alias("last_counter")
    )
    last_line = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = blocks_df.select(
        "file_name", "block", (last_line - F.col("last_counter")).alias("shift")
    )
    return look_up(lines_df, pin(offsets_df), ["file_name", "block"]).select(
        "file_name", (F.col("counter") + F.col("shift")).alias("line_no"), "line_text"
    )
