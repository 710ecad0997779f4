"""Time windows for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import add_seconds, floor_time
from footfall.session import task_count_for_rows

WINDOW_SECONDS = 10
WINDOW_BOUNDS = ["window_start", "window_end"]
# Key columns for reports with one row per window and location.
WINDOW_LOCATION_KEYS = ["window_start", "location_id"]


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned [start, end) windows over the timestamp column `clock`.

    Windows are tumbling unless `slide_seconds` is set. On a stream, `allowed_delay_seconds` is the
    watermark delay: a window closes that long after its end and its state is evicted. Without it,
    late rows are never dropped.
    """

    clock: str
    seconds: int = WINDOW_SECONDS
    slide_seconds: int | None = None
    allowed_delay_seconds: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.step <= self.seconds:
            raise ValueError(
                "windows need a positive length, and a slide no longer than that"
            )

    @property
    def step(self) -> int:
        """Seconds between the starts of consecutive windows."""
        return self.seconds if self.slide_seconds is None else self.slide_seconds

    def start(self) -> Column:
        """Return the start of the tumbling window that contains each row."""
        if self.step != self.seconds:
            raise ValueError("a row lies in several sliding windows")
        return floor_time(self.clock, self.seconds)

    def end(self) -> Column:
        """Return the end of the tumbling window that contains each row."""
        return add_seconds(self.start(), self.seconds)

    def aggregate(
        self, df: DataFrame, keys: Sequence[str | Column], *measures: Column
    ) -> DataFrame:
        """Aggregate by window and key, returning `window_start`, `window_end`, keys and measures.

        Rows with a null timestamp are dropped.
        """
        window = F.window(self.clock, f"{self.seconds} seconds", f"{self.step} seconds")
        if df.isStreaming and self.allowed_delay_seconds is not None:
            # Spark evicts state by the whole window struct, so it must be the grouping key here.
            watermarked = df.withWatermark(
                self.clock, f"{self.allowed_delay_seconds} seconds"
            )
            aggregated = watermarked.groupBy(window, *keys).agg(*measures)
            start = F.col("window.start")
        else:
            aggregated = (
                df.withColumn("window", window.start)
                .groupBy("window", *keys)
                .agg(*measures)
            )
            start = F.col("window")
        end = add_seconds(start, self.seconds)
        return aggregated.select(
            start.alias("window_start"),
            end.alias("window_end"),
            *aggregated.columns[1:],
        )

    def panes(self) -> Windows:
        """Return the longest tumbling windows that evenly divide all of these windows."""
        return Windows(self.clock, gcd(self.seconds, self.step))

    def merge_panes(
        self,
        panes: DataFrame,
        keys: Sequence[str],
        *measures: Column,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Like `aggregate`, but for a batch DataFrame of partial aggregates per pane and key.

        Only the partial aggregates are exploded into overlapping windows, not the source rows. The
        time range bounds the panes per key, so they are repartitioned by key before the explode.

        The partition count scales with the exploded row count to keep partition sizes bounded.
        This requires counting `panes`; pass `like` to count a cheaper DataFrame with a similar or
        larger row count instead.
        """
        exploded_count = (panes if like is None else like).count() * ceil(
            self.seconds / self.step
        )
        latest_start = floor_time("pane_start", self.step)
        offset_seconds = F.sequence(F.lit(0), F.lit(self.seconds - 1), F.lit(self.step))
        return (
            panes.repartition(
                task_count_for_rows(panes.sparkSession, exploded_count), *keys
            )
            .withColumnRenamed("window_start", "pane_start")
            .withColumn("back", F.explode(offset_seconds))
            .withColumn("window_start", add_seconds(latest_start, -F.col("back")))
            .withColumn("window_end", add_seconds("window_start", self.seconds))
            .filter(F.col("pane_start") < F.col("window_end"))
            .groupBy(*WINDOW_BOUNDS, *keys)
            .agg(*measures)
        )


BY_ARRIVAL = Windows("arrived_at")
BY_SEND_TIME = Windows("time_stamp")
