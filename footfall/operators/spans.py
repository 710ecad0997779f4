"""Date range filters that prune historical data to the days affected by new rows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import DAY, period_number

_MAX_DATE_RANGES = 32
_MAX_DAYS = 10_000


def build_date_range_filter(df: DataFrame, time_col: str) -> Column:
    """Build a predicate on `time_col` that matches every UTC day present in `df`.

    It consists of a few ranges, so unlike a join it is pushed down to the Parquet reader, which
    skips files outside them. If there are too many ranges, the shortest gaps are included too. If
    there are too many days to collect, the predicate matches everything.
    """
    distinct_days = df.select(period_number(time_col, DAY)).dropna().distinct()
    days = sorted(day for (day,) in distinct_days.take(_MAX_DAYS))
    if not days:
        return F.lit(False)
    if len(days) == _MAX_DAYS:
        return F.lit(True)
    gaps = [
        (day + 1, next_day)
        for day, next_day in zip(days, days[1:])
        if next_day > day + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DATE_RANGES - 1]
    bounds = sorted(
        [days[0], days[-1] + 1, *(bound for gap in widest_gaps for bound in gap)]
    )
    timestamps = [F.timestamp_seconds(F.lit(bound * DAY)) for bound in bounds]
    ranges = zip(timestamps[::2], timestamps[1::2])
    return reduce(
        or_,
        [(F.col(time_col) >= start) & (F.col(time_col) < end) for start, end in ranges],
    )
