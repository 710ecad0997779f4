"""Rebuild the tables of a keyed store from the archive and report the changes per key."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ranking import first_per_group
from footfall.operators.windows import BY_ARRIVAL, Windows
from footfall.reports.windowed import dwell_extremes, pair_visits
from footfall.session import run_concurrently
from footfall.sinks.stores import FolderStore, KeyedStore
from footfall.workspace import pin


class _ReportSpec(NamedTuple):
    table: str
    key: str
    measures: list[str]
    per_window: Callable[[DataFrame, Windows], DataFrame]

    def latest(self, checkins: DataFrame, windows: Windows) -> DataFrame:
        windowed = self.per_window(checkins, windows).withColumnRenamed(
            "window_end", "written_at"
        )
        df = windowed.select(self.key, *self.measures, "written_at")
        return first_per_group(df, [self.key], [F.desc("written_at")])


_REPORTS = [
    _ReportSpec(
        "min_max", "location_id", ["max_time_spent", "min_time_spent"], dwell_extremes
    ),
    _ReportSpec("location_user_counts", "user_location", ["counts"], pair_visits),
]


def rebuild_store(
    checkins: DataFrame,
    store: KeyedStore | FolderStore,
    discard_contents: bool = False,
    windows: Windows = BY_ARRIVAL,
) -> DataFrame:
    """Overwrite the tables `min_max` and `location_user_counts` with each key's latest window.

    Unlike an upsert this removes stale keys, however recently they were written, so a store that
    holds rows is refused without `discard_contents`. Both tables are computed before either is
    touched. They have their key, their measures, and the window's end as `written_at`.

    Returns a row per `table_name` and `row_key` of before or after, with the values read back and
    the `action`: `added`, `removed`, or by the measures alone `changed` or `unchanged`.
    """
    spark = checkins.sparkSession
    new_tables = {report.table: report.latest(checkins, windows) for report in _REPORTS}

    def read_tables() -> dict[str, DataFrame]:
        return {
            table: store.read(spark, table, df.schema)
            for table, df in new_tables.items()
        }

    def materialize_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        tasks = [partial(pin, df) for df in tables.values()]
        return dict(zip(tables, run_concurrently(spark, *tasks)))

    if not discard_contents:
        if non_empty := [
            table for table, df in read_tables().items() if not df.isEmpty()
        ]:
            raise ValueError(
                f"confirm that the contents of {' and '.join(non_empty)} are to go"
            )
    before = materialize_all(read_tables())
    rebuilt = materialize_all(new_tables)
    run_concurrently(
        spark, *[partial(store.overwrite, *table) for table in rebuilt.items()]
    )

    after = read_tables()
    changes = [
        _build_change_report(report, before[report.table], after[report.table])
        for report in _REPORTS
    ]
    measures = [name for report in _REPORTS for name in report.measures]
    all_changes = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), changes
    )
    return all_changes.select(
        "table_name", "row_key", "action", *measures, "written_at"
    )


def _build_change_report(
    report: _ReportSpec, before: DataFrame, after: DataFrame
) -> DataFrame:
    measures = F.struct(*report.measures)
    old = F.col("old")
    new = F.col("new")
    old_values = before.select(report.key, measures.alias("old"))
    joined = old_values.join(after.withColumn("new", measures), report.key, "full")
    action = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "unchanged")
        .otherwise("changed")
    )
    renamed = joined.withColumnRenamed(report.key, "row_key")
    return renamed.withColumns({"table_name": F.lit(report.table), "action": action})
