"""Build, repair and update stored reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.checkins import has_required_fields
from footfall.operators.ranking import first_per_group
from footfall.operators.spans import build_date_range_filter
from footfall.operators.windows import (
    WINDOW_BOUNDS,
    BY_ARRIVAL,
    BY_SEND_TIME,
    WINDOW_LOCATION_KEYS,
    Windows,
)
from footfall.reports.activity import daily_visitors
from footfall.reports.partials import dwell_partials, mean_of_partials, merge_partials
from footfall.reports.windowed import dwell_extremes, dwell_measures
from footfall.session import run_concurrently
from footfall.sinks.stores import KeyedStore
from footfall.sinks.tables import KeyedTable, Table, WriteVersion
from footfall.workspace import pin

_WINDOW_REPORT_SCHEMA = (
    "window_start timestamp, location_id string, visits bigint, avg_time_spent double, "
    "dwell_count bigint, total_time_spent bigint, min_time_spent int, max_time_spent int"
)
_EXTREMES_SCHEMA = (
    "location_id string, max_time_spent int, min_time_spent int, written_at timestamp"
)


def rebuild_reports(
    checkins: DataFrame,
    folder: str,
    windows: Windows = BY_SEND_TIME,
    store: KeyedStore | None = None,
) -> dict[str, DataFrame]:
    """Replace the tables `statistics`, `location_user_counts` and `top_n_locations`; read them.

    The check-ins are read once: the two coarser tables follow from the written statistics. The
    tables of the same names in `store`, if there is one, are overwritten as well.
    """
    spark = checkins.sparkSession

    def overwrite_table(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        table = Table(spark, f"{folder}/{name}", df.schema)
        table.replace(df)
        if store is not None:
            store.overwrite(name, table.read())
        return name, table.read()

    by_user = windows.aggregate(
        checkins.filter(has_required_fields()),
        ["location_id", "user_id"],
        *dwell_measures(),
        F.count("*").alias("num_visits"),
    )
    tables = dict([overwrite_table("statistics", by_user)])
    by_location = tables["statistics"].groupBy(*WINDOW_BOUNDS, "location_id")
    user_counts = by_location.agg(F.count("*").alias("distinct_users"))
    visit_counts = by_location.agg(F.sum("num_visits").alias("num_visits"))
    rollups = run_concurrently(
        spark,
        lambda: overwrite_table("location_user_counts", user_counts),
        lambda: overwrite_table("top_n_locations", visit_counts),
    )
    return tables | dict(rollups)


def upsert_extremes(
    checkins: DataFrame,
    path: str,
    initial: DataFrame | None = None,
    windows: Windows = BY_ARRIVAL,
) -> DataFrame:
    """Upsert the min and max dwell time of each location's latest window into the table at `path`.

    Incoming rows use their window end as `written_at` and replace the stored row unless it is
    newer. `initial` seeds the table and is applied only once. Returns the table's rows with the
    `action` taken on each.
    """
    spark = checkins.sparkSession
    table = KeyedTable(
        spark, path, _EXTREMES_SCHEMA, ["location_id"], newest_by=["written_at"]
    )
    if initial is not None:
        table.upsert(initial, WriteVersion("initial", 0))
    extremes = dwell_extremes(checkins, windows).withColumnRenamed(
        "window_end", "written_at"
    )
    table.upsert(first_per_group(extremes, ["location_id"], [F.desc("written_at")]))
    return table.read_with_actions()


def publish_window_report(
    checkins: DataFrame, path: str, windows: Windows = BY_SEND_TIME
) -> None:
    """Write visits and mean dwell time per window and location, with partials for later repairs."""
    table = KeyedTable(
        checkins.sparkSession, path, _WINDOW_REPORT_SCHEMA, WINDOW_LOCATION_KEYS
    )
    partials = _aggregate_window_partials(checkins, windows)
    table.replace(partials.withColumn("avg_time_spent", mean_of_partials()))


def repair_window_report(
    late: DataFrame, path: str, repair_id: str, windows: Windows = BY_SEND_TIME
) -> DataFrame:
    """Merge late check-ins into a published report; return changed groups with old and new values.

    Only the affected dates are read and only the affected groups are written. Reusing a
    `repair_id` that was applied since the report was published is a no-op.
    """
    table = KeyedTable(
        late.sparkSession, path, _WINDOW_REPORT_SCHEMA, WINDOW_LOCATION_KEYS
    )
    late_partials = pin(_aggregate_window_partials(late, windows))
    repaired = pin(
        table.read(matching=late_partials.select(*WINDOW_LOCATION_KEYS))
        .filter(build_date_range_filter(late_partials, "window_start"))
        .withColumn("before", F.col("visits"))
        .unionByName(late_partials, allowMissingColumns=True)
        .groupBy(*WINDOW_LOCATION_KEYS)
        .agg(
            *merge_partials(),
            F.coalesce(F.max("before"), F.lit(0)).alias("visits_before"),
            F.max("avg_time_spent").alias("avg_before"),
        )
        .withColumn("avg_time_spent", mean_of_partials())
    )
    applied = table.upsert(repaired, WriteVersion.of_repair(repair_id))
    return repaired.filter(F.lit(applied)).select(
        *WINDOW_LOCATION_KEYS,
        "visits_before",
        F.col("visits").alias("visits_after"),
        "avg_before",
        F.col("avg_time_spent").alias("avg_after"),
    )


def _aggregate_window_partials(checkins: DataFrame, windows: Windows) -> DataFrame:
    return windows.aggregate(
        checkins.filter(has_required_fields()), ["location_id"], *dwell_partials()
    )


def write_daily_report(
    checkins: DataFrame, path: str, since: date | None = None
) -> DataFrame:
    """Write `daily_visitors`, overwriting only the date partitions it contains; return the table.

    New visitors to a location are determined from `checkins` alone. To refresh only recent dates,
    include the history in `checkins` and set `since` to the first date to refresh.
    """
    report = daily_visitors(checkins)
    if since is not None:
        report = report.filter(F.col("visit_date") >= since)
    table = Table(checkins.sparkSession, path, report.schema, partition_by="visit_date")
    table.replace_partitions(report)
    return table.read()
