"""Three reports on the timestamped topic, windowed by send time and written as time series points."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.checkins import has
from footfall.operators.parsing import parse_stamped
from footfall.operators.windows import BY_SEND_TIME, WINDOW_LOCATION_KEYS, Windows
from footfall.reports.points import (
    DISTINCT_USERS,
    STATISTICS,
    TOP_LOCATIONS,
    distinct_user_points,
    statistics_points,
    top_location_points,
)
from footfall.reports.windowed import (
    TOP_BY_SEND_TIME,
    user_dwell_statistics,
    visits_and_users,
)
from footfall.sinks.stores import PointFolder, PointSink
from footfall.sinks.tables import KeyedTable, WriteVersion
from footfall.sources.topics import Topic
from footfall.streaming.leaders import LeaderBoard, get_batch_top_n
from footfall.streaming.pacing import follow
from footfall.streaming.runner import OutputConfig, StreamJob

_MEASURES = [
    "avg_time_spent",
    "min_time_spent",
    "max_time_spent",
    "distinct_users",
    "num_visits",
]


def start_timeseries_reports(
    spark: SparkSession,
    topic: Topic,
    output: OutputConfig,
    windows: Windows = BY_SEND_TIME,
    top_n: int = TOP_BY_SEND_TIME,
    max_per_trigger: int | None = None,
    points: PointSink | None = None,
    text_order_extremes: bool = False,
    rank_changed_groups: bool = False,
) -> StreamJob:
    """Report dwell time per user and location, distinct users per location, and top locations.

    Each batch's updates are written to the `points` sink (by default, text files under `points`)
    and upserted into one keyed table per measurement, which the job's `read` returns. Late
    messages update past windows. A window's top locations are its points with a positive `top_rank`.

    `text_order_extremes` computes min and max dwell time lexicographically. `rank_changed_groups`
    selects each batch's `top_n` updated groups across windows, instead of the `top_n` per window.
    """
    if points is None:
        points = PointFolder(output.path("points"))

    def start_job(messages: DataFrame, job_output: OutputConfig) -> StreamJob:
        records = parse_stamped(messages)
        user_job = _start_statistics(
            records, job_output, windows, points, text_order_extremes
        )
        location_job = _start_locations(
            records, job_output, windows, points, top_n, rank_changed_groups
        )

        def read() -> DataFrame:
            reports = _union_by_name([user_job.read(), location_job.read()])
            user_id = F.coalesce("user_id", F.lit("")).alias("user_id")
            return reports.select("report", *WINDOW_LOCATION_KEYS, user_id, *_MEASURES)

        return StreamJob([*user_job.queries, *location_job.queries], read)

    return follow(spark, topic, output, max_per_trigger, start_job)


def _start_statistics(
    records: DataFrame,
    output: OutputConfig,
    windows: Windows,
    points: PointSink,
    lexicographic: bool,
) -> StreamJob:
    spark = records.sparkSession
    dwell_text = (
        F.when(has("time_spent"), F.col("time_spent_text")) if lexicographic else None
    )
    statistics = user_dwell_statistics(records, windows, dwell_text).drop("differs")
    keys = [*WINDOW_LOCATION_KEYS, "user_id"]
    table = KeyedTable(spark, output.path(STATISTICS), statistics.schema, keys)

    def write_batch(updates: DataFrame, version: WriteVersion) -> bool:
        is_first_attempt = table.upsert(updates, version)
        points.write(
            statistics_points(table.last_written()).filter(has("point")), version
        )
        return is_first_attempt

    query = output.each_batch(statistics, "users", write_batch)
    return StreamJob(
        [query], lambda: table.read().withColumn("report", F.lit(STATISTICS))
    )


def _start_locations(
    records: DataFrame,
    output: OutputConfig,
    windows: Windows,
    points: PointSink,
    top_n: int,
    rank_changed_groups: bool,
) -> StreamJob:
    """Report distinct users and top locations from one aggregation, as they share grouping keys."""
    spark = records.sparkSession
    counts = visits_and_users(records, windows)
    users_table = KeyedTable(
        spark, output.path(DISTINCT_USERS), counts.schema, WINDOW_LOCATION_KEYS
    )
    leaderboard = LeaderBoard(spark, output.path(TOP_LOCATIONS), "num_visits", top_n)
    top_table = leaderboard.table

    def update_top_locations(updates: DataFrame, version: WriteVersion) -> DataFrame:
        if not rank_changed_groups:
            return leaderboard.update(updates, version)
        top_table.upsert(get_batch_top_n(updates, top_n), version)
        return top_table.last_written()

    def write_batch(updates: DataFrame, version: WriteVersion) -> bool:
        is_first_attempt = users_table.upsert(updates, version)
        written_df = users_table.last_written()
        top_df = update_top_locations(written_df, version)
        points.write(
            _union_by_name(
                [distinct_user_points(written_df), top_location_points(top_df)]
            ),
            version,
        )
        return is_first_attempt

    def read() -> DataFrame:
        reports = {
            DISTINCT_USERS: users_table.read().drop("num_visits"),
            TOP_LOCATIONS: top_table.read(),
        }
        return _union_by_name(
            [df.withColumn("report", F.lit(name)) for name, df in reports.items()]
        )

    return StreamJob([output.each_batch(counts, "locations", write_batch)], read)


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
