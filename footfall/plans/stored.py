"""Batch jobs that build, upsert into or backfill stored tables and return the results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs import load, maintain, points, rebuild, rollups
from footfall.operators.windows import BY_SEND_TIME
from footfall.plans import sql
from footfall.reports.timing import is_late
from footfall.sinks.stores import FolderStore
from footfall.sources.replay import split_by_arrival
from footfall.sources.tables import read_checkins, read_table
from footfall.workspace import create_scratch_folder


def overwrite_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three report tables by send time, and count rows and locations per window."""
    output_dir = create_scratch_folder(spark, "reports").path
    table_counts = []
    for table_name, report in maintain.rebuild_reports(
        read_checkins(spark, data_dir), output_dir
    ).items():
        # A location can only repeat within a window if the table's key includes user_id.
        count_locations = F.count_distinct if "user_id" in report.columns else F.count
        table_counts.append(
            report.groupBy(F.lit(table_name).alias("table_name"), "window_start").agg(
                F.count("*").alias("row_count"),
                count_locations("location_id").alias("locations"),
            )
        )
    return reduce(DataFrame.union, table_counts)


OVERWRITE_REPORT_TABLES_SQL = f"""
SELECT unnest(['statistics', 'location_user_counts', 'top_n_locations']) AS table_name,
       window_start, unnest([pairs, locations, locations]) AS row_count, locations
FROM (SELECT window_start, count(DISTINCT (location_id, user_id)) AS pairs,
             count(DISTINCT location_id) AS locations
      FROM {sql.BY_SEND_TIME} GROUP BY 1)
"""


def rebuild_keyed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite both stored reports from the archive, and return the change type for each key."""
    store = FolderStore(create_scratch_folder(spark, "store").path)
    counts = read_table(spark, data_dir, "stored_user_counts")
    store.upsert("min_max", read_table(spark, data_dir, "stored_min_max"))
    store.upsert(
        "location_user_counts",
        counts.withColumn("counts", F.col("counts").cast("long")),
    )
    return rebuild.rebuild_store(
        read_checkins(spark, data_dir), store, discard_contents=True
    )


REBUILD_KEYED_STORE_SQL = f"""
WITH windowed AS (
    SELECT 'min_max' AS table_name, location_id AS row_key, max(time_spent) AS max_time_spent,
           min(time_spent) AS min_time_spent, NULL::BIGINT AS counts, window_end AS written_at
    FROM {sql.BY_ARRIVAL} WHERE time_spent IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'location_user_counts', location_id || '-' || user_id, NULL, NULL, count(*), window_end
    FROM {sql.BY_ARRIVAL} WHERE user_id IS NOT NULL GROUP BY ALL
), rebuilt AS (
    SELECT *, [max_time_spent, min_time_spent, counts] AS new FROM windowed
    QUALIFY written_at = max(written_at) OVER (PARTITION BY table_name, row_key)
), earlier (table_name, row_key, old) AS (
    SELECT 'min_max', location_id, [max_time_spent, min_time_spent, NULL] FROM stored_min_max
    UNION ALL
    SELECT 'location_user_counts', user_location, [NULL, NULL, counts] FROM stored_user_counts
)
SELECT table_name, row_key,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
            WHEN old IS NOT DISTINCT FROM new THEN 'unchanged' ELSE 'changed' END AS action,
       max_time_spent, min_time_spent, counts, written_at
FROM rebuilt FULL JOIN earlier USING (table_name, row_key)
"""


def upsert_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each location's latest min and max dwell time, using last-write-wins semantics."""
    return maintain.upsert_extremes(
        read_checkins(spark, data_dir),
        create_scratch_folder(spark, "min-max").path,
        initial=read_table(spark, data_dir, "stored_min_max"),
    )


UPSERT_MIN_MAX_SQL = f"""
WITH writes AS (
    SELECT location_id, max(time_spent) AS max_time_spent, min(time_spent) AS min_time_spent,
           window_end AS written_at, true AS offered
    FROM {sql.BY_ARRIVAL} WHERE time_spent IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT location_id, max_time_spent, min_time_spent, {sql.to_utc("written_at")}, false
    FROM stored_min_max
)
SELECT * EXCLUDE (offered),
       CASE WHEN NOT offered THEN 'kept'
            WHEN location_id IN (SELECT location_id FROM stored_min_max) THEN 'updated'
            ELSE 'inserted' END AS action
FROM writes
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY written_at DESC, offered DESC) = 1
"""


def merge_checkin_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge check-ins into a table in two batches, keeping the latest version of each."""
    batches = split_by_arrival(read_checkins(spark, data_dir))
    return load.merge_corrections(
        batches, create_scratch_folder(spark, "corrections").path
    )


MERGE_CHECKIN_CORRECTIONS_SQL = f"""
SELECT user_id, check_in_time, location_id, checkin_id, time_spent, time_stamp,
       count(DISTINCT checkin_id) OVER (PARTITION BY user_id, check_in_time, location_id)
           AS versions
FROM {sql.CHECKINS}
WHERE user_id IS NOT NULL AND check_in_time IS NOT NULL AND location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, check_in_time, location_id
                           ORDER BY time_stamp DESC NULLS LAST, checkin_id DESC) = 1
"""


def backfill_late_windows(
    spark: SparkSession, data_dir: str, delay_seconds: int = 10
) -> DataFrame:
    """Publish a windowed report from on-time rows, then backfill it with late-arriving rows."""
    checkins = read_checkins(spark, data_dir)
    late_condition = is_late(BY_SEND_TIME, delay_seconds)
    path = create_scratch_folder(spark, "window-report").path
    maintain.publish_window_report(checkins.filter(~late_condition), path)
    return maintain.repair_window_report(
        checkins.filter(late_condition), path, repair_id="late-rows"
    )


BACKFILL_LATE_WINDOWS_SQL = f"""
SELECT window_start, location_id, count(*) FILTER (NOT late) AS visits_before,
       count(*) AS visits_after, avg(time_spent) FILTER (NOT late) AS avg_before,
       avg(time_spent) AS avg_after
FROM (SELECT *, arrived_at >= window_end + {sql.TEN_SECONDS} AS late FROM {sql.BY_SEND_TIME})
GROUP BY ALL HAVING bool_or(late)
"""


def render_statistics_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-user dwell statistics as line protocol, and return them with the rendered lines."""
    output_dir = f"{create_scratch_folder(spark, 'points').path}/lines"
    return points.write_statistics_points(read_checkins(spark, data_dir), output_dir)


def render_location_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write exact user counts and each window's top two locations as timestamped line protocol."""
    output_dir = f"{create_scratch_folder(spark, 'points').path}/lines"
    return points.write_location_points(read_checkins(spark, data_dir), output_dir)


RENDER_LOCATION_POINTS_SQL = rf"""
WITH counted AS (
    SELECT window_start, location_id, count(*) AS visits, count(DISTINCT user_id) AS users
    FROM {sql.BY_SEND_TIME} GROUP BY ALL
), tagged AS (
    SELECT *, CASE WHEN location_id = '' THEN '' ELSE ',location_id='
                  || regexp_replace(location_id, '[, =]', '\\\0', 'g').replace(chr(9), '\t')
                         .replace(chr(10), '\n').replace(chr(13), '\r')
                  || CASE WHEN ends_with(location_id, '\') THEN ' ' ELSE '' END END AS tag
    FROM counted
), fields AS (
    SELECT window_start, location_id, 'distinct_users=' || users AS field,
           'dist_users' || tag || strftime(window_start, ',window=%Y-%m-%dT%H:%M:%SZ') AS series
    FROM tagged
    UNION ALL
    SELECT window_start, location_id,
           'num_visits=' || visits || 'i,top_rank=' || row_number() OVER busiest,
           'top_n_locations_v2' || tag
    FROM tagged WINDOW busiest AS (PARTITION BY window_start ORDER BY visits DESC, location_id)
    QUALIFY row_number() OVER busiest <= 2
)
SELECT window_start, location_id, series,
       series || ' ' || field || 'i ' || epoch_ns(window_start) AS point
FROM fields
"""


def rollup_dwell_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 10-second partial aggregates of dwell time and roll them up by minute, hour and day."""
    path = create_scratch_folder(spark, "partials").path
    return rollups.roll_up_dwell(
        rollups.store_dwell_partials(read_checkins(spark, data_dir), path)
    )


ROLLUP_DWELL_PARTIALS_SQL = f"""
SELECT grain, date_trunc(grain, arrived_at)::TIMESTAMP AS period_start, location_id,
       count(*) AS visits, count(time_spent) AS dwell_count,
       sum(time_spent)::BIGINT AS total_time_spent, min(time_spent) AS min_time_spent,
       max(time_spent) AS max_time_spent, avg(time_spent) AS mean_time_spent
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM {sql.BY_ARRIVAL}) GROUP BY ALL
"""


def distinct_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily distinct-user sketches per location and roll them up by week and month."""
    path = create_scratch_folder(spark, "sketches").path
    sketches = rollups.store_visitor_sketches(read_checkins(spark, data_dir), path)
    return rollups.roll_up_visitors(sketches)


def daily_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write visits, dwell time and new/returning users per location, partitioned by visit date."""
    return maintain.write_daily_report(
        read_checkins(spark, data_dir), create_scratch_folder(spark, "daily").path
    )


DAILY_LOCATION_REPORT_SQL = f"""
SELECT visit_date, location_id, count(*) AS num_visits, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT user_id) FILTER (visit_date = first_date) AS new_users,
       count(DISTINCT user_id) FILTER (visit_date > first_date) AS returning_users,
       avg(time_spent) AS avg_time_spent, min(time_spent) AS min_time_spent,
       max(time_spent) AS max_time_spent
FROM (SELECT *, min(visit_date) OVER (PARTITION BY location_id, user_id) AS first_date
      FROM {sql.BY_VISIT_DATE})
GROUP BY ALL
"""
