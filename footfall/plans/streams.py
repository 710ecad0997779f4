"""Streaming plans that run each job until its stored input is consumed and return the output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.parsing import MESSAGE_ID_COLUMNS
from footfall.operators.windows import WINDOW_SECONDS
from footfall.plans import sql
from footfall.sources.replay import (
    get_batch_count,
    replay_table,
    split_by_arrival,
    stream_parquet,
)
from footfall.sources.tables import read_checkins, read_table, table_path
from footfall.sources.topics import FolderTopic
from footfall.streaming import (
    alerts,
    enrichment,
    landing,
    leaders,
    users,
    visits,
    wall_clock,
)
from footfall.streaming.keyed_reports import start_keyed_reports
from footfall.streaming.pacing import replay_in_order
from footfall.streaming.runner import OutputConfig
from footfall.streaming.timeseries_reports import start_timeseries_reports
from footfall.workspace import create_scratch_folder

_SEND_TIME_COLUMNS = ["user_id", "location_id", "time_stamp"]


def _topic(data_dir: str, name: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, f"{name}_messages"))


def _create_output(
    spark: SparkSession, interval_seconds: float | None = None
) -> OutputConfig:
    return OutputConfig(create_scratch_folder(spark, "stream").path, interval_seconds)


def _replay_checkins(
    spark: SparkSession, data_dir: str, columns: list[str], start: Callable, **options
) -> DataFrame:
    """Replay the given check-in columns in micro-batches through the job launched by `start`."""
    with replay_table(spark, data_dir, "checkins", columns) as checkins:
        return start(checkins, _create_output(spark), **options).wait()


def _replay_checkins_by_arrival(
    spark: SparkSession, data_dir: str, columns: list[str], start: Callable, **options
) -> DataFrame:
    checkins = read_checkins(spark, data_dir).select(*columns, "arrived_at")
    batch_count = get_batch_count(spark, table_path(data_dir, "checkins"))
    return replay_in_order(
        checkins,
        "arrived_at",
        _create_output(spark),
        partial(start, **options),
        batch_count,
    )


def keyed_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four keyed tables built from the plain topic, with the latest window per key."""
    return start_keyed_reports(
        spark, _topic(data_dir, "plain"), _create_output(spark)
    ).wait()


KEYED_REPORTS_JOB_SQL = f"""
WITH records AS (
    SELECT *, {sql.time_bucket("arrived_at")} AS window_start
    FROM {sql.VALIDATED_PLAIN} WHERE reason IS NULL
), emitted AS (
    SELECT 'min_max' AS report, location_id AS row_key, window_start,
           max(time_spent) AS max_time_spent, min(time_spent) AS min_time_spent
    FROM records GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'mean' AS report, location_id AS row_key, window_start,
           avg(time_spent) AS mean_time_spent
    FROM records GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'location_user_counts' AS report, location_id || '-' || user_id AS row_key, window_start,
           count(*) AS counts
    FROM records GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'top_n_locations' AS report, location_id AS row_key, window_start, count(*) AS counts
    FROM records GROUP BY location_id, window_start
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, location_id) <= 5
)
SELECT * FROM emitted QUALIFY window_start = max(window_start) OVER (PARTITION BY report, row_key)
"""


def timeseries_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of the three measurements built from the stamped topic."""
    return start_timeseries_reports(
        spark, _topic(data_dir, "stamped"), _create_output(spark)
    ).wait()


def stream_wall_clock_reports(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the processing-time reports for the plain topic after its last window closes."""
    topic = _topic(data_dir, "plain")
    output = _create_output(spark, interval_seconds=0.5)
    job = wall_clock.start_wall_clock_reports(spark, topic, output, window_seconds)
    return wall_clock.run_until_drained(job, window_seconds)


def stream_upsert_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert visit counts per user and location into the stored table, keeping the latest."""
    stored_counts = read_table(spark, data_dir, "stored_user_counts")
    columns = ["user_id", "location_id", "arrived_at"]
    return _replay_checkins(
        spark, data_dir, columns, visits.start_user_counts, initial=stored_counts
    )


STREAM_UPSERT_USER_COUNTS_SQL = f"""
WITH writes AS (
    SELECT location_id || '-' || user_id AS user_location, count(*) AS counts,
           window_end AS written_at, true AS offered
    FROM {sql.BY_ARRIVAL} WHERE user_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT user_location, counts, {sql.to_utc("written_at")}, false FROM stored_user_counts
)
SELECT user_location, counts, written_at FROM writes
QUALIFY row_number() OVER (PARTITION BY user_location ORDER BY written_at DESC, offered DESC) = 1
"""


def stream_enrich_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each check-in with its location's stored min and max dwell time as of arrival."""
    stored_min_max = read_table(spark, data_dir, "stored_min_max")
    columns = ["checkin_id", "location_id", "time_spent"]
    start = enrichment.start_enriched_checkins
    return _replay_checkins_by_arrival(
        spark, data_dir, columns, start, initial=stored_min_max
    ).drop("arrived_at")


STREAM_ENRICH_CHECKINS_SQL = f"""
WITH offers AS (
    SELECT location_id, window_end AS written_at, max(time_spent) AS max_time_spent,
           min(time_spent) AS min_time_spent, true AS of_window
    FROM {sql.BY_ARRIVAL} WHERE time_spent IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT location_id, {sql.to_utc("written_at")}, max_time_spent, min_time_spent, false
    FROM stored_min_max
), writes AS (
    FROM offers QUALIFY of_window = max(of_window) OVER (PARTITION BY location_id, written_at)
)
SELECT checkin_id, arrival.location_id, time_spent, written_at, max_time_spent, min_time_spent
FROM {sql.BY_ARRIVAL} AS arrival
ASOF LEFT JOIN writes ON arrival.location_id = writes.location_id AND arrived_at >= written_at
"""


def stream_visits_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per send-time window and location, updating for arbitrarily late rows."""
    return _replay_checkins(
        spark, data_dir, _SEND_TIME_COLUMNS, visits.start_live_visits
    )


STREAM_VISITS_UPDATE_SQL = f"""
SELECT window_start, window_end, location_id, count(*) AS num_visits
FROM {sql.BY_SEND_TIME} GROUP BY ALL
"""


def stream_visits_closed_windows(
    spark: SparkSession, data_dir: str, allowed_delay_seconds: int = 10
) -> DataFrame:
    """Count visits per send-time window and location, emitting each window once when it closes."""
    options = {"allowed_delay_seconds": allowed_delay_seconds}
    return _replay_checkins_by_arrival(
        spark, data_dir, _SEND_TIME_COLUMNS, visits.start_closed_visits, **options
    )


def stream_closed_window_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest locations per arrival window, emitted once when the window closes."""
    return _replay_checkins_by_arrival(
        spark, data_dir, ["location_id"], leaders.start_closed_leaders
    )


STREAM_CLOSED_WINDOW_LEADERS_SQL = f"""
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, location_id)::INTEGER
           AS top_rank,
       location_id, count(*) AS counts
FROM {sql.BY_ARRIVAL} WHERE window_end <= (SELECT max(arrived_at) FROM {sql.BY_ARRIVAL})
GROUP BY window_start, window_end, location_id QUALIFY top_rank <= 5
"""


def stream_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two busiest locations per send-time window, updated as late rows arrive."""
    return _replay_checkins(
        spark, data_dir, _SEND_TIME_COLUMNS, leaders.start_window_leaders
    )


STREAM_TOP_LOCATIONS_SQL = f"""
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY num_visits DESC, location_id)::INTEGER
           AS top_rank,
       location_id, num_visits
FROM ({STREAM_VISITS_UPDATE_SQL}) QUALIFY top_rank <= 2
"""


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side table of rows that arrived after their window had closed."""
    columns = ["checkin_id", *_SEND_TIME_COLUMNS, "time_spent"]
    late_rows = _replay_checkins_by_arrival(
        spark, data_dir, columns, landing.start_late_row_split
    )
    return late_rows.select("checkin_id", "location_id", "window_start", "watermark")


STREAM_LATE_ROWS_SQL = f"""
SELECT checkin_id, location_id, window_start,
       max(time_stamp) OVER (ORDER BY {sql.time_bucket("arrived_at")}
                             RANGE BETWEEN UNBOUNDED PRECEDING AND {sql.TEN_SECONDS} PRECEDING)
           - {sql.TEN_SECONDS} AS watermark
FROM {sql.BY_SEND_TIME} QUALIFY window_end <= watermark
"""


def stream_resume_location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time totals per location, stopping and restarting the job halfway through."""
    source_df = read_checkins(spark, data_dir).select(
        "location_id", "time_spent", "arrived_at"
    )
    output = _create_output(spark)
    with create_scratch_folder(spark, "inbox") as input_dir:
        for batch_df in split_by_arrival(source_df):
            batch_df.write.mode("append").parquet(input_dir)
            checkins = stream_parquet(spark, input_dir, source_df.schema)
            totals = visits.start_location_totals(checkins, output).wait()
    return totals


STREAM_RESUME_LOCATION_TOTALS_SQL = f"""
SELECT location_id, count(*) AS visits, sum(time_spent)::BIGINT AS total_time_spent,
       min(time_spent) AS min_time_spent, max(time_spent) AS max_time_spent,
       max(arrived_at) AS last_arrived_at
FROM {sql.CHECKINS} WHERE location_id IS NOT NULL GROUP BY ALL
"""


def stream_rate_limited_catchup(
    spark: SparkSession,
    data_dir: str,
    max_per_trigger: int | None = None,
    interval_seconds: float | None = None,
) -> DataFrame:
    """Copy the stamped topic with a per-trigger rate limit and summarize each partition.

    The limit defaults to a quarter of the topic's messages.
    """
    topic = _topic(data_dir, "stamped")
    limit = max_per_trigger or max(ceil(topic.read(spark).count() / 4), 1)
    job = landing.start_copy(
        spark, topic, _create_output(spark, interval_seconds), limit
    )
    copied = job.wait() if interval_seconds is None else job.catch_up()
    batch_sizes = copied.groupBy("trigger_no").count()
    trigger_count, max_batch_size = batch_sizes.agg(
        F.count("*"), F.max("count")
    ).first()
    return copied.groupBy("partition_no").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias("payload_bytes"),
        F.lit(trigger_count).cast("long").alias("triggers"),
        F.lit(max_batch_size).cast("long").alias("largest_trigger"),
    )


def stream_archive_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stamped messages with their destination: the typed archive or quarantine."""
    routed = landing.start_archive(
        spark, _topic(data_dir, "stamped"), _create_output(spark)
    ).wait()
    fields = ["user_id", "location_id", "time_spent", "time_stamp", "send_date"]
    return routed.select(*MESSAGE_ID_COLUMNS, "destination", *fields)


STREAM_ARCHIVE_CHECKINS_SQL = f"""
WITH kept AS (
    SELECT partition_no, msg_offset, {sql.parse_integer("f[1]", padded=True)} AS user_id,
           f[5] AS location_id, {sql.parse_integer("f[6]", padded=True)} AS time_spent,
           {sql.send_time("f[7]")} AS time_stamp,
           user_id IS NOT NULL AND time_spent IS NOT NULL AND time_stamp IS NOT NULL AS usable
    FROM {sql.messages("stamped_messages")}
    WHERE f[1] IS DISTINCT FROM 'user' AND f[5] IS DISTINCT FROM '0'
)
SELECT partition_no, msg_offset, 'archive' AS destination, user_id, location_id, time_spent,
       time_stamp, time_stamp::DATE AS send_date
FROM kept WHERE usable
UNION ALL BY NAME
SELECT partition_no, msg_offset, 'quarantine' AS destination FROM kept WHERE NOT usable
"""


def stream_dedup_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visits per location, deduplicating check-ins sent more than once."""
    columns = ["user_id", "check_in_time", "location_id"]
    return _replay_checkins(spark, data_dir, columns, visits.start_unique_daily_visits)


STREAM_DEDUP_VISITS_SQL = f"""
SELECT visit_date, location_id, count(DISTINCT (user_id, check_in_time)) AS num_visits
FROM {sql.BY_VISIT_DATE} GROUP BY ALL
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's check-ins, starting a new session after a gap of over two hours."""
    columns = ["user_id", "check_in_time", "time_spent"]
    return _replay_checkins(spark, data_dir, columns, users.start_sessions)


STREAM_USER_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, check_in_time - lag(check_in_time) OVER (PARTITION BY user_id ORDER BY check_in_time)
                  > INTERVAL 2 HOUR AS opens
    FROM {sql.CHECKINS} WHERE user_id IS NOT NULL AND check_in_time IS NOT NULL
)
SELECT user_id, min(check_in_time) AS session_start, max(check_in_time) AS session_end,
       count(*) AS num_visits, sum(time_spent)::BIGINT AS total_time_spent
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY check_in_time) AS outing
      FROM marked)
GROUP BY user_id, outing
"""


def stream_user_last_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest check-in at a known location, by check-in time."""
    columns = ["user_id", "checkin_id", "location_id", "check_in_time", "time_spent"]
    return _replay_checkins(spark, data_dir, columns, users.start_last_locations)


STREAM_USER_LAST_LOCATION_SQL = f"""
SELECT user_id, checkin_id, location_id, check_in_time, time_spent FROM {sql.BY_VISIT_DATE}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY check_in_time DESC, checkin_id DESC) = 1
"""


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows where a location's visits reach 3x its average over the previous minute."""
    return _replay_checkins(
        spark, data_dir, _SEND_TIME_COLUMNS, alerts.start_surge_alerts
    )


STREAM_SURGE_ALERTS_SQL = f"""
SELECT window_start, location_id, num_visits,
       coalesce(sum(num_visits) OVER minute_before, 0)::BIGINT AS previous_visits
FROM ({STREAM_VISITS_UPDATE_SQL})
WINDOW minute_before AS (PARTITION BY location_id ORDER BY window_start
                         RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND {sql.TEN_SECONDS} PRECEDING)
QUALIFY num_visits >= 5 AND 2 * num_visits >= previous_visits
"""


def stream_sliding_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and approximate distinct users per location and sliding window.

    Windows are five minutes long and slide by one minute.
    """
    return _replay_checkins(
        spark, data_dir, _SEND_TIME_COLUMNS, visits.start_sliding_visitors
    )


def stream_heavy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter locations (at least 0.5% of all visits) using bounded state."""
    return _replay_checkins(
        spark, data_dir, ["location_id"], leaders.start_heavy_locations
    )
