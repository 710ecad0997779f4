"""Batch plans that aggregate the check-ins table over ten-second windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.numbers import lexicographic_sort_key
from footfall.operators.custom import GEOMETRIC_MEAN
from footfall.operators.windows import Windows
from footfall.plans import sql
from footfall.reports import leaders, timing, windowed
from footfall.sources.tables import read_checkins


def dwell_min_max_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min and max dwell time per location and arrival window."""
    return windowed.dwell_extremes(read_checkins(spark, data_dir))


DWELL_MIN_MAX_BY_LOCATION_SQL = f"""
SELECT window_start, window_end, location_id,
       max(time_spent) AS max_time_spent, min(time_spent) AS min_time_spent
FROM {sql.BY_ARRIVAL} WHERE time_spent IS NOT NULL GROUP BY ALL
"""


def dwell_mean_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean dwell time per location and arrival window."""
    return windowed.dwell_means(read_checkins(spark, data_dir))


DWELL_MEAN_BY_LOCATION_SQL = f"""
SELECT window_start, window_end, location_id, avg(time_spent) AS mean_time_spent
FROM {sql.BY_ARRIVAL} WHERE time_spent IS NOT NULL GROUP BY ALL
"""


def visits_by_location_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins per `<location>-<user>` key and arrival window."""
    return windowed.pair_visits(read_checkins(spark, data_dir))


VISITS_BY_LOCATION_USER_SQL = f"""
SELECT window_start, window_end, location_id || '-' || user_id AS user_location, count(*) AS counts
FROM {sql.BY_ARRIVAL} WHERE user_id IS NOT NULL GROUP BY ALL
"""


def visits_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins per location and arrival window."""
    return windowed.location_visits(read_checkins(spark, data_dir))


VISITS_BY_LOCATION_SQL = f"""
SELECT window_start, window_end, location_id, count(*) AS counts FROM {sql.BY_ARRIVAL} GROUP BY ALL
"""


def dwell_stats_by_user_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, min and max dwell time per user, known location and send-time window."""
    return windowed.user_dwell_statistics(read_checkins(spark, data_dir))


DWELL_STATS_BY_USER_LOCATION_SQL = f"""
SELECT window_start, window_end, user_id, location_id, avg(time_spent) AS avg_time_spent,
       min(time_spent)::DOUBLE AS min_time_spent, max(time_spent)::DOUBLE AS max_time_spent
FROM {sql.BY_SEND_TIME} GROUP BY ALL
"""


def dwell_stats_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell statistics per user, location and window using lexicographic min and max.

    Rows are flagged where these differ from the numeric min and max.
    """
    sort_key = lexicographic_sort_key(F.col("time_spent"))
    return windowed.user_dwell_statistics(
        read_checkins(spark, data_dir), compare_as=sort_key
    )


DWELL_STATS_TEXT_ORDER_SQL = f"""
SELECT window_start, window_end, user_id, location_id, avg(time_spent) AS avg_time_spent,
       min(time_spent::VARCHAR)::DOUBLE AS min_time_spent,
       max(time_spent::VARCHAR)::DOUBLE AS max_time_spent,
       coalesce(min_time_spent <> min(time_spent) OR max_time_spent <> max(time_spent), false)
           AS differs
FROM {sql.BY_SEND_TIME} GROUP BY 1, 2, 3, 4
"""


def distinct_users_approx(
    spark: SparkSession, data_dir: str, relative_error: float = 0.05
) -> DataFrame:
    """Estimate distinct users per known location and send-time window."""
    return windowed.distinct_users(
        read_checkins(spark, data_dir), relative_error=relative_error
    )


def top_locations_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five locations by check-in count in each arrival window."""
    return windowed.busiest_locations(read_checkins(spark, data_dir))


TOP_LOCATIONS_PER_WINDOW_SQL = f"""
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY counts DESC, location_id)::INTEGER
           AS top_rank,
       location_id, counts
FROM ({VISITS_BY_LOCATION_SQL}) QUALIFY top_rank <= 5
"""


def top_changed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two groups by running count among those updated in each ten-second trigger."""
    return windowed.busiest_changed_groups(read_checkins(spark, data_dir))


TOP_CHANGED_GROUPS_SQL = f"""
WITH running AS (
    SELECT {sql.time_bucket("arrived_at")} AS trigger_start, window_start, location_id,
           sum(count(*)) OVER (PARTITION BY window_start, location_id
                               ORDER BY trigger_start)::BIGINT AS num_visits
    FROM {sql.BY_SEND_TIME} GROUP BY 1, 2, 3
)
SELECT trigger_start,
       row_number() OVER (PARTITION BY trigger_start
                          ORDER BY num_visits DESC, window_start, location_id)::INTEGER AS top_rank,
       window_start, location_id, num_visits
FROM running QUALIFY top_rank <= 2
"""


def sliding_dwell_stats(
    spark: SparkSession, data_dir: str, seconds: int = 60, slide_seconds: int = 10
) -> DataFrame:
    """Compute check-in counts and dwell statistics per location over sliding arrival windows."""
    windows = Windows("arrived_at", seconds, slide_seconds)
    return windowed.location_statistics(read_checkins(spark, data_dir), windows)


SLIDING_DWELL_STATS_SQL = f"""
SELECT window_start - back * {sql.TEN_SECONDS} AS window_start,
       window_start + (6 - back) * {sql.TEN_SECONDS} AS window_end, location_id,
       count(*) AS counts, max(time_spent) AS max_time_spent, min(time_spent) AS min_time_spent,
       avg(time_spent) AS mean_time_spent
FROM (SELECT *, unnest(range(6)) AS back FROM {sql.BY_ARRIVAL}) GROUP BY 1, 2, 3
"""


def custom_dwell_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric mean of positive dwell times per location and arrival window.

    The mean is implemented as a custom aggregate.
    """
    positive_dwell = read_checkins(spark, data_dir).filter(F.col("time_spent") > 0)
    means = windowed.custom_dwell(positive_dwell, GEOMETRIC_MEAN)
    return means.withColumnRenamed("value_count", "dwell_count")


CUSTOM_DWELL_AGGREGATE_SQL = f"""
SELECT window_start, window_end, location_id, count(*) AS dwell_count,
       exp(avg(ln(time_spent))) AS geometric_mean
FROM {sql.BY_ARRIVAL} WHERE time_spent > 0 GROUP BY ALL
"""


def custom_window_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fewest locations that account for at least half of each arrival window's visits.

    The selection is implemented as a custom full-window function.
    """
    checkins = read_checkins(spark, data_dir)
    return leaders.process_full_windows(checkins, leaders.top_by_cumulative_share(0.5))


CUSTOM_WINDOW_LEADERS_SQL = f"""
SELECT window_start, row_number() OVER ranked::INTEGER AS top_rank, location_id, counts,
       sum(counts) OVER ranked::BIGINT AS running_counts,
       sum(counts) OVER (PARTITION BY window_start)::BIGINT AS window_visits
FROM ({VISITS_BY_LOCATION_SQL})
WINDOW ranked AS (PARTITION BY window_start ORDER BY counts DESC, location_id)
QUALIFY 2 * (running_counts - counts) < window_visits
"""


def location_window_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visits, users, dwell time, share and rank per known location and send-time window."""
    return leaders.dashboard(read_checkins(spark, data_dir))


LOCATION_WINDOW_DASHBOARD_SQL = f"""
SELECT window_start, location_id, count(*) AS num_visits, count(DISTINCT user_id) AS distinct_users,
       avg(time_spent) AS avg_time_spent, min(time_spent) AS min_time_spent,
       max(time_spent) AS max_time_spent,
       count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS visit_share,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, location_id)::INTEGER
           AS top_rank
FROM {sql.BY_SEND_TIME} GROUP BY 1, 2
"""


def top_location_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive arrival windows where a location ranks in the top five."""
    return leaders.top_n_streaks(read_checkins(spark, data_dir))


TOP_LOCATION_STREAKS_SQL = f"""
SELECT location_id, min(window_start) AS streak_start, max(window_end) AS streak_end,
       count(*) AS windows, min(top_rank) AS best_rank, sum(counts)::BIGINT AS visits
FROM (SELECT *, count(*) FILTER (breaks)
                    OVER (PARTITION BY location_id ORDER BY window_start) AS run
      FROM (SELECT *, window_start > lag(window_end)
                          OVER (PARTITION BY location_id ORDER BY window_start) AS breaks
            FROM ({TOP_LOCATIONS_PER_WINDOW_SQL})))
GROUP BY location_id, run
"""


def compare_window_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each window's visit count by arrival time with its count by send time."""
    return timing.reconcile_window_counts(read_checkins(spark, data_dir))


COMPARE_WINDOW_CLOCKS_SQL = f"""
WITH arriving AS (
    SELECT window_start, count(*) AS arrival_visits, count(*) FILTER (NOT kept) AS filtered,
           count(*) FILTER (kept AND {sql.time_bucket("time_stamp")} <> window_start) AS moved_in
    FROM (SELECT *, {sql.KNOWN_USER_AND_LOCATION} AND time_stamp IS NOT NULL AS kept FROM {sql.BY_ARRIVAL})
    GROUP BY 1
), sent AS (
    SELECT window_start, count(*) AS stamp_visits,
           count(*) FILTER ({sql.time_bucket("arrived_at")} <> window_start) AS moved_out
    FROM {sql.BY_SEND_TIME} GROUP BY 1
)
SELECT window_start, coalesce(arrival_visits, 0) AS arrival_visits,
       coalesce(stamp_visits, 0) AS stamp_visits, coalesce(filtered, 0) AS filtered,
       coalesce(moved_in, 0) AS moved_in, coalesce(moved_out, 0) AS moved_out
FROM arriving FULL JOIN sent USING (window_start)
"""


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and groups that would be dropped as late for each candidate allowed delay."""
    return timing.losses_by_delay(read_checkins(spark, data_dir))


LATENESS_PROFILE_SQL = f"""
WITH delays AS (SELECT unnest([0, 10, 30, 60, 300, 1800]) AS delay_seconds), judged AS (
    SELECT delay_seconds, window_start, location_id, count(*) AS visits,
           count(*) FILTER (arrived_at >= window_end + to_seconds(delay_seconds)) AS late
    FROM (SELECT *, unnest([0, 10, 30, 60, 300, 1800]) AS delay_seconds FROM {sql.BY_SEND_TIME})
    GROUP BY ALL
)
SELECT delay_seconds, coalesce(sum(late), 0)::BIGINT AS late_rows,
       coalesce(sum(late) / sum(visits), 0) AS late_share,
       count(*) FILTER (late > 0) AS affected_groups, count(*) FILTER (late = visits) AS lost_groups
FROM delays LEFT JOIN judged USING (delay_seconds) GROUP BY ALL
"""


def feed_throughput_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message count, delivery lag and preceding empty windows per send-time window."""
    return timing.throughput(read_checkins(spark, data_dir))


FEED_THROUGHPUT_SERIES_SQL = f"""
WITH lags AS (
    SELECT {sql.time_bucket("time_stamp")} AS window_start, count(*) AS messages,
           list_sort(list(epoch_us(arrived_at) - epoch_us(time_stamp))) AS sorted
    FROM {sql.CHECKINS} WHERE time_stamp IS NOT NULL GROUP BY 1
)
SELECT window_start, messages, sorted[(messages + 1) // 2] AS median_lag_us,
       sorted[(99 * messages + 99) // 100] AS p99_lag_us, sorted[messages] AS max_lag_us,
       date_diff('second', lag(window_start) OVER (ORDER BY window_start), window_start) // 10 - 1
           AS empty_windows_before
FROM lags
"""
