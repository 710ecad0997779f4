"""Visit patterns, user profiles, movement between locations and geospatial reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql
from footfall.reports import activity, affinity, movement, places
from footfall.sources.tables import read_checkins


def location_busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by location, weekday and hour, and flag each location's peak hour."""
    return activity.busy_hours(read_checkins(spark, data_dir))


LOCATION_BUSY_HOURS_SQL = f"""
SELECT location_id, isodow(check_in_time)::INTEGER AS weekday,
       hour(check_in_time)::INTEGER AS hour_of_day, count(*) AS num_visits,
       count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS visit_share,
       row_number() OVER (PARTITION BY location_id ORDER BY count(*) DESC, weekday, hour_of_day) = 1
           AS is_peak
FROM {sql.BY_VISIT_DATE} GROUP BY 1, 2, 3
"""


def top_users_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by visit count for each location."""
    return activity.top_visitors(read_checkins(spark, data_dir))


TOP_USERS_PER_LOCATION_SQL = f"""
SELECT location_id,
       row_number() OVER (PARTITION BY location_id ORDER BY count(*) DESC, user_id)::INTEGER
           AS top_rank,
       user_id, count(*) AS num_visits, sum(time_spent)::BIGINT AS total_time_spent,
       count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS visit_share
FROM checkins WHERE {sql.KNOWN_USER_AND_LOCATION} GROUP BY location_id, user_id QUALIFY top_rank <= 5
"""


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise visits, locations, active days, mean dwell time and favourite location per user."""
    return activity.user_profiles(read_checkins(spark, data_dir))


USER_ACTIVITY_PROFILE_SQL = f"""
SELECT user_id, count(*) AS num_visits, count(DISTINCT location_id) AS distinct_locations,
       count(DISTINCT check_in_time::DATE) AS active_days, min(check_in_time) AS first_check_in,
       max(check_in_time) AS last_check_in, avg(time_spent) AS avg_time_spent,
       first(location_id ORDER BY visits_here DESC, location_id) AS favourite_location,
       max(visits_here) AS favourite_visits
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, location_id) AS visits_here
      FROM {sql.CHECKINS} WHERE {sql.KNOWN_USER_AND_LOCATION})
GROUP BY ALL
"""


def trending_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top five locations by week-over-week gain in distinct users."""
    return activity.weekly_trending_locations(read_checkins(spark, data_dir))


TRENDING_LOCATIONS_SQL = f"""
WITH weeks AS (
    SELECT date_trunc('week', visit_date)::DATE AS week_start, location_id,
           count(DISTINCT user_id) AS users
    FROM {sql.BY_VISIT_DATE} GROUP BY ALL
), gains AS (
    SELECT this.week_start, this.location_id, this.users AS distinct_users,
           coalesce(earlier.users, 0) AS previous_users, distinct_users - previous_users AS gain
    FROM weeks this LEFT JOIN weeks earlier
        ON earlier.location_id = this.location_id AND earlier.week_start = this.week_start - 7
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, location_id)::INTEGER
           AS top_rank,
       location_id, distinct_users, previous_users, gain
FROM gains WHERE gain > 0 QUALIFY top_rank <= 5
"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping users by the week of their first visit."""
    return activity.retention(read_checkins(spark, data_dir))


VISITOR_RETENTION_SQL = f"""
WITH visits AS (
    SELECT user_id, visit_date,
           date_trunc('week', min(visit_date) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM {sql.BY_VISIT_DATE} WHERE visit_date > '1970-01-01'
)
SELECT cohort_week, ((visit_date - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT user_id) AS users, users / any_value(cohort_users) AS retained_share
FROM visits
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY 1)
    USING (cohort_week)
GROUP BY 1, 2
"""


def location_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of concurrent visits at each location."""
    return activity.peak_occupancy(read_checkins(spark, data_dir))


LOCATION_PEAK_OCCUPANCY_SQL = f"""
WITH visits AS (
    SELECT DISTINCT checkin_id, location_id, check_in_time, time_spent FROM {sql.CHECKINS}
    WHERE {sql.KNOWN_LOCATION} AND check_in_time IS NOT NULL AND time_spent BETWEEN 1 AND 1440
), changes AS (
    SELECT location_id, unnest([check_in_time, check_in_time + to_minutes(time_spent)]) AS instant,
           unnest([1, -1]) AS change
    FROM visits
)
SELECT location_id, count(*) // 2 AS visits, max(present)::BIGINT AS peak_occupancy,
       first(instant ORDER BY present DESC, instant) AS peak_at
FROM (SELECT *, sum(change) OVER (PARTITION BY location_id ORDER BY instant) AS present
      FROM changes)
GROUP BY ALL
"""


def geo_grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, users and mean dwell time per grid cell at 1, 0.1 and 0.01 degrees."""
    return places.heatmap(read_checkins(spark, data_dir))


GEO_GRID_HEATMAP_SQL = f"""
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INTEGER AS cell_y,
       floor(longitude * cells_per_degree)::INTEGER AS cell_x, count(*) AS num_visits,
       count(DISTINCT user_id) AS distinct_users, avg(time_spent) AS avg_time_spent
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM checkins WHERE {sql.VALID_POSITION})
GROUP BY ALL
"""


def location_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transitions between locations that a user visits consecutively within 24 hours."""
    return movement.flows(read_checkins(spark, data_dir))


LOCATION_TRANSITIONS_SQL = f"""
WITH steps AS (
    SELECT user_id, lag(location_id) OVER trail AS from_location, location_id AS to_location,
           date_diff('microsecond', lag(check_in_time) OVER trail, check_in_time) / 1e6 AS gap
    FROM (SELECT DISTINCT checkin_id, user_id, check_in_time, location_id FROM {sql.BY_VISIT_DATE})
    WINDOW trail AS (PARTITION BY user_id ORDER BY check_in_time, checkin_id)
)
SELECT from_location, to_location, count(*) AS moves, count(DISTINCT user_id) AS distinct_users,
       avg(gap) AS avg_gap_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY from_location) AS move_share
FROM steps WHERE from_location <> to_location AND gap <= 86400 GROUP BY 1, 2
"""


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find check-ins that imply an impossible travel speed since the user's previous check-in."""
    return movement.implausible_jumps(read_checkins(spark, data_dir))


IMPOSSIBLE_TRAVEL_SQL = f"""
WITH steps AS (
    SELECT *, lag(fixes) OVER (PARTITION BY user_id ORDER BY check_in_time, checkin_id) AS earlier
    FROM (SELECT DISTINCT checkin_id, user_id, check_in_time, latitude, longitude
          FROM {sql.CHECKINS}
          WHERE user_id IS NOT NULL AND check_in_time IS NOT NULL AND {sql.VALID_POSITION}) fixes
)
SELECT checkin_id, user_id, earlier.checkin_id AS previous_checkin_id,
       {sql.distance_m("earlier.latitude", "earlier.longitude", "latitude", "longitude")} / 1000
           AS distance_km,
       date_diff('microsecond', earlier.check_in_time, check_in_time) / 1e6 AS gap_seconds
FROM steps WHERE distance_km > 50 AND distance_km > 1000 * gap_seconds / 3600
"""


def user_travel_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid and radius of gyration of each user's check-ins."""
    return movement.travel_ranges(read_checkins(spark, data_dir))


USER_TRAVEL_RANGE_SQL = f"""
SELECT user_id, count(*) AS num_visits,
       degrees(atan2(avg(z), sqrt(avg(x) ** 2 + avg(y) ** 2))) AS centre_latitude,
       degrees(atan2(avg(y), avg(x))) AS centre_longitude,
       6371 * sqrt(var_pop(x) + var_pop(y) + var_pop(z)) AS gyration_km
FROM (SELECT user_id, cos(radians(latitude)) * cos(radians(longitude)) AS x,
             cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
      FROM checkins WHERE user_id IS NOT NULL AND {sql.VALID_POSITION})
GROUP BY user_id
"""


def resolve_unknown_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match check-ins with an unknown location to the nearest known location within 200 metres."""
    return places.match_unknown_locations(read_checkins(spark, data_dir))


RESOLVE_UNKNOWN_LOCATIONS_SQL = f"""
WITH fixes AS (
    SELECT DISTINCT checkin_id, nullif(location_id, '0') AS location_id, latitude, longitude
    FROM checkins WHERE {sql.VALID_POSITION}
), sites AS (
    SELECT location_id, list_sort(list(latitude))[(count(*) + 1) // 2] AS lat,
           list_sort(list(longitude))[(count(*) + 1) // 2] AS lon
    FROM fixes WHERE location_id IS NOT NULL GROUP BY 1
), unplaced AS (
    SELECT checkin_id, latitude, longitude FROM fixes WHERE location_id IS NULL
), nearby AS (
    SELECT checkin_id, location_id,
           {sql.distance_m("latitude", "longitude", "lat", "lon")} AS metres
    FROM unplaced JOIN sites ON lat BETWEEN latitude - 0.002 AND latitude + 0.002
    WHERE metres <= 200
)
SELECT checkin_id, first(location_id ORDER BY metres, location_id) AS matched_location,
       round(min(metres))::INTEGER AS distance_m
FROM unplaced LEFT JOIN nearby USING (checkin_id) GROUP BY 1
"""


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's PageRank centrality in the graph of user transitions."""
    return movement.flow_centrality(read_checkins(spark, data_dir))


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-traffic grid cells into connected components."""
    return places.hotspots(read_checkins(spark, data_dir))


HOTSPOT_AREAS_SQL = f"""
WITH RECURSIVE busy AS (
    SELECT floor(latitude * 100)::INTEGER AS cell_y, floor(longitude * 100)::INTEGER AS cell_x,
           count(*) AS num_visits
    FROM checkins WHERE {sql.VALID_POSITION} GROUP BY ALL HAVING count(*) >= 5
), around AS (
    SELECT cell_y, cell_x, cell_y + step // 3 - 1 AS near_y, cell_x + step % 3 - 1 AS near_x
    FROM (SELECT *, unnest(range(9)) AS step FROM busy)
), reached AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] AS origin FROM busy
    UNION
    SELECT around.cell_y, around.cell_x, origin
    FROM reached JOIN around ON near_y = reached.cell_y AND near_x = reached.cell_x
    WHERE origin < [around.cell_y, around.cell_x]
)
SELECT cell_y, cell_x, num_visits, min(origin)[1] AS area_y, min(origin)[2] AS area_x,
       count(*) OVER (PARTITION BY min(origin)) AS area_cells,
       sum(num_visits) OVER (PARTITION BY min(origin))::BIGINT AS area_visits
FROM busy JOIN reached USING (cell_y, cell_x) GROUP BY 1, 2, 3
"""


def similar_locations(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return each location's `top_n` most similar locations by Jaccard similarity of visitors."""
    return affinity.most_similar_locations(read_checkins(spark, data_dir), top_n)


SIMILAR_LOCATIONS_SQL = f"""
WITH visits AS (
    SELECT location_id, user_id, count(*) OVER (PARTITION BY location_id) AS visitors
    FROM checkins WHERE {sql.KNOWN_USER_AND_LOCATION} GROUP BY 1, 2
), pairs AS (
    SELECT one.location_id, other.location_id AS similar_location, count(*) AS shared_users,
           count(*) / (one.visitors + other.visitors - count(*)) AS similarity
    FROM visits AS one JOIN visits AS other USING (user_id)
    WHERE one.location_id <> other.location_id GROUP BY 1, 2, one.visitors, other.visitors
)
SELECT location_id, row_number() OVER best_first::INTEGER AS top_rank, * EXCLUDE (location_id)
FROM pairs
WINDOW best_first AS (PARTITION BY location_id
                      ORDER BY similarity DESC, shared_users DESC, similar_location)
QUALIFY top_rank <= 5
"""


def user_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and how long each user overlapped with other users at the same location."""
    return affinity.encounters_per_user(read_checkins(spark, data_dir))


USER_ENCOUNTERS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT checkin_id, user_id, location_id, epoch_us(check_in_time) AS since,
           since + 60000000::BIGINT * time_spent AS until
    FROM checkins
    WHERE {sql.KNOWN_USER_AND_LOCATION} AND check_in_time IS NOT NULL AND time_spent BETWEEN 1 AND 1440
), company AS (
    SELECT own.user_id, count(other.user_id) AS met,
           sum(least(own.until, other.until) - greatest(own.since, other.since))
               FILTER (other.user_id IS NOT NULL) AS micros
    FROM visits AS own LEFT JOIN visits AS other
      ON own.location_id = other.location_id AND own.user_id <> other.user_id
     AND own.since < other.until AND other.since < own.until
    GROUP BY own.user_id, own.checkin_id
)
SELECT user_id, count(*) AS visits, count(*) FILTER (met = 0) AS visits_alone,
       sum(met)::BIGINT AS encounters, coalesce(sum(micros), 0) / 60000000 AS shared_minutes
FROM company GROUP BY ALL
"""
