"""Data quality checks to run on the check-ins table before relying on its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql
from footfall.reports import quality
from footfall.sources.tables import read_checkins


def checkin_defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins with missing or invalid values by arrival hour and defect type."""
    return quality.profile_defects(read_checkins(spark, data_dir))


CHECKIN_DEFECT_PROFILE_SQL = f"""
WITH hours AS (
    SELECT date_trunc('hour', arrived_at) AS period_start, count(*) AS arrivals,
           count(*) - count(user_id) AS no_user,
           count(*) - count(*) FILTER ({sql.KNOWN_LOCATION}) AS unknown_location,
           count(*) - count(*) FILTER ({sql.VALID_POSITION}) AS no_position,
           count(*) - count(time_spent) AS no_dwell,
           count(*) FILTER (time_spent NOT BETWEEN 1 AND 1440) AS implausible_dwell,
           count(*) - count(check_in_time) AS no_check_in_time,
           count(*) FILTER (check_in_time < '1970-01-02') AS device_clock_unset,
           count(*) - count(time_stamp) AS no_time_stamp,
           count(*) FILTER (arrived_at < time_stamp) AS arrived_before_sent
    FROM {sql.CHECKINS} GROUP BY 1
)
SELECT period_start, defect, found AS checkins, found / arrivals AS share
FROM (UNPIVOT hours ON COLUMNS(* EXCLUDE (period_start, arrivals)) INTO NAME defect VALUE found)
"""


def location_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely spelling variants of a more frequent location ID, which split its visit count."""
    return quality.find_id_variants(read_checkins(spark, data_dir))


LOCATION_ID_VARIANTS_SQL = """
SELECT location_id, count(*) AS num_visits, first(location_id) OVER spellings AS usual_id,
       max(count(*)) OVER spellings AS usual_visits
FROM checkins WHERE location_id IS NOT NULL GROUP BY location_id
WINDOW spellings AS (PARTITION BY lower(nfc_normalize(trim(location_id, ' ')))
                     ORDER BY count(*) DESC, location_id)
QUALIFY location_id <> usual_id
"""


def dwell_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find check-ins whose dwell time is a high or low outlier for their location."""
    return quality.find_dwell_outliers(read_checkins(spark, data_dir))


DWELL_OUTLIERS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT checkin_id, location_id, time_spent,
           CASE WHEN time_spent BETWEEN 1 AND 1440 THEN time_spent END AS plausible
    FROM checkins WHERE {sql.KNOWN_LOCATION} AND time_spent IS NOT NULL
), judged AS (
    SELECT *, CASE WHEN count(plausible) OVER place >= 20
                   THEN quantile_disc(plausible, [0.25, 0.75]) OVER place
                   ELSE quantile_disc(plausible, [0.25, 0.75]) OVER () END AS quartiles
    FROM visits WINDOW place AS (PARTITION BY location_id)
)
SELECT checkin_id, location_id, time_spent,
       quartiles[1] AS lower_quartile, quartiles[2] AS upper_quartile
FROM (SELECT *, greatest(quartiles[2] / quartiles[1], 1.5) AS spread FROM judged)
WHERE time_spent > upper_quartile * spread * spread OR time_spent * spread * spread < lower_quartile
   OR lower_quartile IS NULL
"""


def distinct_users_error(
    spark: SparkSession, data_dir: str, relative_error: float = 0.05
) -> DataFrame:
    """Compare approximate and exact distinct user counts per window and location, by group size."""
    return quality.distinct_count_errors(
        read_checkins(spark, data_dir), relative_error=relative_error
    )
