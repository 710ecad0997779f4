"""Location and user activity reports by calendar period, based on check-in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.checkins import (
    has_known_location,
    has,
    has_plausible_dwell,
    has_unset_clock,
    has_required_fields,
)
from footfall.functions.clock import (
    MINUTE,
    add_seconds,
    utc_date,
    utc_hour,
    utc_weekday,
)
from footfall.operators.ordered import with_range_buckets
from footfall.operators.ranking import stable_max_by, top_per_group
from footfall.reports.partials import dwell_partials, mean_of_partials, merge_partials


def daily_visitors(checkins: DataFrame) -> DataFrame:
    """Compute visits, dwell statistics, and new and returning users per date and location."""
    user_days = (
        checkins.filter(has_required_fields("check_in_time"))
        .groupBy(
            "location_id", "user_id", utc_date("check_in_time").alias("visit_date")
        )
        .agg(*dwell_partials())
    )
    first_date = F.min("visit_date").over(Window.partitionBy("location_id", "user_id"))
    return (
        user_days.withColumn("is_new", F.col("visit_date") == first_date)
        .groupBy("visit_date", "location_id")
        .agg(
            *merge_partials(),
            F.count("*").alias("distinct_users"),
            F.count_if("is_new").alias("new_users"),
        )
        .select(
            "visit_date",
            "location_id",
            F.col("visits").alias("num_visits"),
            "distinct_users",
            "new_users",
            (F.col("distinct_users") - F.col("new_users")).alias("returning_users"),
            mean_of_partials().alias("avg_time_spent"),
            "min_time_spent",
            "max_time_spent",
        )
    )


def busy_hours(checkins: DataFrame) -> DataFrame:
    """Compute each location's visit count and share by weekday and hour, flagging one peak hour."""
    hourly_visits = (
        checkins.filter(has_required_fields("check_in_time"))
        .groupBy(
            "location_id",
            utc_weekday("check_in_time").alias("weekday"),
            utc_hour("check_in_time").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("num_visits"))
    )
    # Each window partition has at most 168 rows, one per hour of the week.
    rank_window = Window.partitionBy("location_id").orderBy(
        F.desc("num_visits"), "weekday", "hour_of_day"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return hourly_visits.withColumns(
        {
            "visit_share": F.col("num_visits") / F.sum("num_visits").over(total_window),
            "is_peak": F.row_number().over(rank_window) == 1,
        }
    )


def top_visitors(checkins: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each location's most frequent visitors with their total dwell time and visit share."""
    valid_checkins = checkins.filter(has_required_fields())
    visitor_totals = valid_checkins.groupBy("location_id", "user_id").agg(
        F.count("*").alias("num_visits"), F.sum("time_spent").alias("total_time_spent")
    )
    top_users = top_per_group(
        visitor_totals, ["location_id"], [F.desc("num_visits"), "user_id"], top_n
    )
    return top_users.join(
        valid_checkins.groupBy("location_id").count(), "location_id"
    ).select(
        *top_users.columns, (F.col("num_visits") / F.col("count")).alias("visit_share")
    )


def user_profiles(checkins: DataFrame) -> DataFrame:
    """Summarize visits, locations, active days, mean dwell time and favourite location per user."""
    valid_checkins = checkins.filter(has_required_fields())
    user_location_stats = valid_checkins.groupBy("user_id", "location_id").agg(
        *dwell_partials(),
        F.min("check_in_time").alias("first_check_in"),
        F.max("check_in_time").alias("last_check_in"),
    )
    user_stats = user_location_stats.groupBy("user_id").agg(
        *merge_partials(),
        F.count("*").alias("distinct_locations"),
        F.min("first_check_in").alias("first_check_in"),
        F.max("last_check_in").alias("last_check_in"),
        stable_max_by("location_id", "visits").alias("favourite_location"),
        F.max("visits").alias("favourite_visits"),
    )
    active_days = valid_checkins.groupBy("user_id").agg(
        F.count_distinct(utc_date("check_in_time")).alias("active_days")
    )
    return user_stats.join(active_days, "user_id").select(
        "user_id",
        F.col("visits").alias("num_visits"),
        "distinct_locations",
        "active_days",
        "first_check_in",
        "last_check_in",
        mean_of_partials().alias("avg_time_spent"),
        "favourite_location",
        "favourite_visits",
    )


def weekly_trending_locations(checkins: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each week's top locations by week-over-week gain in distinct users."""
    weekly_users = (
        checkins.filter(has_required_fields("check_in_time"))
        .groupBy(
            F.trunc(utc_date("check_in_time"), "week").alias("week_start"),
            "location_id",
        )
        .agg(F.count_distinct("user_id").alias("distinct_users"))
    )
    previous_week_window = (
        Window.partitionBy("location_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    gains = weekly_users.withColumn(
        "previous_users",
        F.coalesce(F.sum("distinct_users").over(previous_week_window), F.lit(0)),
    ).withColumn("gain", F.col("distinct_users") - F.col("previous_users"))
    positive_gains = gains.filter(F.col("gain") > 0)
    return top_per_group(
        positive_gains, ["week_start"], [F.desc("gain"), "location_id"], top_n
    )


def retention(checkins: DataFrame) -> DataFrame:
    """Compute weekly cohort retention: users active `weeks_later` weeks after their first week.

    Check-ins from devices with an unset clock are excluded.
    """
    week = F.trunc(utc_date("check_in_time"), "week").alias("week")
    valid_checkins = checkins.filter(
        has_required_fields("check_in_time") & ~has_unset_clock()
    )
    user_weeks = valid_checkins.select("user_id", week).distinct()
    # The partitions of both windows have at most one row per week.
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    cohort_size = F.max("users").over(Window.partitionBy("cohort_week"))
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("users"))
        .withColumn("retained_share", F.col("users") / cohort_size)
    )


def peak_occupancy(checkins: DataFrame) -> DataFrame:
    """Return each location's peak number of concurrent visits and when it was first reached.

    A visit lasts `time_spent` minutes; one that ends as another starts does not overlap it.
    """
    valid_checkins = checkins.filter(
        has("check_in_time") & has_known_location() & has_plausible_dwell()
    )
    visits = valid_checkins.select(
        "checkin_id", "location_id", "check_in_time", "time_spent"
    )
    order_by = ["instant", "change", "checkin_id"]
    events = _arrival_departure_events(visits.distinct())
    events = with_range_buckets(
        events, ["location_id"], order_by, like=_arrival_departure_events(visits)
    )

    # Start the running sum at zero in each range bucket, then aggregate the bucket to one row.
    running_window = Window.partitionBy("location_id", "piece").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bucket_stats = (
        events.withColumn("rise", F.sum("change").over(running_window))
        .groupBy("location_id", "piece")
        .agg(
            F.count_if(F.col("change") > 0).alias("visits"),
            F.sum("change").alias("change"),
            F.max("rise").alias("highest_rise"),
            stable_max_by("instant", "rise").alias("instant"),
        )
    )
    location_window = Window.partitionBy("location_id").orderBy("piece")
    starting_occupancy = F.sum("change").over(location_window) - F.col("change")
    return (
        bucket_stats.withColumn("present", starting_occupancy + F.col("highest_rise"))
        .groupBy("location_id")
        .agg(
            F.sum("visits").alias("visits"),
            F.max("present").alias("peak_occupancy"),
            stable_max_by("instant", "present").alias("peak_at"),
        )
    )


def _arrival_departure_events(visits: DataFrame) -> DataFrame:
    departure_time = add_seconds("check_in_time", F.col("time_spent") * MINUTE)
    arrival = F.struct(
        F.col("check_in_time").alias("instant"), F.lit(1).alias("change")
    )
    departure = F.struct(departure_time.alias("instant"), F.lit(-1).alias("change"))
    return visits.select(
        "location_id", F.inline(F.array(arrival, departure)), "checkin_id"
    )
