"""Short-term forecasts of daily visits per location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.checkins import has_known_location, has
from footfall.functions.clock import utc_date
from footfall.workspace import pin

_WEEK = 7
# Visit count at which a location's weekly seasonality has the same weight as the global prior.
_PRIOR_VISITS = 20.0


def forecast_visits(
    checkins: DataFrame,
    start_date: date,
    days: int = _WEEK,
    half_life_days: float = 42.0,
) -> DataFrame:
    """Forecast daily `predicted_visits` from `start_date` for every location seen before it.

    The forecast is the location's exponentially weighted daily rate times a day-of-week factor.
    It targets the typical count rather than the mean, which is inflated by occasional spikes.
    Check-ins on or after `start_date` are excluded from training and reported as `actual_visits`.
    """
    day = F.col("day")
    days_ahead = F.datediff(utc_date("check_in_time"), F.lit(start_date))
    valid_checkins = checkins.filter(has("check_in_time") & has_known_location())
    daily_counts = pin(
        valid_checkins.groupBy("location_id", days_ahead.alias("day")).count()
    )

    decay = F.when(day < 0, F.pow(2.0, day / half_life_days))
    weighted_count = decay * F.col("count")
    weekday_sums = [
        F.coalesce(
            F.sum(F.when(F.pmod(day, _WEEK) == weekday, weighted_count)), F.lit(0.0)
        )
        for weekday in range(_WEEK)
    ]
    daily_totals = daily_counts.groupBy("day").agg(F.sum("count").alias("count"))
    effective_days, *global_sums = daily_totals.agg(F.sum(decay), *weekday_sums).first()
    prior_shares = F.lit(
        [(visits + 1) / (sum(global_sums) + _WEEK) for visits in global_sums]
    )

    actuals = [
        F.sum(F.when(day == offset, F.col("count")).otherwise(0))
        for offset in range(days)
    ]
    location_stats = daily_counts.groupBy("location_id").agg(
        F.min(day).alias("first_seen"),
        F.array(*weekday_sums).alias("by_weekday"),
        F.sum(weighted_count).alias("faded_visits"),
        F.array(*actuals).alias("actual"),
    )
    weekday = day % _WEEK
    visits = F.col("faded_visits")
    weekday_visits = F.get("by_weekday", weekday) + _PRIOR_VISITS * F.get(
        prior_shares, weekday
    )
    rate = (
        visits
        / (effective_days or 1.0)
        * _WEEK
        * weekday_visits
        / (visits + _PRIOR_VISITS)
    )
    # Second-order approximation of exp(E[ln(1 + N)]) - 1 for a Poisson count N.
    prediction = F.expm1(F.log1p(rate) - rate / (2 * (1 + rate) ** 2))
    return (
        location_stats.filter(F.col("first_seen") < 0)
        .select("*", F.posexplode("actual").alias("day", "actual_visits"))
        .select(
            "location_id",
            F.date_add(F.lit(start_date), day).alias("visit_date"),
            "actual_visits",
            prediction.alias("predicted_visits"),
        )
    )
