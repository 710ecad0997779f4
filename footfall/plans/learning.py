"""Statistical and machine learning models run on the check-ins table.

Predictive models train on visits before `CUTOFF`; later visits are held out for evaluation.
"""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.checkins import has
from footfall.models import (
    communities,
    dwell,
    forecast,
    next_location,
    recommend,
    regions,
)
from footfall.sources.tables import read_checkins
from footfall.workspace import pin

CUTOFF = date(2024, 2, 12)


def _is_before_cutoff(cutoff: date) -> Column:
    return F.col("check_in_time") < datetime.combine(cutoff, time(), timezone.utc)


def dwell_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 50th, 90th and 99th percentiles of dwell time per known location."""
    return dwell.dwell_quantiles(read_checkins(spark, data_dir))


def cluster_checkin_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster check-ins into eight geographic regions, and return their centroids and sizes."""
    return regions.learn_regions(read_checkins(spark, data_dir))


def visitor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user and known location to a community, and count its intra-community visits."""
    return communities.find_communities(read_checkins(spark, data_dir))


def predict_dwell_time(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual dwell times for check-ins on or after the cutoff."""
    checkins = read_checkins(spark, data_dir)
    model = dwell.DwellModel.fit(checkins.filter(_is_before_cutoff(cutoff)))
    return model.predict(checkins.filter(~_is_before_cutoff(cutoff)))


def predict_next_location(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual next locations for transitions on or after the cutoff."""
    transitions = pin(next_location.build_transitions(read_checkins(spark, data_dir)))
    model = next_location.NextLocationModel.fit(
        transitions.filter(_is_before_cutoff(cutoff))
    )
    return model.predict(
        transitions.filter(~_is_before_cutoff(cutoff) & has("previous_location"))
    ).select(
        "checkin_id",
        "user_id",
        "previous_location",
        F.col("location_id").alias("actual_location"),
        "predicted_location",
    )


def recommend_locations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five locations per user, excluding those they visited before the cutoff."""
    return recommend.recommend(
        read_checkins(spark, data_dir).filter(_is_before_cutoff(cutoff))
    )


def forecast_location_visits(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual daily visits per location for the week starting at the cutoff."""
    return forecast.forecast_visits(read_checkins(spark, data_dir), cutoff)
