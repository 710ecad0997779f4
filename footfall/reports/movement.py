"""User movement reports: transitions between consecutive check-ins and travel range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.checkins import has_known_location, has, has_valid_position
from footfall.functions.clock import DAY, HOUR, MICROS_PER_SECOND, micros_between
from footfall.functions.geo import EARTH_RADIUS_M, haversine_distance_m, unit_vector
from footfall.operators.graph import page_rank
from footfall.operators.ordered import with_previous
from footfall.operators.skew import look_up
from footfall.workspace import pin

_CHECKIN_ORDER = ["check_in_time", "checkin_id"]


def consecutive_checkins(checkins: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate check-ins and add `previous` and `gap_seconds` (null for each user's first)."""
    df = checkins.filter(has("user_id", "check_in_time")).select(
        "user_id", *_CHECKIN_ORDER, *columns
    )
    gap = micros_between("previous.check_in_time", "check_in_time") / MICROS_PER_SECOND
    return with_previous(df, ["user_id"], _CHECKIN_ORDER).withColumn("gap_seconds", gap)


def moves(checkins: DataFrame, max_gap_seconds: int = DAY) -> DataFrame:
    """Return each user's moves between different known locations within `max_gap_seconds`."""
    transitions = consecutive_checkins(
        checkins.filter(has_known_location()), ["location_id"]
    ).select(
        "user_id",
        F.col("previous.location_id").alias("from_location"),
        F.col("location_id").alias("to_location"),
        "gap_seconds",
    )
    location_changed = F.col("from_location") != F.col("to_location")
    return transitions.filter(
        location_changed & (F.col("gap_seconds") <= max_gap_seconds)
    )


def flows(checkins: DataFrame) -> DataFrame:
    """Compute moves, distinct users, mean gap and share of the origin's moves per location pair."""
    pairs = pin(
        moves(checkins)
        .groupBy("from_location", "to_location")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("user_id").alias("distinct_users"),
            F.avg("gap_seconds").alias("avg_gap_seconds"),
        )
    )
    origin_totals = pin(
        pairs.groupBy("from_location").agg(F.sum("moves").alias("moves_out"))
    )
    share = (F.col("moves") / F.col("moves_out")).alias("move_share")
    return look_up(pairs, origin_totals, ["from_location"]).select(
        *pairs.columns, share
    )


def flow_centrality(checkins: DataFrame) -> DataFrame:
    """Compute each location's PageRank and inbound move count in the movement graph."""
    edges = moves(checkins).groupBy("from_location", "to_location").count()
    ranked = page_rank(edges.toDF("source", "target", "weight"))
    return ranked.toDF("location_id", "score", "moves_in")


def implausible_jumps(
    checkins: DataFrame, min_distance_km: float = 50.0, max_speed_kmh: float = 1000.0
) -> DataFrame:
    """Find jumps from a user's previous check-in above both the distance and speed thresholds."""
    transitions = consecutive_checkins(
        checkins.filter(has_valid_position()), ["latitude", "longitude"]
    )
    coordinates = map(
        F.col, ["previous.latitude", "previous.longitude", "latitude", "longitude"]
    )
    jumps = transitions.select(
        "checkin_id",
        "user_id",
        F.col("previous.checkin_id").alias("previous_checkin_id"),
        (haversine_distance_m(*coordinates) / 1000).alias("distance_km"),
        "gap_seconds",
    )
    threshold_km = F.greatest(
        F.lit(min_distance_km), max_speed_kmh * F.col("gap_seconds") / HOUR
    )
    return jumps.filter(F.col("distance_km") > threshold_km)


def travel_ranges(checkins: DataFrame) -> DataFrame:
    """Compute the centroid and radius of gyration (`gyration_km`) of each user's valid positions.

    The radius is the root mean square Euclidean distance from the 3D centroid. It distinguishes
    locals from travellers and needs no special handling at the poles or the antimeridian.
    """
    components = unit_vector(F.col("latitude"), F.col("longitude"))
    x, y, z = map(F.avg, components)
    positions = checkins.filter(has("user_id") & has_valid_position()).withColumns(
        components
    )
    return positions.groupBy("user_id").agg(
        F.count("*").alias("num_visits"),
        F.degrees(F.atan2(z, F.hypot(x, y))).alias("centre_latitude"),
        F.degrees(F.atan2(y, x)).alias("centre_longitude"),
        (F.sqrt(sum(map(F.var_pop, components))) * EARTH_RADIUS_M / 1000).alias(
            "gyration_km"
        ),
    )
