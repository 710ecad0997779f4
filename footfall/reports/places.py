"""Geospatial check-in reports: heatmaps, hotspots and location matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.checkins import has_known_location, has_valid_position
from footfall.functions.geo import grid_index
from footfall.operators.grid import label_areas
from footfall.operators.nearest import POSITION_COLUMNS, nearest_sites
from footfall.operators.quantiles import exact_percentiles
from footfall.operators.skew import look_up
from footfall.workspace import pin

ZOOM_LEVELS = (1, 10, 100)


def _cell_indexes(cells_per_degree: int) -> list[Column]:
    return [
        grid_index("latitude", cells_per_degree).alias("cell_y"),
        grid_index("longitude", cells_per_degree).alias("cell_x"),
    ]


def heatmap(checkins: DataFrame, levels: Sequence[int] = ZOOM_LEVELS) -> DataFrame:
    """Compute visits, exact user counts and mean dwell per cell and level (cells per degree)."""
    cells = [
        F.struct(F.lit(level).alias("cells_per_degree"), *_cell_indexes(level))
        for level in levels
    ]
    return (
        checkins.filter(has_valid_position())
        .select("user_id", "time_spent", F.inline(F.array(*cells)))
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            F.count("*").alias("num_visits"),
            F.count_distinct("user_id").alias("distinct_users"),
            F.avg("time_spent").alias("avg_time_spent"),
        )
    )


def hotspots(
    checkins: DataFrame, cells_per_degree: int = 100, min_visits: int = 5
) -> DataFrame:
    """Return grid cells with at least `min_visits` visits, labelled by connected component."""
    dense_cells = (
        checkins.filter(has_valid_position())
        .groupBy(*_cell_indexes(cells_per_degree))
        .agg(F.count("*").alias("num_visits"))
        .filter(F.col("num_visits") >= min_visits)
    )
    return label_areas(dense_cells, "num_visits").withColumnRenamed(
        "area_weight", "area_visits"
    )


def location_positions(checkins: DataFrame) -> DataFrame:
    """Return each known location's median coordinates, which are robust to outliers."""
    known = checkins.filter(has_valid_position() & has_known_location())
    positions = known.select("checkin_id", "location_id", *POSITION_COLUMNS).distinct()
    axes = F.posexplode(F.array(*POSITION_COLUMNS)).alias("axis", "degrees")
    coordinates = positions.select("location_id", axes)
    medians = exact_percentiles(
        coordinates, ["location_id", "axis"], "degrees", {"median": 50}
    )
    return medians.groupBy("location_id").agg(
        *[
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(name)
            for axis, name in enumerate(POSITION_COLUMNS)
        ]
    )


def match_unknown_locations(checkins: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """Match check-ins with a valid position but no known location to the nearest known location.

    The match is null if no location lies within `radius_m`.
    """
    unknown = checkins.filter(has_valid_position() & ~has_known_location())
    unknown = unknown.select("checkin_id", *POSITION_COLUMNS)
    sites = location_positions(checkins).withColumnRenamed("location_id", "site")
    matches = pin(nearest_sites(unknown, sites, radius_m))
    return look_up(unknown.distinct(), matches, POSITION_COLUMNS, like=unknown).select(
        "checkin_id",
        F.col("site").alias("matched_location"),
        F.round("distance_m").cast("int").alias("distance_m"),
    )
