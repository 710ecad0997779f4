"""Exact nearest-neighbour search within a radius, avoiding all-pairs comparison in dense areas.

Positions are converted to 3D Cartesian points, so the poles and the date line need no special
handling. Space is partitioned into cubes twice the radius wide, eight of which cover a position's
search radius. Sparse cubes are searched directly. Dense cubes are subdivided, and a position keeps
only the subcubes whose sites' bounding box could contain its nearest site. This repeats until no
cube is dense.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.geo import EARTH_RADIUS_M, haversine_distance_m, unit_vector
from footfall.operators.skew import look_up
from footfall.workspace import pin

POSITION_COLUMNS = ["latitude", "longitude"]
SITES_PER_CUBE = 32

_AXES = "xyz"
_CUBE_KEYS = [f"cube_{axis}" for axis in _AXES]
_SUBDIVISIONS_PER_EDGE = 4
_TOLERANCE_M = 1e-6


def nearest_sites(
    positions: DataFrame,
    sites: DataFrame,
    radius_m: float,
    sites_per_cube: int = SITES_PER_CUBE,
) -> DataFrame:
    """Return the nearest `site` within `radius_m` and its `distance_m` for each distinct position.

    Both inputs need `latitude` and `longitude`. Positions with no site in range are omitted, and
    ties go to the smallest `site`.
    """
    search_radius_m = radius_m + _TOLERANCE_M
    edge_m = 2 * search_radius_m
    sites = pin(
        _with_cartesian_coordinates(
            sites.groupBy(*POSITION_COLUMNS).agg(F.min("site").alias("site"))
        )
    )
    points = _with_cartesian_coordinates(positions.select(*POSITION_COLUMNS).distinct())
    searches = points.select(
        "*", F.inline(_neighbouring_cubes(search_radius_m, edge_m))
    )

    candidates = []
    while True:
        indexed_sites = sites.withColumns(_cube_indexes(edge_m))
        dense_cubes = (
            indexed_sites.groupBy(*_CUBE_KEYS)
            .count()
            .filter(F.col("count") > sites_per_cube)
        )
        if edge_m < _TOLERANCE_M or dense_cubes.isEmpty():
            candidates.append(_measure(searches, indexed_sites))
            break
        dense_cubes = pin(dense_cubes)
        candidates.append(
            _measure(
                searches, look_up(indexed_sites, dense_cubes, _CUBE_KEYS, "left_anti")
            )
        )
        sites = pin(look_up(indexed_sites, dense_cubes, _CUBE_KEYS, "left_semi"))
        edge_m /= _SUBDIVISIONS_PER_EDGE
        searches = pin(_refine_searches(searches, sites, edge_m, search_radius_m))

    within_radius = reduce(DataFrame.unionByName, candidates).filter(
        F.col("distance_m") <= radius_m
    )
    nearest = within_radius.groupBy(*POSITION_COLUMNS).agg(
        F.min(F.struct("distance_m", "site")).alias("best")
    )
    return nearest.select(*POSITION_COLUMNS, "best.site", "best.distance_m")


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    vector = unit_vector(F.col("latitude"), F.col("longitude"))
    return df.withColumns({axis: EARTH_RADIUS_M * vector[axis] for axis in _AXES})


def _cube_indexes(edge_m: float) -> dict[str, Column]:
    return {
        name: F.floor(F.col(axis) / edge_m) for name, axis in zip(_CUBE_KEYS, _AXES)
    }


def _neighbouring_cubes(search_radius_m: float, edge_m: float) -> Column:
    min_indexes = [F.floor((F.col(axis) - search_radius_m) / edge_m) for axis in _AXES]
    return F.array(
        *[
            F.struct(
                *[
                    (index + offset).alias(name)
                    for index, offset, name in zip(min_indexes, offsets, _CUBE_KEYS)
                ]
            )
            for offsets in product((0, 1), repeat=len(_AXES))
        ]
    )


def _measure(searches: DataFrame, indexed_sites: DataFrame) -> DataFrame:
    """Compute the distance from each query position to every site in its candidate cubes."""
    renames = {name: f"site_{name}" for name in POSITION_COLUMNS}
    sites = indexed_sites.select(
        *_CUBE_KEYS, "site", *POSITION_COLUMNS
    ).withColumnsRenamed(renames)
    distance = haversine_distance_m(*map(F.col, [*POSITION_COLUMNS, *renames.values()]))
    pairs = look_up(searches, sites, _CUBE_KEYS, "inner")
    return pairs.select(*POSITION_COLUMNS, "site", distance.alias("distance_m"))


def _refine_searches(
    searches: DataFrame, indexed_sites: DataFrame, edge_m: float, search_radius_m: float
) -> DataFrame:
    """Narrow searches from dense cubes to the subcubes that could contain the nearest site."""
    subcube_keys = {name: f"inner_{name}" for name in _CUBE_KEYS}
    subcube_indexes = [
        index.alias(subcube_keys[name]) for name, index in _cube_indexes(edge_m).items()
    ]
    bounding_boxes = indexed_sites.groupBy(*_CUBE_KEYS, *subcube_indexes).agg(
        *[F.min(axis).alias(f"min_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"max_{axis}") for axis in _AXES],
    )
    axis_gaps = [
        (F.col(f"min_{a}") - F.col(a), F.col(a) - F.col(f"max_{a}")) for a in _AXES
    ]
    min_distance = F.sqrt(
        sum(F.greatest(below, above, F.lit(0.0)) ** 2 for below, above in axis_gaps)
    )
    max_distance = F.sqrt(sum(F.least(below, above) ** 2 for below, above in axis_gaps))
    upper_bound = (
        F.min(max_distance).over(Window.partitionBy(*POSITION_COLUMNS)) + _TOLERANCE_M
    )
    return (
        look_up(searches, pin(bounding_boxes), _CUBE_KEYS, "inner")
        .filter(min_distance <= search_radius_m)
        .withColumn("promising", min_distance <= upper_bound)
        .filter("promising")
        .select(
            *POSITION_COLUMNS,
            *_AXES,
            *[F.col(subcube_keys[name]).alias(name) for name in _CUBE_KEYS],
        )
    )
