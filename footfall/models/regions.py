"""Clustering of check-ins into geographic regions using spherical k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from footfall.functions.checkins import has_valid_position
from footfall.functions.geo import grid_index, unit_vector
from footfall.workspace import pin

_AXES = "xyz"
_NUM_INITIALIZATIONS = 16
_SEED = 7
# Positions within this squared distance on the unit sphere (about 6 mm on Earth) count as equal.
_SAME_POSITION_EPSILON = 1e-18


def learn_regions(
    checkins: DataFrame, num_regions: int = 8, tolerance: float = 1e-3
) -> DataFrame:
    """Return `num_regions` cluster centres, numbered west to east, with their check-in counts.

    Fewer are returned only if there are fewer distinct positions. Spark refines the centres over
    all positions until an iteration's relative improvement is at most `tolerance`. To avoid wasting
    iterations on a poor start, the centres are initialised from the best of several driver-side
    runs on one-degree grid cells (at most 65,341 worldwide).
    """
    counts = pin(
        checkins.filter(has_valid_position()).groupBy("latitude", "longitude").count()
    )
    positions = counts.withColumns(unit_vector(F.col("latitude"), F.col("longitude")))
    by_cell = positions.groupBy(grid_index("latitude", 1), grid_index("longitude", 1))
    cells = np.array(
        sorted(cell.sums for cell in by_cell.agg(_weighted_sums()).collect())
    )
    if not len(cells):
        return _describe(positions, np.eye(1, 3))

    centres = _initialize_centres(
        _normalize_vectors(cells[:, 1:]), cells[:, 0], num_regions
    )
    while True:
        centres, sums, inertia = _assign_clusters(positions, centres)
        if len(centres) < num_regions:
            squared_distance, *farthest_position = _find_farthest_position(
                positions, centres
            )
            if squared_distance > _SAME_POSITION_EPSILON:
                centres = np.vstack([centres, farthest_position])
                continue
        new_centres = _normalize_vectors(sums)
        improvement = np.linalg.norm(sums, axis=1) @ ((new_centres - centres) ** 2).sum(
            axis=1
        )
        if improvement <= tolerance * inertia + _SAME_POSITION_EPSILON:
            return _describe(positions, centres)
        centres = new_centres


def _weighted_sums() -> Column:
    """Aggregate positions into `sums`: the check-in count, then the weighted sum for each axis."""
    weight = F.col("count")
    return F.array(
        F.sum(weight), *[F.sum(weight * F.col(axis)) for axis in _AXES]
    ).alias("sums")


def _with_nearest_centre(positions: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's 1-based `region_no` and the squared chord distance to it, `gap`.

    Chord distance gives the same ordering as great-circle distance.
    """

    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (F.col(axis) - coordinate) ** 2 for axis, coordinate in zip(_AXES, centre)
        )

    min_distance = F.array_min("gaps")
    return positions.withColumn(
        "gaps", F.array(*map(squared_distance, centres.tolist()))
    ).withColumns(
        {
            "gap": min_distance,
            "region_no": F.array_position("gaps", min_distance).cast("int"),
        }
    )


def _assign_clusters(
    positions: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the centres and weighted vector sums of non-empty clusters, and the total inertia."""
    summaries = sorted(
        _with_nearest_centre(positions, centres)
        .groupBy("region_no")
        .agg(_weighted_sums(), F.sum(F.col("count") * F.col("gap")).alias("spread"))
        .collect()
    )
    non_empty_centres = centres[[summary.region_no - 1 for summary in summaries]]
    sums = np.array([summary.sums[1:] for summary in summaries])
    return non_empty_centres, sums, sum(summary.spread for summary in summaries)


def _find_farthest_position(positions: DataFrame, centres: np.ndarray) -> Row:
    """Return the squared distance and unit vector of the position farthest from its centre."""
    distances = _with_nearest_centre(positions, centres).select("gap", *_AXES)
    return distances.orderBy(*map(F.desc, distances.columns)).first()


def _describe(positions: DataFrame, centres: np.ndarray) -> DataFrame:
    x, y, z = centres.T
    latitudes, longitudes = np.degrees(
        [np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]
    )
    order = np.lexsort([latitudes, longitudes])

    def get_centre_coordinate(degrees: np.ndarray) -> Column:
        return F.element_at(F.lit(degrees[order].tolist()), F.col("region_no"))

    by_region = _with_nearest_centre(positions, centres[order]).groupBy("region_no")
    return by_region.agg(
        get_centre_coordinate(latitudes).alias("centre_latitude"),
        get_centre_coordinate(longitudes).alias("centre_longitude"),
        F.sum("count").alias("num_visits"),
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. Zero vectors have no direction and default to the x axis."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(norms > 0, vectors / np.where(norms > 0, norms, 1), np.eye(1, 3))


def _initialize_centres(
    cells: np.ndarray, weights: np.ndarray, num_regions: int
) -> np.ndarray:
    """Return the lowest-inertia centres of several weighted k-means++ runs with Lloyd updates."""
    rng = np.random.default_rng(_SEED)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.maximum(2 - 2 * cells @ centres.T, 0)

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = cells[:0], weights
        while (
            len(centres) < min(num_regions, len(cells)) and sampling_weights.sum() > 0
        ):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(10):
            membership = (
                squared_distances(centres).argmin(axis=1)
                == np.arange(len(centres))[:, None]
            )
            centres = _normalize_vectors(
                (membership * weights)[membership.any(axis=1)] @ cells
            )
        return centres

    candidates = [run_kmeans() for _ in range(_NUM_INITIALIZATIONS)]
    return min(
        candidates, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
