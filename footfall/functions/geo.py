"""Distances and grids on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def haversine_distance_m(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance in metres."""
    sin_half_dlat = F.sin(F.radians(to_lat - from_lat) / 2)
    sin_half_dlon = F.sin(F.radians(to_lon - from_lon) / 2)
    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    half_chord = F.sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    # For antipodal points, rounding error can push the half chord above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(half_chord), F.pi() / 2)


def unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a position to a 3D unit vector, avoiding edge cases at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }


def grid_index(coordinate_column: str, cells_per_degree: int) -> Column:
    """Return the grid row or column index for a coordinate in degrees."""
    return F.floor(F.col(coordinate_column) * float(cells_per_degree)).cast("int")
