"""Distances on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance, which stays accurate for points a few metres apart."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = (
        F.sin(F.radians(lon_b - lon_a) / 2) ** 2
        * F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(lat_term + lon_term, F.lit(1.0))))
    )


def cartesian_km(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to 3D Cartesian coordinates, so a grid has no discontinuity at the poles or the date line."""
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": axis_distance * F.cos(F.radians(lon)),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }
