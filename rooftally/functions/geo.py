"""Geospatial expressions for coordinate validation, projection and distance."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.errors import BoundaryError

WGS84 = "EPSG:4326"
WEB_MERCATOR = "EPSG:3857"
SUPPORTED_CRS = (WGS84, WEB_MERCATOR)

MERCATOR_RADIUS_M = 6_378_137.0
EARTH_RADIUS_M = 6_371_000.0


@dataclass(frozen=True)
class BoundingBox:
    """Bounding box of a market's plausible coordinates, in degrees."""

    south: float = 32.0
    north: float = 42.5
    west: float = -125.0
    east: float = -114.0

    def contains(self, *point: Column) -> Column:
        """Check whether a (latitude, longitude) point is in the box, bounds included. Defaults to the row's point."""
        latitude, longitude = point or (F.col("latitude"), F.col("longitude"))
        return latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )


MARKET_BBOX = BoundingBox()


def has_valid_coordinates() -> Column:
    """Check whether a row has usable coordinates: a negative longitude and a non-zero latitude."""
    return (F.col("longitude") < 0) & (F.col("latitude") != 0)


def project_coordinates(
    longitude: Column, latitude: Column, crs: str
) -> tuple[Column, Column]:
    """Project coordinates in degrees to ``(x, y)`` in ``crs``. For Web Mercator, y is null at or beyond the poles."""
    if crs == WGS84:
        return longitude, latitude
    if crs == WEB_MERCATOR:
        isometric_latitude = F.log(F.tan(F.radians(latitude) / 2 + math.pi / 4))
        y = F.when(F.abs(latitude) < 90, isometric_latitude * MERCATOR_RADIUS_M)
        return F.radians(longitude) * MERCATOR_RADIUS_M, y
    raise BoundaryError(
        f"coordinate system {crs!r} is not one of {', '.join(SUPPORTED_CRS)}"
    )


def haversine_distance_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    half_chord = F.sqrt(
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    return F.asin(half_chord) * (2 * EARTH_RADIUS_M)
