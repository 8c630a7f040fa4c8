"""Coordinate helpers and great-circle distances rounded to whole metres.

A *point* is a struct of `lat` and `lon`. A *bounding box* is a struct of `south`, `north`, `west`
and `east`. All coordinates are in degrees.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000

# Bounding box of Korea. Coordinates outside it are zero, swapped or otherwise invalid.
KOREA_LAT_RANGE = (33, 39)
KOREA_LON_RANGE = (124, 132)

# Keeps a lower bound below the true distance despite floating-point error.
_TOLERANCE_M = 1e-6


def in_korea(lat: str, lon: str) -> Column:
    return F.col(lat).between(*KOREA_LAT_RANGE) & F.col(lon).between(*KOREA_LON_RANGE)


def _haversine(
    delta_lat: Column, delta_lon: Column, lat_a: Column, lat_b: Column
) -> Column:
    lat_term = F.pow(F.sin(F.radians(delta_lat) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(delta_lon) / 2), 2)
    lon_scale = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    return F.asin(F.sqrt(lat_term + lon_scale * lon_term)) * (2 * EARTH_RADIUS_M)


def distance_metres(a: Column, b: Column) -> Column:
    """Return the haversine distance between two points."""
    return F.round(_haversine(b.lat - a.lat, b.lon - a.lon, a.lat, b.lat)).cast(
        "bigint"
    )


def point_bounding_box(point: Column) -> Column:
    """Return the bounding box of a single point."""
    return F.struct(
        point.lat.alias("south"),
        point.lat.alias("north"),
        point.lon.alias("west"),
        point.lon.alias("east"),
    )


def min_box_distance_metres(a: Column, b: Column) -> Column:
    """Return a lower bound on the distance from any point in box `a` to any point in box `b`."""

    def max_abs_lat(box: Column) -> Column:
        return F.greatest(F.abs(box.south), F.abs(box.north))

    delta_lat = F.greatest(a.south - b.north, b.south - a.north, F.lit(0.0))
    delta_lon = F.greatest(a.west - b.east, b.west - a.east, F.lit(0.0))
    distance_m = _haversine(delta_lat, delta_lon, max_abs_lat(a), max_abs_lat(b))
    return F.round(distance_m - _TOLERANCE_M).cast("bigint")
