"""Coordinate validation, grid cells and distances based on ``latitude`` and ``longitude``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS_PER_DEGREE = 256
EARTH_RADIUS_KM = 6371.0


def has_valid_position() -> Column:
    """Check that the coordinates are in range and not (0, 0), which indicates no GPS fix."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def map_cell() -> Column:
    """Return the grid cell struct (``cell_row``, ``cell_col``), or null for an invalid position."""
    return F.when(
        has_valid_position(),
        F.struct(
            F.floor(F.col("latitude") * CELLS_PER_DEGREE)
            .try_cast("int")
            .alias("cell_row"),
            F.floor(F.col("longitude") * CELLS_PER_DEGREE)
            .try_cast("int")
            .alias("cell_col"),
        ),
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two structs with latitude and longitude."""
    start_lat = F.radians(start["latitude"])
    end_lat = F.radians(end["latitude"])
    lat_term = F.sin((end_lat - start_lat) / 2)
    lon_term = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    haversine = (
        lat_term * lat_term + F.cos(start_lat) * F.cos(end_lat) * lon_term * lon_term
    )
    # Floating-point error can push the value just past 1 for antipodal points.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
