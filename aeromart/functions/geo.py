"""Distances between airports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    from_latitude: str, from_longitude: str, to_latitude: str, to_longitude: str
) -> Column:
    """Return the haversine distance between two points given in degrees, or null if any coordinate is null."""
    delta_lat = radians(col(to_latitude) - col(from_latitude))
    delta_lon = radians(col(to_longitude) - col(from_longitude))
    cos_lat_product = cos(radians(from_latitude)) * cos(radians(to_latitude))
    haversine = sin(delta_lat / 2) ** 2 + cos_lat_product * sin(delta_lon / 2) ** 2
    # Floating-point error can push the haversine just outside [0, 1]; abs keeps the sqrt inputs non-negative.
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )
