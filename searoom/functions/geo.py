"""Distances, speeds and bearings on a spherical Earth. Angles are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    degrees,
    floor,
    lit,
    nanvl,
    pmod,
    radians,
    rint,
    sin,
    sqrt,
    try_divide,
)

from searoom.functions.clock import HOUR
from searoom.functions.columns import ColumnOrName, column

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
NAUTICAL_MILE_M = 1852.0
KNOT_M_PER_S = NAUTICAL_MILE_M / HOUR

Degrees = ColumnOrName | float


def haversine_m(
    lat_1: Degrees, lon_1: Degrees, lat_2: Degrees, lon_2: Degrees
) -> Column:
    """Return the great-circle distance in metres, or null if any coordinate is null."""
    lat_1, lon_1, lat_2, lon_2 = map(column, (lat_1, lon_1, lat_2, lon_2))
    cos_lat_product = cos(radians(lat_1)) * cos(radians(lat_2))
    hav_central_angle = _haversine(lat_2 - lat_1) + cos_lat_product * _haversine(
        lon_2 - lon_1
    )
    # For antipodal points, rounding error can push the value just outside the domain of asin.
    return nanvl(asin(sqrt(hav_central_angle)), lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def _haversine(angle: Column) -> Column:
    return F.pow(sin(radians(angle) * 0.5), 2)


def millimetres(metres: ColumnOrName) -> Column:
    """Round a distance to integer millimetres so that comparisons ignore floating-point noise."""
    return floor(column(metres) * 1000 + 0.5)


def speed_knots(metres: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the speed in knots, or null if the elapsed time is zero."""
    return try_divide(metres, seconds) / KNOT_M_PER_S


def bearing(lat_1: Degrees, lon_1: Degrees, lat_2: Degrees, lon_2: Degrees) -> Column:
    """Return the initial great-circle bearing from the first point to the second, 0 to 360 clockwise from north."""
    lat_1_rad = radians(column(lat_1))
    lat_2_rad = radians(column(lat_2))
    delta_lon = radians(column(lon_2) - column(lon_1))
    east = sin(delta_lon) * cos(lat_2_rad)
    north = cos(lat_1_rad) * sin(lat_2_rad) - sin(lat_1_rad) * cos(lat_2_rad) * cos(
        delta_lon
    )
    return pmod(degrees(atan2(east, north)), lit(360.0))


def signed_angle(start: Degrees, end: Degrees) -> Column:
    """Return the shortest signed angle from one course or longitude to another, -180 to 180."""
    delta = column(end) - column(start)
    return delta - rint(delta / 360) * 360


def velocity_m_per_s(
    knots: ColumnOrName, course: ColumnOrName
) -> tuple[Column, Column]:
    """Convert a speed and course to eastward and northward velocity components."""
    speed = column(knots) * KNOT_M_PER_S
    angle = radians(course)
    return speed * sin(angle), speed * cos(angle)


def map_cell(
    size: float, lat_col: str = "latitude", lon_col: str = "longitude"
) -> list[Column]:
    """Return the `lat_bin` and `lon_bin` columns for a regular grid with cells of `size` degrees."""
    return [
        floor(col(lat_col) / size).alias("lat_bin"),
        floor(col(lon_col) / size).alias("lon_bin"),
    ]
