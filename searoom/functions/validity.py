"""Predicates on typed position reports. All reject null and NaN and can be pushed down to a Parquet scan."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from searoom.functions.clock import midnight
from searoom.settings import DEFAULTS, Period, SpeedRange


def has_position() -> Column:
    """Check that the coordinates are in range. Transponders send 91 and 181 when the position is unavailable."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def has_required_fields() -> Column:
    """Check that the report has an MMSI, a timestamp and a valid position."""
    return col("mmsi").isNotNull() & col("ts").isNotNull() & has_position()


def is_moving(speeds: SpeedRange = DEFAULTS.speeds) -> Column:
    """Check that the report has the required fields and a speed within the moving range."""
    return has_required_fields() & col("sog").between(
        speeds.min_knots, speeds.max_knots
    )


def is_stationary(speeds: SpeedRange = DEFAULTS.speeds) -> Column:
    """Check that the report has the required fields and a non-negative speed below the moving range."""
    return has_required_fields() & (col("sog") >= 0) & (col("sog") < speeds.min_knots)


def has_speed(speeds: SpeedRange = DEFAULTS.speeds) -> Column:
    """Check that the report has the required fields and a valid speed, whether moving or stationary."""
    return has_required_fields() & col("sog").between(0, speeds.max_knots)


def has_course() -> Column:
    """Check that the course is in [0, 360). Transponders send 360 when the course is unavailable."""
    return (col("cog") >= 0) & (col("cog") < 360)


def in_period(period: Period) -> Column:
    """Check that the report's UTC date falls within the period, inclusive."""
    return (col("ts") >= midnight(period.first_day)) & (
        col("ts") < midnight(period.last_day + timedelta(1))
    )
