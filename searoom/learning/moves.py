"""Resample tracks to per-minute motion, so that vessels have equal weight regardless of reporting rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from searoom.functions.clock import MINUTE
from searoom.functions.geo import bearing, signed_angle
from searoom.tracks.cleaning import POSITION_KEY, with_steps
from searoom.tracks.interpolation import resample

# Smaller displacements are mostly GPS noise and get a null course.
MIN_MOVE_M = 30.0


def compute_motion_per_minute(tracks: DataFrame) -> DataFrame:
    """Compute speed (`knots`), `course` made good and course change (`turn`) for each full minute of a track."""
    course = bearing("prev_latitude", "prev_longitude", "latitude", "longitude")
    is_consecutive_minute = col("time_gap_seconds") == MINUTE
    prev_course = lag("course").over(Window.partitionBy("mmsi", "day").orderBy("ts"))
    return (
        with_steps(resample(tracks))
        .withColumn(
            "course",
            when(
                is_consecutive_minute & (col("segment_distance_m") >= MIN_MOVE_M),
                course,
            ),
        )
        .withColumn("turn", F.abs(signed_angle(prev_course, "course")))
        .filter(is_consecutive_minute)
        .select(
            *POSITION_KEY, col("implied_speed_knots").alias("knots"), "course", "turn"
        )
    )
