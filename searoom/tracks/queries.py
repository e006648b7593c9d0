"""Predefined track queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from searoom.study import Study
from searoom.tracks import (
    activity,
    cleaning,
    following,
    interpolation,
    reception,
    shaping,
)


def dedup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports of moving vessels, deduplicated by position key."""
    return cleaning.drop_repeats(Study(spark, data_dir).moving)


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each moving position with the elapsed time, distance and speed since the previous one."""
    return cleaning.measure_steps(Study(spark, data_dir).moving)


def remove_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tracks used for detection: no duplicates or GPS jumps, one row per vessel and second."""
    return Study(spark, data_dir).tracks


def remove_jumps_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove GPS jumps by comparing with the last accepted report, which keeps the valid report after a jump."""
    study = Study(spark, data_dir)
    return following.remove_jumps_anchored(study.moving, study.settings.jumps)


def split_shared_mmsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign positions to physically plausible tracks to separate vessels that share an MMSI."""
    study = Study(spark, data_dir)
    return following.split_tracks(study.moving, study.settings.jumps)


def daily_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much of each day's feed remains after each cleaning stage."""
    study = Study(spark, data_dir)
    return activity.cleaning_funnel(study.feed, study.settings)


def vessel_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sailing times, distance and speed per vessel and day."""
    return activity.daily_summary(Study(spark, data_dir).tracks)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than ten minutes between a vessel's reports."""
    return activity.find_reporting_gaps(Study(spark, data_dir).located)


def silence_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade reception where each long reporting gap began, to distinguish transmitter from receiver outages."""
    return reception.reception_during_gaps(Study(spark, data_dir).located)


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily on-time fraction of reports at seven delay thresholds, for tuning the streaming delay limit."""
    return reception.count_on_time_arrivals(Study(spark, data_dir).located)


def sudden_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which a vessel slows sharply, e.g. after grounding or hitting a non-reporting craft."""
    study = Study(spark, data_dir)
    return activity.find_slowdowns(study.moving, limits=study.settings.aftermath)


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample vessel positions to whole minutes, interpolating across short gaps."""
    return interpolation.resample(Study(spark, data_dir).tracks)


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks to the rows needed to interpolate the rest to within 50 m."""
    return shaping.simplify(Study(spark, data_dir).tracks)


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth tracks to reduce GPS noise."""
    return shaping.smooth(Study(spark, data_dir).tracks)
