"""Predefined traffic queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from searoom.encounters.candidates import get_closest_pairs_per_minute
from searoom.encounters.pairs import TrafficDataset
from searoom.study import Study
from searoom.tracks.cleaning import measure_steps
from searoom.traffic import areas, maps, ports, routine, sketches


def geofence_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving positions inside each watch area, matching all areas in a single pass."""
    study = Study(spark, data_dir)
    return areas.extract_area_positions(study.moving, study.table("watch_areas"))


def area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vessel visits to watch areas, including harbour calls, anchorings and transits."""
    study = Study(spark, data_dir)
    return areas.visits(study.located, study.table("watch_areas"))


def port_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's voyages between harbours or anchorages, with departure and arrival times."""
    study = Study(spark, data_dir)
    return ports.find_voyages(
        study.located, ports.filter_ports(study.table("watch_areas"))
    )


def meetings_at_sea(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly stationary pairs within 500 m for at least ten minutes outside ports, e.g. after a collision."""
    study = Study(spark, data_dir)
    return ports.find_meetings_outside_ports(
        study.located, ports.filter_ports(study.table("watch_areas"))
    )


def space_time_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the space-time cells (30 s by 0.005 degrees) that contain more than one moving vessel."""
    return maps.crowded_cells(Study(spark, data_dir).tracks)


def encounter_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close encounter counts per grid cell, with rates normalized by traffic volume."""
    study = Study(spark, data_dir)
    traffic = TrafficDataset(study.feed_near_period, study.settings, store_tracks=True)
    return maps.find_hotspots(
        get_closest_pairs_per_minute(traffic.close_pairs()), traffic.tracks_in_period
    )


def mooring_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer harbours and anchorages from the positions of stationary vessels."""
    return maps.mooring_zones(Study(spark, data_dir).stationary)


def routine_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored candidates, flagging those explained by a mooring zone, companion vessels or service craft."""
    study = Study(spark, data_dir)
    return routine.flag_routine_encounters(
        study.assessed, study.stationary, study.table("vessel_statics")
    )


def approx_traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct vessel counts per grid cell, by day and overall."""
    return sketches.vessel_density(
        sketches.daily_vessel_sketches(Study(spark, data_dir).moving)
    )


def approx_segment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the time, distance and speed between reports, for tuning the jump thresholds."""
    return sketches.step_quantiles(measure_steps(Study(spark, data_dir).moving))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the MMSIs that account for at least 1% of a day's feed, such as stuck or shared transponders."""
    return sketches.find_heavy_hitters(Study(spark, data_dir).feed)
