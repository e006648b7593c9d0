"""Predefined machine learning queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from searoom.encounters.candidates import get_closest_pairs_per_minute, episodes
from searoom.encounters.kinematics import compute_approach_courses
from searoom.encounters.pairs import TrafficDataset
from searoom.learning import (
    anomalies,
    collisions,
    forecast,
    lanes,
    patterns,
    service_craft,
)
from searoom.study import Study


def learn_collision_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reported incident's collision probability, training on earlier incidents with a known outcome."""
    study = Study(spark, data_dir)
    return collisions.collision_probability(
        study.table("incidents"), study.feed, study.settings
    )


def learn_episode_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a collision probability for every close-encounter episode, to find unreported collisions."""
    study = Study(spark, data_dir)
    model, _ = collisions.fit_on_incidents(
        study.table("incidents"), study.feed, study.settings
    )
    return collisions.predict_collision_probability(
        model, episodes(study.close_pairs), study.feed, study.settings
    )


def learn_service_craft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each vessel is a pilot, rescue, patrol or tug boat from its behaviour alone."""
    study = Study(spark, data_dir)
    return service_craft.service_probability(
        study.moving, study.table("vessel_statics"), study.settings
    )


def learn_traffic_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hourly vessel passages through the study region into twelve traffic patterns."""
    study = Study(spark, data_dir)
    return patterns.cluster_passages(
        patterns.extract_hourly_passages(study.tracks, study.settings.region)
    )


def learn_position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each vessel's position five minutes ahead, at ten-minute intervals."""
    study = Study(spark, data_dir)
    return forecast.forecast_positions(
        study.tracks, study.moving, study.settings.first_test_day
    )


def learn_track_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ten-minute track segments by how anomalous their speed, course and turns are."""
    study = Study(spark, data_dir)
    return anomalies.rank_anomalous_segments(
        study.tracks, study.table("vessel_statics")
    )


def learn_lane_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive shipping lanes from tracks, with their directions and junctions per grid cell."""
    return lanes.build_lane_network(Study(spark, data_dir).tracks)


def lane_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each candidate by whether its vessels share a lane, meet at a junction, or one crosses the other's lane."""
    study = Study(spark, data_dir)
    traffic = TrafficDataset(study.feed, study.settings, store_tracks=True)
    courses = compute_approach_courses(
        get_closest_pairs_per_minute(traffic.close_pairs()), traffic.tracks
    )
    return lanes.lane_use(courses, lanes.build_lane_network(traffic.tracks))
