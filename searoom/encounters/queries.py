"""Predefined encounter queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from searoom.encounters import (
    candidates,
    company,
    evidence,
    giving_way,
    kinematics,
    pairs,
    scoring,
)
from searoom.encounters.candidates import CANDIDATE_KEY
from searoom.sources.workspace import materialize
from searoom.study import Study


def close_pairs_worldwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all report pairs within 100 m and 30 s, including across midnight, the antimeridian and the poles."""
    study = Study(spark, data_dir)
    return pairs.find_all_close_pairs(study.feed, study.settings)


def passes_near_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close passes of moored or anchored vessels, which the detection speed filter excludes."""
    study = Study(spark, data_dir)
    return pairs.find_stationary_vessel_passes(study.feed, study.settings)


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs detected under 20 combinations of distance and time thresholds."""
    study = Study(spark, data_dir)
    return pairs.count_pairs_by_threshold(study.feed, study.settings)


def encounter_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest report pair per vessel pair and minute."""
    return Study(spark, data_dir).candidates


def closest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the one million closest candidates, for when there are too many to review."""
    return candidates.get_closest_candidates(Study(spark, data_dir).candidates)


def encounter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pair counts and distances within 90 s of each candidate. High counts suggest harbour operations."""
    study = Study(spark, data_dir)
    contact_features = candidates.add_contact_features(
        study.close_pairs, study.settings.windows
    )
    return contact_features.select(*CANDIDATE_KEY, *candidates.DENSITY_COLUMNS)


def encounter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time spent in proximity within ten minutes of each candidate. Long durations suggest following."""
    study = Study(spark, data_dir)
    contact_features = candidates.add_contact_features(
        study.close_pairs, study.settings.windows
    )
    return contact_features.select(*CANDIDATE_KEY, *candidates.DURATION_COLUMNS)


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize close pairs into episodes per vessel pair, each with its duration and closest point."""
    return candidates.episodes(Study(spark, data_dir).close_pairs)


def speed_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's mean speed in the ten minutes before and after each of its candidates."""
    study = Study(spark, data_dir)
    speeds = evidence.compute_speed_features(
        study.candidates, study.feed_near_period, study.settings, study.traffic.floods
    )
    return speeds.drop("collision_ts")


def movement_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's movement extent within twenty minutes of each of its candidates."""
    study = Study(spark, data_dir)
    extents = evidence.compute_movement_features(
        study.candidates, study.feed_near_period, study.settings, study.traffic.floods
    )
    return extents.drop("collision_ts")


def encounter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per candidate with all 23 features."""
    return Study(spark, data_dir).features.select(
        *CANDIDATE_KEY, *evidence.FEATURE_COLUMNS
    )


def encounter_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each candidate is valid for scoring, or the reason it was rejected."""
    study = Study(spark, data_dir)
    return study.features.select(
        *CANDIDATE_KEY, scoring.verdict(study.settings.validation).alias("verdict")
    )


def encounter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each valid candidate's vessels continue, slow down or disappear afterwards."""
    return Study(spark, data_dir).scored.select(*CANDIDATE_KEY, *scoring.FLAG_COLUMNS)


def encounter_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven penalty terms of each valid candidate's score."""
    return Study(spark, data_dir).scored.select(
        *CANDIDATE_KEY, *scoring.PENALTY_COLUMNS
    )


def encounter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score of each valid candidate. Lower scores indicate a more likely collision."""
    return Study(spark, data_dir).scored.select(scoring.SCORE_COLUMNS)


def penalty_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten with each penalty disabled in turn, showing which candidates it suppresses."""
    study = Study(spark, data_dir)
    return scoring.run_penalty_ablation(study.scored, study.settings.weights)


def top_encounters_per_area_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most suspicious vessel pairs per watch area and day."""
    study = Study(spark, data_dir)
    return scoring.get_top_pairs_per_area_day(study.scored, study.table("watch_areas"))


def disappearance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether vessels scored as disappeared stopped reporting or only stopped moving."""
    study = Study(spark, data_dir)
    return evidence.classify_disappearances(
        study.candidates, study.feed, study.settings, study.traffic.floods
    )


def closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum simultaneous distance between each candidate's vessels, using interpolated tracks."""
    study = Study(spark, data_dir)
    traffic = pairs.TrafficDataset(study.feed, study.settings, store_tracks=True)
    return kinematics.closest_approach(
        candidates.get_closest_pairs_per_minute(traffic.close_pairs()), traffic.tracks
    )


def encounter_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each candidate as a same-direction, crossing or head-on encounter."""
    study = Study(spark, data_dir)
    traffic = pairs.TrafficDataset(study.feed, study.settings, store_tracks=True)
    return kinematics.compute_approach_geometry(
        candidates.get_closest_pairs_per_minute(traffic.close_pairs()), traffic.tracks
    )


def collision_course_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which two vessels were on course to pass within 100 m in the next ten minutes."""
    return kinematics.detect_collision_courses(Study(spark, data_dir).moving).select(
        kinematics.ALERT_COLUMNS
    )


def avoiding_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the give-way vessel and each vessel's action for every collision-course episode."""
    study = Study(spark, data_dir)
    return giving_way.avoiding_actions(study.feed, speeds=study.settings.speeds)


def nearest_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's nearest neighbour within one nautical mile, per minute."""
    return kinematics.find_nearest_neighbours(Study(spark, data_dir).tracks)


def multi_vessel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of linked encounters involving three or more vessels, such as rescues and tows."""
    return company.group_linked_candidates(Study(spark, data_dir).candidates)


def working_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of vessels that are in proximity so often that their encounters are routine."""
    return company.working_groups(Study(spark, data_dir).candidates)


def vessel_encounter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vessel's time under way, encounters, most frequent partner and most suspicious score."""
    study = Study(spark, data_dir)
    traffic = pairs.TrafficDataset(
        study.feed_near_period, study.settings, store_tracks=True
    )
    close_pairs = materialize(traffic.close_pairs())
    scored = scoring.score_pairs(
        close_pairs, traffic.reports, study.settings, traffic.floods
    )
    return company.build_vessel_profiles(
        traffic.tracks_in_period, candidates.episodes(close_pairs), scored
    )
