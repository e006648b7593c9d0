"""Predefined queries over the reported incidents in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from searoom.incidents import cases, inquiry, plots, precedents, trajectories
from searoom.operators.intervals import TimeInterval
from searoom.study import Study


def incident_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports sent by each incident's vessels while moving, from ten minutes before to ten after."""
    return trajectories.extract_trajectories(*_load_track_inputs(spark, data_dir))


def track_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end positions and timestamps of each incident track."""
    return trajectories.get_track_endpoints(*_load_track_inputs(spark, data_dir))


def track_arrows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return about six segments of each incident track to draw as direction arrows."""
    return trajectories.get_direction_arrows(*_load_track_inputs(spark, data_dir))


def track_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four points of each incident track with their time labels."""
    return trajectories.labels(*_load_track_inputs(spark, data_dir))


def plot_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the padded bounding box of each incident's tracks."""
    return trajectories.compute_map_bounds(*_load_track_inputs(spark, data_dir))


def incident_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render an SVG plot of the tracks around each incident."""
    return plots.plot_incidents(*_load_track_inputs(spark, data_dir))


def incident_last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each involved vessel's last position before an incident and the timestamp of its next report."""
    study = Study(spark, data_dir)
    return inquiry.get_last_known_positions(study.table("incidents"), study.located)


def incident_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uninvolved vessels within one nautical mile and ten minutes of each incident."""
    study = Study(spark, data_dir)
    return inquiry.find_witness_vessels(study.table("incidents"), study.located)


def incident_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether detection scored, rejected or missed each reported incident."""
    study = Study(spark, data_dir)
    return inquiry.match_candidates(study.table("incidents"), study.assessed)


def incident_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group filings into cases to deduplicate events and expose conflicting outcomes."""
    return cases.group_filings(Study(spark, data_dir).table("incidents"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case-level alert counts, precision and recall per score threshold, for tuning the alert threshold."""
    return inquiry.compute_alert_metrics(
        cases.get_best_match_per_case(
            incident_matches(spark, data_dir), incident_cases(spark, data_dir)
        )
    )


def incident_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, find the five earlier ones with a known outcome and the most similar distance profiles."""
    study = Study(spark, data_dir)
    return precedents.find_nearest_precedents(
        precedents.build_incident_profiles(study.table("incidents"), study.tracks)
    )


def _load_track_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, TimeInterval]:
    study = Study(spark, data_dir)
    return (
        study.table("incidents"),
        study.moving,
        trajectories.get_event_span(study.settings.windows),
    )
